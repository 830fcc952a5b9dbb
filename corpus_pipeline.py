"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including any beyond ``doc_id``, ``text`` and ``source``;
``n_chars`` is recomputed when a stage rewrites the text. Texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_marts.llm.jaccard_join import deduplicate_by_jaccard
from ledger_marts.llm.line_dedup import strip_boilerplate
from ledger_marts.llm.packing import pack_documents
from ledger_marts.llm.personal_data import mask_personal_data
from ledger_marts.llm.quality import filter_by_quality
from ledger_marts.llm.queries import read_table
from ledger_marts.llm.token_ids import token_ids
from ledger_marts.sources.folders import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, have null or empty text, or have a rejected source.

    Documents without a source are evaluated individually. Duplicate rows are all kept or all dropped.
    """
    return filter_by_quality(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source. Rows are kept even if all their lines are removed.

    Null texts and documents without a source are unchanged. Duplicate rows count as separate pages.
    """
    cleaned_doc = F.col("document").withField("text", F.col("text")).alias("document")
    return _recompute_n_chars(
        strip_boilerplate(docs).select(cleaned_doc).select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by Jaccard similarity >= 0.8 on five-word shingles.

    Duplicate rows are reduced to one. Documents with no words or no id are not clustered and are
    always kept.
    """
    return deduplicate_by_jaccard(docs)


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in each row with placeholders such as ``[EMAIL]``. Null texts remain null."""
    return _recompute_n_chars(docs.withColumn("text", mask_personal_data("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences, returning each chunk's ids, checksum and position.

    A null or empty text yields only the end-of-document token. Document ids may be null or duplicated.
    """
    return pack_documents(docs, token_ids("text")).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("personal_data", mask_private_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
