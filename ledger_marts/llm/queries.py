"""Predefined queries, each applying one operator to an entire corpus table.

A corpus is a directory containing ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, toxic), ``pages.parquet`` (page_id, url, html) and
``embeddings.parquet`` (vec_id, embedding, label).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_marts.llm.embedding_dedup import cluster_embeddings
from ledger_marts.llm.jaccard_join import SimilarityConfig, find_jaccard_components
from ledger_marts.llm.line_dedup import strip_boilerplate
from ledger_marts.llm.main_text import train_block_labeller
from ledger_marts.llm.packing import pack_documents
from ledger_marts.llm.personal_data import BASE_RECOGNIZERS, find_personal_data_spans
from ledger_marts.llm.quality import SIGNALS, assess_quality
from ledger_marts.llm.secret_scan import find_secret_spans
from ledger_marts.llm.sentence_pieces import PieceModel
from ledger_marts.llm.spans import format_spans, filter_spans_by_kind
from ledger_marts.llm.token_ids import token_ids
from ledger_marts.llm.toxicity import train_toxicity


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def personal_data_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return PII spans per document, with counts and a digest of the context-independent kinds."""
    docs = read_table(spark, corpus_dir, "documents")
    findings = docs.select("doc_id", find_personal_data_spans("text").alias("found"))
    return _build_span_report(
        findings, F.col("found"), [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return secret spans per document, with counts and a digest of common plaintext secrets."""
    docs = read_table(spark, corpus_dir, "documents")
    findings = docs.select("doc_id", find_secret_spans("text").alias("found"))
    plaintext_spans = F.filter("found", lambda span: F.size(span.layers) == 0)
    return _build_span_report(findings, plaintext_spans, ["assign", "access", "hex"])


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(base_spans, [kind]))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(base_spans, kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def text_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines repeated within a source, and count the lines dropped from each document."""
    stripped = strip_boilerplate(read_table(spark, corpus_dir, "documents"))
    return stripped.select(
        "document.doc_id", "document.source", "text", "n_lines", "n_dropped"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return quality signals and verdicts; ``base_failed`` flags short or repetitive documents."""
    return assess_quality(read_table(spark, corpus_dir, "documents")).select(
        "document.doc_id",
        *SIGNALS,
        F.expr(
            "arrays_overlap(broken_rules, array('too_short', 'repetitive')) AS base_failed"
        ),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "host_rejected",
    )


def sentence_piece_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = PieceModel.from_file().encode_and_verify("text").alias("encoded")
    return (
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", encoded)
        .selectExpr(
            "doc_id",
            "encoded.ids",
            "bigint(size(encoded.ids)) AS n_ids",
            "encoded.lossless",
        )
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    return pack_documents(
        read_table(spark, corpus_dir, "documents"), token_ids("text")
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_table(spark, corpus_dir, "documents")
    return find_jaccard_components(docs, SimilarityConfig(width=3, threshold=0.9))


def near_duplicate_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Link and cluster the vectors within each label at a cosine similarity of at least 0.93."""
    return cluster_embeddings(read_table(spark, corpus_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` split."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 0")
    model = train_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def page_main_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, dropping menus, ads, comments, etc."""
    pages = read_table(spark, corpus_dir, "pages")
    text = train_block_labeller(pages).main_text("html").alias("text")
    return pages.select("page_id", "url", text).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
