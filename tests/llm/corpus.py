"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import arrow_table, create_df, collect_rows

DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string", "source": "string"}
# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """document host line lines kept signals node root size cell tile ids start length label
    key html draw item vector weight fingerprint count _word _bits _salt""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a\0b  c\n\n",
    "naïve 日本語 😀 ΟΔΟΣ İ",
]


def prose(seed: int, num_words: int) -> str:
    """Generate random pseudo-words in which repeated n-grams are very unlikely."""
    rng = Random(seed)
    syllables = "ba ko ri ne tu mä lo si da fe gu pé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng.getrandbits(40), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: Sequence[Sequence[object]]
) -> DataFrame:
    return create_df(spark, DOCUMENT_COLUMNS, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: F.lit(name) for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_cols).select(
        "*", F.create_map(F.lit(1), F.lit(2)).alias("odd.name")
    )


def write_documents(folder: Path, rows: Sequence[Sequence[object]]) -> str:
    pq.write_table(arrow_table(DOCUMENT_COLUMNS, rows), folder / "documents.parquet")
    return str(folder)


def evaluate_expression(
    spark: SparkSession, texts: Sequence[str | None], expr: Column
) -> list:
    """Evaluate an expression on the ``text`` column and return the results in input order."""
    docs_df = with_clashing_columns(create_documents_df(spark, list(enumerate(texts))))
    return [value for _, value in sorted(collect_rows(docs_df.select("doc_id", expr)))]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
