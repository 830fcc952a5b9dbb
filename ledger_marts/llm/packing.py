"""Pack tokenized documents into fixed-length training sequences with little padding."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledger_marts.llm.packing_plan import PackingPattern, plan_sequences
from ledger_marts.llm.segments import ID_BYTES
from ledger_marts.operators.sizing import get_shuffle_partitions
from ledger_marts.sources.folders import new_scratch_path

CONTEXT_LENGTH = 2048
MAX_PADDING_RATIO = 0.02
# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 16


def pack_documents(
    docs_df: DataFrame,
    ids_col: Column,
    window: int = CONTEXT_LENGTH,
    max_padding: float = MAX_PADDING_RATIO,
    key_col: str = "doc_id",
) -> DataFrame:
    """Chunk each document's ``ids_col`` (from ``token_ids``) and assign the chunks to sequences.

    Returns one row per chunk: ``doc_id``, its ``start`` within the document's ``doc_tokens``, its
    ``length`` and ``ids``, the zero-based ``sequence_id`` and its ``offset`` in that sequence,
    contiguous from 0. Long documents are split into full windows and a remainder. A chunk is split
    again only if nothing fits beside it: sequences whose padding ratio exceeds ``max_padding`` are
    concatenated instead. Documents with null or empty ids produce no chunks.

    The plan is computed from the length histogram, the only data collected to the driver. The n-th
    chunk of each length takes the n-th slot for that length, so the ids are shuffled once. Ties on
    length are broken by key and start. Keys may be null, duplicate rows are each packed, other
    columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"the window must hold a token: {window}")
    spark = docs_df.sparkSession
    chunked_df = _chunk_documents(docs_df, ids_col, window, key_col)
    scratch_path = new_scratch_path(spark, "pieces")
    # Half the bytes of an id are nearly always zero, which only an entropy coder can exploit.
    chunked_df.write.parquet(scratch_path, compression="zstd")
    staged_df = spark.read.schema(chunked_df.schema).parquet(scratch_path)
    histogram = dict(staged_df.groupBy("length").count().collect())
    slots_df = _compute_rank_offsets(
        spark, plan_sequences(histogram, window), window, max_padding
    )
    position_expr = (
        f"first_position + nth DIV in_a_row * {window} + nth % in_a_row * length"
    )
    head_expr = (
        f"struct(0L AS skipped, substring(ids, 1, int(room) * {ID_BYTES}) AS part)"
    )
    tail_expr = (
        f"struct(room AS skipped, substring(ids, int(room) * {ID_BYTES} + 1) AS part)"
    )
    return (
        _rank_by_length(staged_df, histogram, window)
        .join(F.broadcast(slots_df), "length")
        .withColumn("nth", F.expr("rank - first_rank"))
        .filter("nth >= 0 AND nth < pieces")
        .withColumn("position", F.expr(position_expr))
        .withColumn("room", F.expr(f"{window} - position % {window}"))
        .selectExpr(
            "*",
            f"inline(IF(length > room, array({head_expr}, {tail_expr}), array({head_expr})))",
        )
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            f"length(part) DIV {ID_BYTES} AS length",
            "doc_tokens",
            f"(position + skipped) DIV {window} AS sequence_id",
            f"(position + skipped) % {window} AS offset",
            "part AS ids",
        )
    )


def assemble_sequences(
    chunks_df: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return each packed sequence's ``ids``, padded to ``window``, and its chunk ``lengths``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, window * ID_BYTES, padding).alias("ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _chunk_documents(
    docs_df: DataFrame, ids_col: Column, window: int, key_col: str
) -> DataFrame:
    slice_expr = (
        f"substring(ids, int(start) * {ID_BYTES} + 1, {window * ID_BYTES}) AS ids"
    )
    chunks_expr = f"transform(sequence(0, doc_tokens - 1, {window}), start -> struct(start, {slice_expr}))"
    return (
        docs_df.select(F.col(key_col).alias("doc_id"), ids_col.alias("ids"))
        .withColumn("doc_tokens", F.expr(f"length(ids) DIV {ID_BYTES}"))
        .selectExpr(
            "doc_id", "doc_tokens", f"inline(IF(doc_tokens > 0, {chunks_expr}, NULL))"
        )
        .withColumn("length", F.expr(f"length(ids) DIV {ID_BYTES}"))
    )


def _rank_by_length(
    chunks_df: DataFrame, histogram: dict[int, int], window: int
) -> DataFrame:
    """Assign each chunk a zero-based rank among chunks of the same length.

    Full windows or duplicates of one text can account for most tokens or chunks. Skewed lengths are
    salted into buckets that are ranked in parallel. The bucket count is at most twice
    ``_SALT_BUCKETS_PER_TASK`` per task plus one per length, which bounds the broadcast of offsets.
    """
    chunk_counts = np.array([histogram.get(length, 0) for length in range(window + 1)])
    token_counts = chunk_counts * np.arange(window + 1)
    load_fractions = np.maximum(
        chunk_counts / max(chunk_counts.sum(), 1),
        token_counts / max(token_counts.sum(), 1),
    )
    num_buckets = (
        load_fractions * _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(chunks_df)
    ).astype(int) + 1
    salt_expr = (
        f"pmod(hash(doc_id, start), array({', '.join(map(str, num_buckets))})[length])"
    )
    salted_df = chunks_df.withColumn("lane", F.expr(salt_expr))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "lane").count().withColumn("earlier", bucket_offset)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "doc_id", "start", "ids"
    )
    return (
        salted_df.withColumn("in_lane", F.row_number().over(bucket_window))
        .join(F.broadcast(offsets_df), ["length", "lane"])
        .withColumn("rank", F.expr("earlier + in_lane - 1"))
    )


def _compute_rank_offsets(
    spark: SparkSession, patterns: list[PackingPattern], window: int, max_padding: float
) -> DataFrame:
    """Map each length's rank ranges to their starting token positions across all sequences.

    Returns one row per run in the plan, regardless of how often its pattern repeats.
    """
    columns = ("length", "first_rank", "pieces", "in_a_row", "first_position")
    slots = []
    next_rank = Counter()
    unpacked_counts = Counter()
    position = 0

    def reserve_slots(
        length: int, num_chunks: int, run_size: int, first_position: int
    ) -> None:
        values = length, next_rank[length], num_chunks, run_size, first_position
        slots.append(dict(zip(columns, values, strict=True)))
        next_rank[length] += num_chunks

    for runs, count in patterns:
        offsets = [0, *accumulate(length * num_chunks for length, num_chunks in runs)]
        if window - offsets.pop() > max_padding * window:
            for length, num_chunks in runs:
                unpacked_counts[length] += num_chunks * count
            continue
        for (length, num_chunks), offset in zip(runs, offsets, strict=True):
            reserve_slots(length, num_chunks * count, num_chunks, position + offset)
        position += count * window
    for length, num_chunks in unpacked_counts.items():
        reserve_slots(length, num_chunks, num_chunks, position)
        position += length * num_chunks
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    return spark.createDataFrame(pa.Table.from_pylist(slots, schema))
