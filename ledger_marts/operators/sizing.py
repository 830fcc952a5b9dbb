"""Estimate data size and skew to choose execution plans. Estimates never affect query results."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from copy import copy
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys that Spark's frequent-items sketch can track.
_SKETCH_LIMIT = 1_000_000
_SKETCHES_PER_MERGE = 256
# Salt buckets are hashed to tasks, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 16
_MIN_TASK_BYTES = 4 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions, without running a job.

    The estimate is derived from input file sizes and is very large when statistics are unavailable.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count from the input size, for shuffles that AQE cannot resize.

    Large inputs get one partition per split, even if that exceeds the shuffle partition setting.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    input_bytes = sum(
        size for size in leaf_sizes if size < spark._jconf.defaultSizeInBytes()
    )
    target_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _MIN_TASK_BYTES
    )
    return max(
        min(get_shuffle_partitions(rows), target_partitions),
        input_bytes // spark._jconf.filesMaxPartitionBytes(),
    )


class HotKeys:
    """Lazily detect keys that each exceed a quarter of an average shuffle partition.

    Counts come from a sketch, or are exact if ``rows`` has one row per key and ``size`` names its
    count column. In either case there are at most four hot keys per shuffle partition.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], size: str | None = None
    ) -> None:
        self._hash = _key_hash_sql(keys)
        self._pieces = cache(partial(_get_hot_key_salt_counts, rows, self._hash, size))

    def named(self, keys: Sequence[str]) -> "HotKeys":
        """Return a copy that matches the same hot keys under different column names."""
        renamed = copy(self)
        renamed._hash = _key_hash_sql(keys)
        return renamed

    @property
    def exist(self) -> bool:
        return bool(self._pieces())

    @property
    def matches(self) -> Column:
        """Predicate that is true when a row's key columns hold a hot key; never null."""
        return self._among(self._pieces())

    @property
    def pieces(self) -> Column:
        """Number of salt buckets needed to distribute a row's key evenly; 1 unless it is hot."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, salt_count in self._pieces().items():
            hashes_by_salt_count[salt_count].append(key_hash)
        cases = (
            F.when(self._among(hashes), salt_count)
            for salt_count, hashes in hashes_by_salt_count.items()
        )
        return F.coalesce(*cases, F.lit(1))

    def _among(self, hashes: Iterable[int]) -> Column:
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
        return F.expr(
            f"{self._hash} IN ({hash_literals})" if hash_literals else "false"
        )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _get_hot_key_salt_counts(
    rows: DataFrame, hash_sql: str, size: str | None
) -> dict[int, int]:
    """Map hot key hashes to salt counts, rounded up to powers of two so few IN lists are needed."""
    num_partitions = get_shuffle_partitions(rows)
    max_hot_keys = 4 * num_partitions
    counts = Counter()
    if size:
        total = rows.select(F.sum(size)).first()[0] or 0
        hot_rows = rows.filter(F.col(size) * max_hot_keys > total)
        counts.update(dict(hot_rows.selectExpr(hash_sql, size).collect()))
    else:
        # Sketches grow with the partition count, so merge them in several groups.
        merge_group = F.spark_partition_id() % math.ceil(
            num_partitions / _SKETCHES_PER_MERGE
        )
        max_tracked = min(10 * max_hot_keys, _SKETCH_LIMIT)
        top_k_sql = (
            f"approx_top_k({hash_sql}, {min(max_hot_keys, max_tracked)}, {max_tracked})"
        )
        candidates_sql = (
            f"filter(busiest, key -> 2 * key.count * {max_hot_keys} > total) AS notable"
        )
        sketches = (
            rows.withColumn("_group", merge_group)
            .groupBy("_group")
            .agg(F.expr(f"{top_k_sql} AS busiest"), F.expr("count(*) AS total"))
        )
        group_results = sketches.selectExpr(candidates_sql, "total").collect()
        total = sum(row.total for row in group_results)
        for row in group_results:
            counts.update(dict(row.notable))
    return {
        key_hash: 1
        << math.ceil(math.log2(_SALT_BUCKETS_PER_TASK * num_partitions * count / total))
        for key_hash, count in counts.items()
        if count * max_hot_keys > total
    }
