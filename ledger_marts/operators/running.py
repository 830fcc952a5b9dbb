"""Running sums and maxima over groups of any size.

A window processes each group in a single task, which does not scale to the settlement account or
the full journal. Hot groups are therefore range-partitioned and scanned in parallel, with totals
carried over from preceding partitions. All other groups use a standard window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.operators.lookup import join_null_safe, lookup_join
from ledger_marts.operators.sizing import HotKeys, estimate_num_partitions
from ledger_marts.sources.folders import materialize

_Aggregations = Mapping[str, Callable[[str], Column]]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add named running sums and maxima per group, up to and including the current row.

    Rows are sorted ascending by ``order_by``, and ties accumulate one row at a time. With no
    ``keys``, all rows form one group. Pass ``hot`` if hot keys can be detected more cheaply than by
    scanning ``df``.
    """
    sums = dict(sums or {})
    maxima = dict(maxima or {})
    aggs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    agg_inputs = df.withColumns(sums | maxima)
    if not keys:
        return _partitioned_prefix_scan(agg_inputs, keys, order_by, aggs)
    hot = hot or HotKeys(df, keys)
    unskewed_result = _prefix_scan(
        agg_inputs.filter(~hot.matches), keys, order_by, aggs
    )
    if not hot.exist:
        return unskewed_result
    return unskewed_result.unionByName(
        _partitioned_prefix_scan(agg_inputs.filter(hot.matches), keys, order_by, aggs)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute each group's exact ``median`` as a double. Keys and values must be non-null.

    Spark's built-in median holds an entire group in one task's memory. This counts value
    frequencies in a single pass over the input, then locates the midpoint by cumulative count.
    """
    grouped = df.groupBy(*keys, value.alias("value"))
    value_counts = materialize(grouped.agg(F.count("*").alias("copies")))
    hot_keys = HotKeys(value_counts, keys)
    group_sizes = materialize(
        value_counts.groupBy(*keys).agg(F.sum("copies").alias("size"))
    )
    ranked = with_running_aggregates(
        value_counts, keys, ["value"], sums={"rank": F.col("copies")}, hot=hot_keys
    )
    return (
        lookup_join(ranked, group_sizes, keys, "inner", hot_keys)
        .filter("2 * rank >= size AND 2 * (rank - copies) <= size")
        .groupBy(*keys)
        .agg(F.expr("double(avg(value)) AS median"))
    )


def _prefix_scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], aggs: _Aggregations
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: agg_fn(name).over(running_window) for name, agg_fn in aggs.items()}
    )


def _partitioned_prefix_scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], aggs: _Aggregations
) -> DataFrame:
    num_partitions = estimate_num_partitions(df)
    partitioned = _assign_range_partitions(df, [*keys, *order_by], num_partitions)
    partition_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(*partition_keys)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
        .select(
            *partition_keys,
            (F.count("*").over(preceding_window) > 0).alias("_continues"),
            *(
                agg_fn(name).over(preceding_window).alias(f"_before_{name}")
                for name, agg_fn in aggs.items()
            ),
        )
        .filter("_continues")
    )
    local_scan = _prefix_scan(
        partitioned.repartitionById(num_partitions, "_slice"),
        partition_keys,
        order_by,
        aggs,
    )
    # Only a partition's first group can have a carryover, so at most one row each is broadcast.
    joined = join_null_safe(local_scan, F.broadcast(carryover), partition_keys, "left")
    combined_cols = {
        name: (
            F.greatest(name, f"_before_{name}")
            if agg_fn is F.max
            else F.expr(f"coalesce({name} + _before_{name}, {name}, _before_{name})")
        )
        for name, agg_fn in aggs.items()
    }
    return joined.withColumns(combined_cols).select(*df.columns)


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_slice``.

    The input partition ID breaks ties, so even large runs of duplicates are split. Range bounds are
    sampled, so the result is materialized to give all consumers the same partitioning.
    """
    with_tiebreaker = df.withColumn("_origin", F.spark_partition_id())
    partitioned = with_tiebreaker.repartitionByRange(
        num_partitions, *order_by, "_origin"
    ).drop("_origin")
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
