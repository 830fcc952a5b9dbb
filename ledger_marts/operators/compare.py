"""Compare tables that have no primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_differences(
    left: DataFrame,
    right: DataFrame,
    count_cols: tuple[str, str] = ("left_count", "right_count"),
) -> DataFrame:
    """Return rows whose occurrence counts differ between the two inputs, with both counts.

    The comparison is null-safe and covers both directions in a single aggregation.
    """
    return (
        left.withColumn("_left", F.lit(True))
        .unionByName(right.withColumn("_left", F.lit(False)))
        .groupBy(*left.columns)
        .agg(
            F.count_if("_left").alias(count_cols[0]),
            F.count_if(~F.col("_left")).alias(count_cols[1]),
        )
        .filter(f"{count_cols[0]} <> {count_cols[1]}")
    )
