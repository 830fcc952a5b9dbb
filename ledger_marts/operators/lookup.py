"""Join fact tables to dimensions when the join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.operators.sizing import HotKeys, fits_broadcast


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join to a ``dimension`` with one row per key.

    The dimension is broadcast if it fits the threshold. Otherwise both sides are shuffled, with hot
    keys salted across tasks and their dimension rows replicated for each salt. Pass ``hot`` to
    reuse previously detected hot keys. Join keys must have the same types on both sides.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    hot = hot or HotKeys(facts, keys)
    if not hot.exist:
        return facts.join(dimension, list(keys), how)
    # The input partition ID spreads duplicate rows across salts and is stable across task retries.
    hashable_cols = (name for name, dtype in facts.dtypes if "map<" not in dtype)
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), hot.pieces)
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.pieces - 1))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(salted_dimension, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
