"""Deduplicate and upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.operators.conform import assert_rows


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` value.

    The result is independent of row order. Exact duplicates are allowed, but null keys and ties
    between different rows fail the job. Map-side aggregation reduces hot keys before the shuffle.
    """
    rank = F.col(order_by) if order_by else F.lit(0)
    hashed = rows.select(
        *keys, rank.alias("_rank"), F.struct(*rows.columns).alias("_row")
    ).withColumn(
        "_content", F.xxhash64("_row", *(F.isnull(f"_row.{c}") for c in rows.columns))
    )
    # Tied rows are exact duplicates if and only if their minimum and maximum hashes match.
    latest = hashed.groupBy(*keys).agg(
        F.expr("max(struct(_rank, _content, _row)) AS winner"),
        F.expr("max(struct(_rank, ~_content AS _content)) AS rival"),
    )
    key_json = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    keys_not_null = F.expr(
        " AND ".join(f"winner._row.`{name}` IS NOT NULL" for name in keys)
    )
    no_conflict = F.expr("winner._content = ~rival._content")
    latest = assert_rows(
        latest, keys_not_null, F.format_string("null in key %s", key_json)
    )
    latest = assert_rows(
        latest, no_conflict, F.format_string("rows tie for key %s", key_json)
    )
    return latest.select(
        *(c if c in keys else f"winner._row.{c}" for c in rows.columns)
    )


def replace_by_key(
    target: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``rows``, which must be unique by key, into ``target``, replacing any matching rows.

    The target is not shuffled when the incoming keys are small enough to broadcast.
    """
    unchanged = target.join(rows.select(*keys), list(keys), "left_anti")
    return unchanged.select(*target.columns).unionByName(rows.select(*target.columns))


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """Upsert the batch's latest row per key, overwriting all target columns, even with nulls."""
    return replace_by_key(target, latest_per_key(batch, keys, order_by), keys)
