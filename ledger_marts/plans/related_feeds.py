"""Load feeds linked by foreign keys and report the outcome of every record."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.operators.conform import reject_unless
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.operators.upsert import latest_per_key
from ledger_marts.plans.quarantine import quarantine_invalid_records
from ledger_marts.plans.run_log import RunLog
from ledger_marts.sources.feeds import Feed
from ledger_marts.sources.folders import materialize, staging_folder
from ledger_marts.sources.manifest import Source
from ledger_marts.sources.warehouse import Warehouse

ORPHAN = "orphan"
_OUTCOMES_SCHEMA = "source_table string, seq bigint, outcome string"


def load_related(
    warehouse: Warehouse,
    sources: Sequence[Source],
    landing_dir: str,
    log: RunLog | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert a manifest's sources in order, reading each from its path under ``landing_dir``.

    Missing tables are created. A record is quarantined if its foreign key has no match in the
    referenced table after that table is loaded; null foreign keys are allowed. Returns each
    record's feed as ``source_table``, its ``seq`` and its ``outcome``: 'bad', 'orphan',
    'superseded' (by a newer record), 'inserted' or 'replaced'. A resumed run skips feeds it has
    already loaded.
    """
    spark = warehouse.spark
    log = log or RunLog(warehouse)
    outcomes = [
        spark.range(0).selectExpr(
            f"inline(CAST(NULL AS array<struct<{_OUTCOMES_SCHEMA}>>))"
        )
    ]
    for source in sources:
        feed = source.feed
        table = source.feed.table
        step = f"load_{source.feed.name}"
        if log.finished(step):
            continue
        with log.step(step, table) as step_result, staging_folder(spark) as staging_dir:
            records = feed.read(spark, f"{landing_dir}/{source.path}", staging_dir)
            if source.references:
                flagged_df = _mark_orphans(warehouse, source, records)
                records = materialize(flagged_df, f"{staging_dir}/marked")
            valid_df = quarantine_invalid_records(
                warehouse, table, records, strict
            ).good.select(*feed.columns)
            latest_df = materialize(
                latest_per_key(valid_df, table.keys, feed.order_by),
                f"{staging_dir}/latest",
            )
            outcomes.append(
                materialize(
                    _classify_outcomes(feed, records, latest_df, warehouse.read(table))
                )
            )
            step_result.rows_written = warehouse.upsert(
                table, feed.as_table_rows(latest_df)
            )
    return reduce(DataFrame.union, outcomes)


def _mark_orphans(
    warehouse: Warehouse, source: Source, records: DataFrame
) -> DataFrame:
    for foreign_key, parent_table in source.references.items():
        parent_keys = warehouse.read(parent_table).selectExpr(
            f"{parent_table.keys[0]} AS {foreign_key}", "true AS _known"
        )
        is_valid_reference = F.isnotnull("_known") | F.isnull(foreign_key)
        records = reject_unless(
            lookup_join(records, parent_keys, [foreign_key]), is_valid_reference, ORPHAN
        ).drop("_known")
    return records


def _classify_outcomes(
    feed: Feed, records: DataFrame, latest_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Assign a load outcome to each record.

    The latest record per key appears twice in the union. ``min`` picks its correct outcome because
    'inserted' and 'replaced' sort before 'superseded'. If the feed has no ``seq`` column, records
    with the same key and outcome collapse into one row.
    """
    keys = list(feed.table.keys)
    seq_sql = "seq" if "seq" in feed.columns else "bigint(NULL) AS seq"
    reject_outcome_sql = (
        f"nvl2(reject_reason, IF(reject_reason = '{ORPHAN}', '{ORPHAN}', 'bad'), NULL)"
    )
    default_outcomes = records.selectExpr(
        *keys, seq_sql, f"{reject_outcome_sql} AS _refused", "'superseded' AS _outcome"
    )
    upsert_outcomes = latest_df.join(
        existing_df.selectExpr(*keys, "true AS _stored"), keys, "left"
    ).selectExpr(*keys, seq_sql, "NULL", "IF(_stored, 'replaced', 'inserted')")
    return (
        default_outcomes.union(upsert_outcomes)
        .groupBy(*keys, "seq", "_refused")
        .agg(F.expr("coalesce(_refused, min(_outcome)) AS _outcome"))
        .select(
            F.lit(feed.name).alias("source_table"),
            "seq",
            F.col("_outcome").alias("outcome"),
        )
    )
