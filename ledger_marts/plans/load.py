"""Load incoming CSV files into the detail tables, with validation, upserts and run logging.

All loads are idempotent. When a run is resumed, a load that has already succeeded is skipped and
returns None.
"""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.operators.running import with_running_aggregates
from ledger_marts.operators.sizing import HotKeys
from ledger_marts.operators.upsert import latest_per_key
from ledger_marts.period import Period
from ledger_marts.plans.quarantine import quarantine_invalid_records
from ledger_marts.plans.run_log import RunLog
from ledger_marts.sources import folders
from ledger_marts.sources.feeds import POSTING_FEED, Feed
from ledger_marts.sources.warehouse import Warehouse

_PAYMENT_KEYS = ("posting_date", "debit_account_id", "credit_account_id", "amount")
_SUMMARY_SCHEMA = (
    "target_table string, rows_read bigint, rows_rejected bigint, rows_loaded bigint, "
    "rows_before bigint, rows_after bigint"
)


class LoadCounts(NamedTuple):
    """Counts of records read, records quarantined and keys loaded (rows loaded, for postings)."""

    rows_read: int
    rows_rejected: int
    rows_loaded: int


def _step_name(feed: Feed) -> str:
    return f"load_{feed.name}"


def load_records(
    warehouse: Warehouse,
    feed: Feed,
    path: str,
    log: RunLog | None = None,
    strict: bool = False,
) -> LoadCounts | None:
    """Upsert a feed's files into its target table (a dimension or the balance snapshots).

    For each key, the latest valid record is inserted or replaces the entire existing row.
    """
    log, table = log or RunLog(warehouse), feed.table
    if log.finished(_step_name(feed)):
        return None
    with (
        log.step(_step_name(feed), table) as step_result,
        folders.staging_folder(warehouse.spark) as staging_dir,
    ):
        validation = quarantine_invalid_records(
            warehouse, table, feed.read(warehouse.spark, path, staging_dir), strict
        )
        valid_df = validation.good.select(*feed.columns)
        latest_df = latest_per_key(valid_df, table.keys, feed.order_by)
        step_result.rows_written = warehouse.upsert(
            table, feed.as_table_rows(latest_df)
        )
    return LoadCounts(
        validation.rows_read, validation.rows_rejected, step_result.rows_written
    )


def load_postings(
    warehouse: Warehouse,
    path: str,
    period: Period,
    log: RunLog | None = None,
    strict: bool = False,
    feed: Feed = POSTING_FEED,
) -> LoadCounts | None:
    """Overwrite the postings for ``period`` with those in the files.

    Postings have no primary key, and identical lines are separate payments. The files must
    therefore cover the whole period: missing days are cleared, and lines outside the period are
    quarantined. The files have no entry time or category, so a redelivered posting keeps its
    existing values for both.
    """
    log = log or RunLog(warehouse)
    if log.finished(_step_name(feed)):
        return None
    with (
        log.step(_step_name(feed), feed.table) as step_result,
        folders.staging_folder(warehouse.spark) as staging_dir,
    ):
        records = with_period_check(feed, period).read(
            warehouse.spark, path, staging_dir
        )
        validation = quarantine_invalid_records(warehouse, feed.table, records, strict)
        postings = feed.as_table_rows(validation.good)
        if redelivered_days := warehouse.days(feed.table).intersection(period.days()):
            postings = _match_stored_entries(
                validation.good, warehouse.read_days(feed.table, redelivered_days)
            )
        step_result.rows_written = warehouse.replace_days(
            feed.table, postings, period.days()
        )
    return LoadCounts(
        validation.rows_read, validation.rows_rejected, step_result.rows_written
    )


def with_period_check(feed: Feed, period: Period) -> Feed:
    """Return a copy of the posting feed that also rejects records dated outside ``period``."""
    in_period_sql = (
        f"posting_date BETWEEN DATE '{period.start}' AND DATE '{period.end}'"
    )
    return replace(feed, checks={**feed.checks, "outside_period": in_period_sql})


def _match_stored_entries(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Left join incoming lines to existing postings on the payment keys and occurrence number.

    Among identical payments, the n-th line matches the n-th existing posting; extra lines stay
    unmatched. Null entry times sort last, so reloading produces the same matches.
    """
    hot_keys = HotKeys(
        incoming_df.select(*_PAYMENT_KEYS).union(existing_df.select(*_PAYMENT_KEYS)),
        _PAYMENT_KEYS,
    )
    running_count = {"copy": F.lit(1)}
    null_flags = {"untimed": F.isnull("entered_at"), "unlabelled": F.isnull("category")}
    order_by = ["untimed", "entered_at", "unlabelled", "category"]
    numbered_existing_df = with_running_aggregates(
        existing_df.drop("narrative").withColumns(null_flags),
        _PAYMENT_KEYS,
        order_by,
        running_count,
        hot=hot_keys,
    )
    numbered_incoming_df = with_running_aggregates(
        incoming_df,
        _PAYMENT_KEYS,
        ["file_name", "line_no"],
        running_count,
        hot=hot_keys,
    )
    return numbered_incoming_df.join(
        numbered_existing_df, [*_PAYMENT_KEYS, "copy"], "left"
    )


def load_sources(
    warehouse: Warehouse,
    sources: Mapping[Feed, str],
    period: Period | None = None,
    log: RunLog | None = None,
    strict: bool = False,
) -> dict[Feed, LoadCounts | None]:
    """Load each feed from its path, dimensions first and postings last, stopping on failure.

    ``period`` is the date range covered by the posting files.
    """
    if period is None and not all(feed.table.keys for feed in sources):
        raise ValueError(
            "loading postings needs the range of days that their files hold"
        )
    log, counts = log or RunLog(warehouse), {}
    for feed in sorted(
        sources, key=lambda f: (bool(f.table.partition_by), not f.table.keys)
    ):
        if feed.table.keys:
            counts[feed] = load_records(warehouse, feed, sources[feed], log, strict)
        else:
            counts[feed] = load_postings(
                warehouse, sources[feed], period, log, strict, feed
            )
    return counts


def load_sources_with_summary(
    warehouse: Warehouse,
    sources: Mapping[Feed, str],
    period: Period | None = None,
    log: RunLog | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run :func:`load_sources` and return load counts and before/after row counts per table."""
    target_tables = [feed.table for feed in sources]
    warehouse.create(*target_tables)
    counts_before = warehouse.row_counts(target_tables)
    load_counts = load_sources(warehouse, sources, period, log, strict)
    counts_after = warehouse.row_counts(target_tables)
    summary = [
        (feed.table.name, *counts, counts_before[feed.table], counts_after[feed.table])
        for feed, counts in load_counts.items()
        if counts
    ]
    rows = F.array(*(F.struct(*map(F.lit, row)) for row in summary))
    return warehouse.spark.range(1).select(
        F.inline(rows.cast(f"array<struct<{_SUMMARY_SCHEMA}>>"))
    )
