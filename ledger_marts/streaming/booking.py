"""Stream incoming posting files into the posting fact table and the turnover and balance marts."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_marts.ledger.books import Books
from ledger_marts.ledger.turnover import compute_daily_turnover
from ledger_marts.period import Period
from ledger_marts.plans.load import with_period_check
from ledger_marts.plans.marts import (
    reopen_books_from_mart,
    refresh_balance_mart,
    refresh_turnover_mart,
)
from ledger_marts.plans.quarantine import quarantine_invalid_records
from ledger_marts.plans.run_log import RunLog
from ledger_marts.sources import folders
from ledger_marts.sources.feeds import POSTING_FEED
from ledger_marts.sources.tables import BALANCE_MART, POSTINGS, TURNOVER_MART
from ledger_marts.sources.warehouse import Warehouse
from ledger_marts.streaming.batches import start


def start_booking(
    warehouse: Warehouse,
    books: Books,
    open_period: Period,
    mart_period: Period,
    lines: DataFrame,
    **trigger: object,
) -> StreamingQuery:
    """Append valid lines in ``open_period`` to the posting fact exactly once; quarantine the rest.

    ``lines`` must come from ``stream_lines`` or already have line numbers. ``books`` provides the
    accounts and opening balances. The marts cover ``mart_period`` and are backfilled first if any
    of its dates are missing. Each micro-batch is recorded as a step in the run log.

    All reports read these tables, so each batch recomputes turnover for its own dates and balances
    from its earliest date onward. Closed days are neither read nor written. If that is still too
    slow, ``streaming.marts`` maintains separate tables at a cost that depends only on batch size.
    """
    if not mart_period.start <= open_period.start <= open_period.end <= mart_period.end:
        raise ValueError(
            f"the marts must hold all open days: {open_period} is not in {mart_period}"
        )
    feed = with_period_check(POSTING_FEED, open_period)
    log = RunLog(warehouse)

    def read_books() -> Books:
        return books.with_table(POSTINGS, warehouse.read(POSTINGS))

    def refresh_marts(days: list[date]) -> None:
        turnover = compute_daily_turnover(warehouse.read_days(POSTINGS, days))
        warehouse.replace_days(TURNOVER_MART, turnover, days)
        refresh_period = Period(min(days), mart_period.end)
        current_books = read_books()
        if refresh_period.start > mart_period.start:
            current_books = reopen_books_from_mart(
                warehouse, current_books, refresh_period.eve
            )
        refresh_balance_mart(
            warehouse, current_books, refresh_period, warehouse.read(TURNOVER_MART)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            log.step(f"book_batch_{batch_id}", POSTINGS) as step_result,
            folders.staging_folder(warehouse.spark) as staging_path,
        ):
            records = feed.records(batch_df, staging_path)
            validation = quarantine_invalid_records(
                warehouse, POSTINGS, records, delivery=f"batch-{batch_id}"
            )
            step_result.rows_written = validation.rows_read - validation.rows_rejected
            if days := validation.good.select(F.collect_set("posting_date")).first()[0]:
                _append_idempotently(
                    warehouse, feed.as_table_rows(validation.good), days, batch_id
                )
                refresh_marts(days)

    if not warehouse.days(BALANCE_MART).issuperset(mart_period.days()):
        with log.step("fill_marts", BALANCE_MART) as backfill_result:
            refresh_turnover_mart(warehouse, warehouse.read(POSTINGS), mart_period)
            turnover = warehouse.read(TURNOVER_MART)
            backfill_result.rows_written = refresh_balance_mart(
                warehouse, read_books(), mart_period, turnover
            )
    return start(warehouse, POSTINGS, lines, process_batch, **trigger)


def _append_idempotently(
    warehouse: Warehouse, postings: DataFrame, days: list[date], batch_id: int
) -> None:
    """Append only the postings that earlier attempts at this batch did not write.

    Postings have no primary key, but all rows in a batch share ``entered_at``, the microsecond
    timestamp of its first attempt. The timestamp is saved as a marker file before any rows are
    written, so a retry can use it to identify them.
    """
    marker_dir = f"{warehouse.root}/_entry_times/{batch_id}"
    markers = folders.list_folder(warehouse.spark, marker_dir)
    first_attempt_ts = (
        markers[0] if markers else f"{datetime.now(UTC):%Y-%m-%d_%H.%M.%S.%f}"
    )
    folders.touch(warehouse.spark, f"{marker_dir}/{first_attempt_ts}")
    entered_at = F.to_timestamp_ntz(
        F.lit(first_attempt_ts), F.lit("yyyy-MM-dd_HH.mm.ss.SSSSSS")
    )
    new_postings = postings.withColumn("entered_at", entered_at)
    if markers:
        existing = warehouse.read_days(POSTINGS, days)
        new_postings = new_postings.exceptAll(
            existing.filter(F.col("entered_at") == entered_at)
        )
    warehouse.append(POSTINGS, new_postings)
