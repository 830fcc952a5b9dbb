"""Test streaming jobs across restarts, batch replays and late data. All input is synthetic."""

from collections.abc import Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledger_marts import Warehouse
from ledger_marts.sources import tables
from ledger_marts.sources.feeds import ACCOUNT_FEED, POSTING_FEED
from ledger_marts.sources.text_lines import stream_lines
from ledger_marts.streaming import alerts, batches, ingest, marts
from ledger_marts.streaming.batches import current
from ledger_marts.streaming.booking import start_booking
from tests import small_bank
from tests.helpers import arrow_table, assert_rows, csv_text, create_df, write_files


class Inbox:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, folder: Path, columns: Mapping[str, str]) -> None:
        folder.mkdir()
        self.folder, self.columns = folder, columns
        schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def receive(self, rows: Sequence[tuple]) -> None:
        pq.write_table(
            arrow_table(self.columns, rows), self.folder / f"{uuid4().hex}.parquet"
        )


@pytest.fixture
def postings(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox", tables.POSTINGS.columns)


def run_available_now(start_query, *query_args) -> None:
    start_query(*query_args, availableNow=True).awaitTermination()


def crash_after_write(
    warehouse, method_name: str, monkeypatch, start_query, *query_args
) -> None:
    """Run a job that fails after a write, before its batch is checkpointed."""
    original_write = getattr(warehouse, method_name)

    def write_and_fail(*args):
        original_write(*args)
        raise RuntimeError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the"
    ):
        patch.setattr(warehouse, method_name, write_and_fail)
        run_available_now(start_query, *query_args)


def test_turnover_counts_replayed_batch_once(warehouse, postings, monkeypatch):
    job = (marts.start_turnover, warehouse, postings.stream)
    postings.receive(small_bank.POSTINGS[1:3])
    run_available_now(*job)
    postings.receive([small_bank.POSTINGS[0], small_bank.POSTINGS[3]])
    crash_after_write(warehouse, "overwrite", monkeypatch, *job)
    run_available_now(*job)
    assert_rows(
        current(warehouse, marts.LIVE_TURNOVER).drop("legs"), small_bank.TURNOVER
    )


def test_balances_start_from_opening_snapshot(spark, warehouse, postings):
    timestamped_rows = [
        (*row, f"1998-01-09 0{9 - i}:00:00")
        for i, row in enumerate(small_bank.POSTINGS[:4])
    ]
    for rows in (
        timestamped_rows[:1],
        [*timestamped_rows[1:], ("1997-12-31", 1, 3, "5.00", "1998-02-01 00:00:00")],
    ):
        postings.receive(rows)
        run_available_now(
            marts.start_balances,
            warehouse,
            small_bank.make_books(spark),
            postings.stream,
        )
    assert_rows(
        current(warehouse, marts.LIVE_BALANCES),
        [
            (1, "120.00", 4, "1998-01-09 09:00:00"),
            (2, "-5.50", 1, "1998-01-09 07:00:00"),
            (3, "64.50", 3, "1998-01-09 09:00:00"),
            (4, "7.00", 0, None),
        ],
    )


def test_form101_turnover_merges_rows_with_null_ledger_account(
    spark, warehouse, postings
):
    books = small_bank.make_books(
        spark, accounts=[(1, "", None, "A", 1), (2, "", None, "A", 2)]
    )
    for _ in range(2):
        postings.receive([("1998-01-05", 1, 2, "4.00")])
        run_available_now(
            marts.start_form101_turnover, warehouse, books, postings.stream
        )
    expected_row = (
        "1998-01-01",
        None,
        "A",
        "8.00",
        "0.00",
        "8.00",
        "0.00",
        "8.00",
        "8.00",
    )
    assert_rows(current(warehouse, marts.LIVE_FORM101), [expected_row])


def test_velocity_alert_window_spans_midnight(warehouse, postings):
    for amount, day_and_time, row_count in (
        ("1.00", "01 23:15:00", 4),
        ("9.00", "02 00:14:59", 1),
    ):
        postings.receive(
            [("2024-01-01", 7, 8, amount, f"2024-01-{day_and_time}")] * row_count
        )
        run_available_now(alerts.start_debit_velocity, warehouse, postings.stream)
    expected_alert = (7, "2024-01-01 23:15:00", 5, "13.00", "9.00")
    assert_rows(current(warehouse, alerts.VELOCITY_ALERTS), [expected_alert])


def test_late_success_event_clears_overdue_alert(spark, warehouse, tmp_path):
    log_inbox = Inbox(spark, tmp_path / "inbox", tables.ETL_LOG.columns)
    log_inbox.receive([("run", "load", None, "STARTED", "2024-01-01 23:55:00")] * 2)
    run_available_now(alerts.start_load_monitor, warehouse, log_inbox.stream)
    overdue_alert = ("run", "load", "2024-01-01 23:55:00", "overdue", None)
    assert_rows(current(warehouse, alerts.STEP_ALERTS), [overdue_alert])
    log_inbox.receive([("run", "load", None, "SUCCEEDED", "2024-01-02 00:05:00")])
    run_available_now(alerts.start_load_monitor, warehouse, log_inbox.stream)
    assert current(warehouse, alerts.STEP_ALERTS).isEmpty()


def test_posting_files_are_ingested_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    line = "2024-01-01,1,2,3.00,x"
    write_files(inbox, a=csv_text(POSTING_FEED, line, line))
    job = (ingest.start_posting_ingest, warehouse, stream_lines(spark, str(inbox)))
    crash_after_write(warehouse, "overwrite", monkeypatch, *job)
    write_files(inbox, b=csv_text(POSTING_FEED, "broken", line))
    run_available_now(*job)
    source_locations = [("a.csv", 2), ("a.csv", 3), ("b.csv", 3)]
    expected = [
        (*location, "2024-01-01", 1, 2, "3.00", "x") for location in source_locations
    ]
    assert_rows(current(warehouse, ingest.POSTING_LINES), expected)
    quarantined_df = warehouse.read(tables.QUARANTINE).select(
        "file_name", "line_no", "record"
    )
    assert_rows(quarantined_df, [("b.csv", 2, "broken")])


def test_older_account_record_does_not_overwrite_newer_record(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    accounts_df = small_bank.make_books(spark).accounts.filter("account_id < 3")
    files = {
        "a": ["8,2024-01-01,1,newer,40101,A,1"],
        "b": ["7,2024-01-02,1,older,40101,A,1", "9,2024-01-02,2,bad,401,A,1"],
    }
    for name, lines in files.items():
        write_files(inbox, **{name: csv_text(ACCOUNT_FEED, *lines)})
        account_stream = ACCOUNT_FEED.stream(spark, str(inbox))
        run_available_now(
            ingest.start_account_upsert, warehouse, accounts_df, account_stream
        )
    expected = [(1, "newer", "40101", "A", 1, 8), (*small_bank.ACCOUNTS[1], None)]
    assert_rows(current(warehouse, ingest.LIVE_ACCOUNTS), expected)
    quarantined_df = warehouse.read(tables.QUARANTINE).select(
        "file_name", "reject_reason"
    )
    assert_rows(quarantined_df, [("b.csv", "ledger_account")])


def test_velocity_alerts_include_debits_with_null_entry_time(warehouse, postings):
    postings.receive([("2024-01-01", 7, 8, "1.00")])
    run_available_now(alerts.start_debit_velocity, warehouse, postings.stream)
    assert_rows(
        current(warehouse, alerts.VELOCITY_ALERTS), [(7, None, 1, "1.00", "1.00")]
    )


def test_partitions_are_compacted_and_batch_replay_is_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    monkeypatch.setattr(batches, "MAX_DATED_BATCHES", 4)
    table = marts.LIVE_TURNOVER
    nonempty_batch_ids = set()
    reader = Warehouse(spark, warehouse.root, f"reader_{warehouse.prefix}")
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8, 9, 10, 11):
        rows = [("2024-01-01", 1, "1.00", "0.00", 1)] * (batch_id not in (2, 4, 5))
        nonempty_batch_ids.update([batch_id] * len(rows))
        batches.record(
            warehouse, table, create_df(spark, table.columns, rows), batch_id
        )
        assert_rows(current(reader, table).select("legs"), [(len(nonempty_batch_ids),)])
    slots_df = warehouse.read(table).select("batch_slot")
    assert_rows(slots_df, zip(["1x1", "2x1", "4x1", "4x2", "4x3"]))


def posting(account_id: int) -> tuple:
    return "1998-01-01", account_id, account_id, "1.00", "1998-01-01 12:00:00"


def account_line(account_id: int) -> tuple:
    return "a.csv", account_id, f"{account_id},1998-01-01,{account_id},name,40101,A,1"


def log_entry(run_number: int) -> tuple:
    return f"run {run_number}", "load", None, "STARTED", "1998-01-01 12:00:00"


@pytest.mark.parametrize(
    "job", ["turnover", "balances", "velocity", "accounts", "monitor"]
)
def test_batch_writes_only_affected_keys_regardless_of_table_size(
    spark, warehouse, tmp_path, monkeypatch, job
):
    books = small_bank.make_books(
        spark, accounts=[(i, "", "40101", "A", 1) for i in range(1000)]
    )
    line_columns = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
    columns, make_row, *job_spec = {
        "turnover": (tables.POSTINGS.columns, posting, marts.start_turnover, warehouse),
        "balances": (
            tables.POSTINGS.columns,
            posting,
            marts.start_balances,
            warehouse,
            books,
        ),
        "velocity": (
            tables.POSTINGS.columns,
            posting,
            alerts.start_debit_velocity,
            warehouse,
        ),
        "accounts": (
            line_columns,
            account_line,
            ingest.start_account_upsert,
            warehouse,
            books.accounts,
        ),
        "monitor": (
            tables.ETL_LOG.columns,
            log_entry,
            alerts.start_load_monitor,
            warehouse,
        ),
    }[job]
    inbox = Inbox(spark, tmp_path / "inbox", columns)
    original_insert = Warehouse._insert
    rows_written = []

    def insert_and_count_rows(*args, **kwargs):
        metrics = original_insert(*args, **kwargs)
        rows_written[-1] += metrics["rows"]
        return metrics

    monkeypatch.setattr(Warehouse, "_insert", insert_and_count_rows)
    for keys in (range(100), range(3), range(100, 1000), range(3)):
        rows_written.append(0)
        inbox.receive([make_row(key) for key in keys] * 5)
        run_available_now(*job_spec, inbox.stream)
    # Three keys, each written to one or two tables; a debit burst falls in four sliding 1h windows.
    assert (
        rows_written[1]
        == rows_written[3]
        == {"monitor": 3 + 3, "velocity": 3 + 12}.get(job, 3)
    )


def test_booking_loads_fact_table_and_marts_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    books = small_bank.make_books(spark)
    lines = [f"{','.join(map(str, row))}," for row in small_bank.POSTINGS]
    write_files(inbox, a=csv_text(POSTING_FEED, lines[2], lines[4]))
    periods = small_bank.PERIOD, small_bank.PERIOD
    job = (start_booking, warehouse, books, *periods, stream_lines(spark, str(inbox)))
    run_available_now(*job)

    original_append = warehouse.append

    def append_one_posting_and_fail(table, df):
        if table is not tables.POSTINGS:
            return original_append(table, df)
        original_append(table, df.orderBy("posting_date").limit(1))
        raise RuntimeError("lost the cluster")

    write_files(inbox, b=csv_text(POSTING_FEED, lines[0], "broken", lines[1], lines[3]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the"
    ):
        patch.setattr(warehouse, "append", append_one_posting_and_fail)
        run_available_now(*job)
    run_available_now(*job)

    postings_df = warehouse.read(tables.POSTINGS).filter("entered_at IS NOT NULL")
    assert_rows(postings_df.select(*postings_df.columns[:4]), small_bank.POSTINGS[:4])
    assert_rows(warehouse.read(tables.TURNOVER_MART), small_bank.TURNOVER)
    assert_rows(warehouse.read(tables.BALANCE_MART), small_bank.BALANCES)
    quarantined_df = warehouse.read(tables.QUARANTINE).select("record", "reject_reason")
    assert_rows(quarantined_df, [(lines[4], "outside_period"), ("broken", "shape")])
    assert_rows(
        warehouse.read(tables.ETL_LOG)
        .filter("step = 'book_batch_1'")
        .select("status", "rows_written"),
        [("STARTED", None), ("FAILED", None), ("STARTED", None), ("SUCCEEDED", 3)],
    )
