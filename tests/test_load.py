"""Tests for feed ingestion and the month-end close, using synthetic valid and invalid files."""

from dataclasses import replace
from datetime import date

import pytest

from ledger_marts import CsvFormat, Feed, Period, Table, Warehouse, WarehouseError
from ledger_marts.controls.form101 import compute_late_restatement
from ledger_marts.controls.integrity import reconcile_balances
from ledger_marts.controls.postings import (
    summarize_daily_controls,
    compute_entry_lag,
    find_duplicate_payments,
)
from ledger_marts.plans.close import close_period
from ledger_marts.plans.exchange import import_form101
from ledger_marts.plans.load import (
    LoadCounts,
    load_sources_with_summary,
    load_postings,
    load_records,
    load_sources,
)
from ledger_marts.plans.quarantine import BadDelivery
from ledger_marts.plans.run_log import RunLog
from ledger_marts.plans.whole_files import load_valid_files
from ledger_marts.reports.network import trace_unregistered_funds
from ledger_marts.sources import tables
from ledger_marts.sources.feeds import (
    ACCOUNT_FEED,
    BALANCE_FEED,
    CURRENCY_FEED,
    FORM101_FEED,
    POSTING_FEED,
    RATE_FEED,
)
from ledger_marts.sources.text_lines import read_lines
from tests import small_bank
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    csv_text,
    write_feed_file,
    create_df,
    write_files,
)


def read_etl_log(warehouse: Warehouse):
    return warehouse.read(tables.ETL_LOG).select("step", "status", "rows_written")


def test_account_load_upserts_quarantines_and_logs_each_run(spark, warehouse, tmp_path):
    warehouse.append(tables.ACCOUNTS, small_bank.make_books(spark).accounts)
    path = write_feed_file(
        tmp_path,
        ACCOUNT_FEED,
        "7,2024-01-01,1,,01101,L,2",
        "5,2024-01-09,1,older but later,40101,A,1",
        "9,2024-01-09,1,newest but bad,40101,a,1",
        '3,2024-01-01, 005 ," two\nlines ", 40102 ,L,1',
        '4,2024-01-01,6,"",40102,L,1',
    )
    for _ in range(2):
        assert load_records(warehouse, ACCOUNT_FEED, path) == LoadCounts(5, 1, 3)
    upserted_rows = [
        (1, None, "01101", "L", 2),
        (5, " two\nlines ", "40102", "L", 1),
        (6, "", "40102", "L", 1),
    ]
    assert_rows(
        warehouse.read(tables.ACCOUNTS), upserted_rows + small_bank.ACCOUNTS[1:]
    )
    (rejected,) = warehouse.read(tables.QUARANTINE).collect()
    assert (rejected.target_table, rejected.file_name) == (
        "ds.md_account_d",
        "accounts.csv",
    )
    assert rejected.reject_reason == "side" and "newest but bad" in rejected.record
    log_entries = [
        ("load_accounts", "STARTED", None),
        ("load_accounts", "SUCCEEDED", 3),
    ]
    assert_rows(read_etl_log(warehouse), log_entries * 2)


def test_strict_load_fails_before_writing_to_target(warehouse, tmp_path):
    path = write_feed_file(
        tmp_path, CURRENCY_FEED, "1,2024-01-01,1,001,true", "2,2024-01-01,2,36,false"
    )
    with pytest.raises(BadDelivery, match="1 of 2 records"):
        load_records(warehouse, CURRENCY_FEED, path, strict=True)
    assert warehouse.read(tables.CURRENCIES).isEmpty()
    (failure,) = warehouse.read(tables.ETL_LOG).filter("status = 'FAILED'").collect()
    assert failure.error_text.startswith("BadDelivery: 1 of 2")


def test_custom_dimension_loads_from_feed_definition(warehouse, tmp_path):
    branches = Table(
        "ds.md_branch_d", {"code": "string", "closed": "date"}, keys=("code",)
    )
    feed = Feed(
        "branches",
        branches,
        CsvFormat("|", date_format="MM/dd/yyyy"),
        forms={"code": "[A-Z]{2}"},
        optional=("closed",),
        envelope={},
        order_by=None,
    )
    path = write_feed_file(
        tmp_path, feed, "AA|", "AA|", "BB|12/31/2023", "CC|31/12/2023", "d|"
    )
    assert load_records(warehouse, feed, path) == LoadCounts(5, 2, 2)
    assert_rows(warehouse.read(branches), [("AA", None), ("BB", "2023-12-31")])


@pytest.mark.parametrize(
    ("feed", "line", "row"),
    [
        (ACCOUNT_FEED, "1;Счёт №1;01101;A;2", (1, "Счёт №1", "01101", "A", 2)),
        (
            POSTING_FEED,
            "02.01.1998;1;2;3,5;Счёт",
            ("1998-01-02", 1, 2, "3.50", None, "Счёт", None),
        ),
    ],
)
def test_loads_windows_1251_files_without_envelope_columns(
    warehouse, tmp_path, feed, line, row
):
    localized_feed = replace(
        feed,
        csv=CsvFormat(";", "windows-1251", "dd.MM.yyyy", ","),
        envelope={},
        order_by=None,
    )
    (tmp_path / "file.csv").write_text(
        csv_text(localized_feed, line), "windows-1251", newline="\r\n"
    )
    load_sources(
        warehouse,
        {localized_feed: str(tmp_path / "file.csv")},
        small_bank.PERIOD,
        strict=True,
    )
    assert_rows(warehouse.read(feed.table), [row])


def test_posting_load_overwrites_partitions_in_period(spark, warehouse, tmp_path):
    warehouse.append(tables.POSTINGS, small_bank.make_books(spark).postings)
    lines = [
        "1998-01-02,1,2,3.00,",
        '1998-01-02,1,2,3.00,"unclosed',
        "1998-01-02,1,2,3,",
        "",
    ]
    path = write_feed_file(tmp_path, POSTING_FEED, *lines, "1998-01-04,1,2,3.00,")
    period = Period(date(1998, 1, 2), date(1998, 1, 3))
    for _ in range(2):
        assert load_postings(warehouse, path, period) == LoadCounts(4, 2, 2)
    unchanged_rows = [row for row in small_bank.POSTINGS if row[0] != "1998-01-03"]
    stored_df = warehouse.read(tables.POSTINGS).drop(
        "entered_at", "narrative", "category"
    )
    assert_rows(stored_df, unchanged_rows + [("1998-01-02", 1, 2, "3.00")] * 2)
    assert_rows(
        warehouse.read(tables.QUARANTINE).select("line_no", "record", "reject_reason"),
        [(3, lines[1], "shape"), (6, "1998-01-04,1,2,3.00,", "outside_period")],
    )


def test_posting_load_preserves_entry_metadata_and_control_coverage(
    spark, warehouse, tmp_path
):
    duplicate = ("1998-01-01", 1, 3, "10.00")
    books = small_bank.make_books(spark)
    existing_rows = [
        (*duplicate, "1998-02-02 09:05:00", "b", None),
        (*duplicate, "1998-02-02 09:00:00", "a", "fee"),
    ]
    warehouse.append(
        tables.POSTINGS, create_df(spark, tables.POSTINGS.columns, existing_rows)
    )
    lines = [f"1998-01-01,1,3,10.00,{narrative}" for narrative in "zyx"] + [
        "1998-01-02,77,4,5.00,"
    ]
    path = write_feed_file(tmp_path, POSTING_FEED, *lines)
    expected = [
        (*duplicate, "1998-02-02 09:00:00", "z", "fee"),
        (*duplicate, "1998-02-02 09:05:00", "y", None),
        (*duplicate, None, "x", None),
        ("1998-01-02", 77, 4, "5.00", None, None, None),
    ]
    for _ in range(2):
        load_postings(warehouse, path, small_bank.PERIOD)
        assert_rows(warehouse.read(tables.POSTINGS), expected)

    loaded_df = warehouse.read(tables.POSTINGS)
    assert_rows(
        find_duplicate_payments(loaded_df),
        [
            (*duplicate, expected[0][4], expected[1][4], 2, "10.00"),
            (*duplicate, None, None, 1, "0.00"),
        ],
    )
    assert_rows(
        trace_unregistered_funds(loaded_df, books.accounts, max_hops=2), [(4, 1, None)]
    )
    assert_rows(
        compute_entry_lag(loaded_df),
        [
            ("1998-01-01", 2, 2, "20.00", 0.5, "15.00"),
            ("1998-01-01", None, 2, "15.00", 1.0, "0.00"),
        ],
    )
    assert_rows(
        summarize_daily_controls(loaded_df, books.accounts, small_bank.PERIOD),
        [
            ("1998-01-01", 3, 1, 1, 2, 2, 0),
            ("1998-01-02", 1, 1, 0, 0, 0, 1),
            ("1998-01-03", *[0] * 6),
        ],
    )
    snapshots_df = create_df(
        spark, tables.SNAPSHOTS.columns, [("1998-01-02", 4, "0.00")]
    )
    books = books.with_table(tables.POSTINGS, loaded_df).with_table(
        tables.SNAPSHOTS, snapshots_df
    )
    assert_rows(
        reconcile_balances(books, small_bank.PERIOD).select("status"), [("untimed",)]
    )
    restated_df = compute_late_restatement(books, small_bank.PERIOD).select(
        "closing_then", "closing_now"
    )
    assert_rows(restated_df, [(None, "30.00"), (None, "35.00")])


def test_loads_dimensions_before_facts_and_reports_row_counts(warehouse, tmp_path):
    rates = [
        "1;01.01.2024;2;01.01.2024;1,5",
        "2;01.01.2024;2;01.01.2024;1,25",
        "3;01.01.2024;2;;0",
    ]
    sources = {
        BALANCE_FEED: write_feed_file(
            tmp_path, BALANCE_FEED, "1,2024-01-01,2023-12-31,1,5"
        ),
        RATE_FEED: write_feed_file(tmp_path, RATE_FEED, *rates),
    }
    summary_df = load_sources_with_summary(warehouse, sources)
    assert_rows(
        summary_df,
        [("ds.md_rate_d", 3, 1, 1, 0, 1), ("ds.ft_balance_f", 1, 0, 1, 0, 1)],
    )
    assert_rows(warehouse.read(tables.RATES), [(2, "2024-01-01", "1.250000")])
    assert (
        warehouse.read(tables.ETL_LOG).orderBy("logged_at").first().step == "load_rates"
    )


def test_resumed_run_retries_only_interrupted_step(warehouse, tmp_path, monkeypatch):
    feed_paths = small_bank.deliveries(tmp_path)
    sources = {feed: feed_paths[feed] for feed in (BALANCE_FEED, POSTING_FEED)}

    def crash_after_partial_write(table, df, days):
        warehouse.append(table, df.limit(3))
        raise SimulatedCrash

    first_run_log = RunLog(warehouse)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse, "replace_days", crash_after_partial_write)
        load_sources(warehouse, sources, small_bank.DELIVERED, first_run_log)
    load_sources(
        warehouse,
        sources,
        small_bank.DELIVERED,
        RunLog(warehouse, first_run_log.run_id),
    )
    assert warehouse.read(tables.POSTINGS).count() == len(small_bank.POSTINGS)
    assert_rows(
        read_etl_log(warehouse),
        [("load_balances", "STARTED", None), ("load_balances", "SUCCEEDED", 3)]
        + [("load_postings", "STARTED", None)] * 2
        + [("load_postings", "SUCCEEDED", 5)],
    )


def test_rerun_skips_loaded_files_and_loads_corrected_file(spark, warehouse, tmp_path):
    valid = "2024-01-01,1,2,3.00,x"
    invalid = "2024-01-01,1,2,n/a,x"
    input_dir = tmp_path / "files"
    write_files(
        input_dir,
        a=csv_text(POSTING_FEED, valid, valid),
        b=csv_text(POSTING_FEED, valid, invalid),
    )
    log = RunLog(warehouse, "nightly")
    log_df = load_valid_files(warehouse, read_lines(spark, str(input_dir)), log)
    assert_rows(
        log_df.filter("status <> 'STARTED'").drop("error_text"),
        [("a.csv", "SUCCEEDED", 2, None, None), ("b.csv", "FAILED", None, 1, 3)],
    )
    write_files(input_dir, b=csv_text(POSTING_FEED, valid))
    load_valid_files(warehouse, read_lines(spark, str(input_dir)), log)
    assert warehouse.read(tables.POSTINGS).count() == 3
    assert log.entries().count() == 6


def test_file_with_unknown_load_status_is_not_reappended(spark, warehouse, tmp_path):
    lines_df = read_lines(
        spark, write_feed_file(tmp_path, POSTING_FEED, "2024-01-01,1,2,3.00,x")
    )
    log = RunLog(warehouse, "nightly")
    with pytest.raises(SimulatedCrash), log.step("postings.csv", tables.POSTINGS):
        raise SimulatedCrash
    with pytest.raises(WarehouseError, match="stopped while loading postings.csv"):
        load_valid_files(warehouse, lines_df, log)


def test_revised_form101_file_overwrites_its_period(spark, warehouse, tmp_path):
    existing_df = create_df(spark, tables.FORM101.columns, small_bank.FORM101)
    warehouse.append(tables.FORM101_IMPORTED, existing_df)
    january = "2023-01-01,2023-01-31"
    path = write_feed_file(
        tmp_path,
        FORM101_FEED,
        f"1,2023-02-01,{january},01101,A" + ",1" * 12,
        f"2,2023-02-01,{january},01102,A" + ",1" * 12,
        f"3,2023-02-09,{january},01101,A" + ",2" * 12,
        f"4,2023-02-20,{january},01101,A" + ",x" * 12,
    )
    assert import_form101(warehouse, path) == 1
    revised_row = (*january.split(","), "01101", "A", *["2.00"] * 12)
    assert_rows(
        warehouse.read(tables.FORM101_IMPORTED), [revised_row, *small_bank.FORM101]
    )


def test_period_close_stops_at_first_failed_step(warehouse, tmp_path):
    sources = small_bank.deliveries(tmp_path) | {
        CURRENCY_FEED: str(tmp_path / "missing")
    }
    dates = (small_bank.DELIVERED, small_bank.OPENING_DATE, small_bank.PERIOD)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        close_period(warehouse, sources, *dates, str(tmp_path / "out"))
    log_entries = [
        ("load_currencies", "STARTED", None),
        ("load_currencies", "FAILED", None),
    ]
    assert_rows(read_etl_log(warehouse), log_entries)
