"""Tests for mart refreshes, incremental loads and repairs, and Form 101 export and import."""

from datetime import date

import pytest

from ledger_marts import Period, WarehouseError
from ledger_marts.ledger.balances import (
    compute_daily_balances,
    compute_opening_balances,
)
from ledger_marts.ledger.turnover import compute_daily_turnover
from ledger_marts.plans.exchange import control_totals, export_form101, reimport_form101
from ledger_marts.plans.marts import (
    reopen_books_from_mart,
    extend_marts,
    refresh_balance_mart,
    refresh_form101_mart,
    refresh_turnover_mart,
    repair_marts,
)
from ledger_marts.sources import tables
from tests import small_bank
from tests.helpers import collect_row_counts, assert_rows, create_df
from tests.small_bank import PERIOD


def assert_marts_match_books(books, warehouse, period):
    turnover_df = compute_daily_turnover(books.postings, period).drop("legs")
    balances_df = compute_daily_balances(
        compute_opening_balances(books, period.start), turnover_df, period
    )
    assert collect_row_counts(
        warehouse.read_days(tables.TURNOVER_MART, period.days())
    ) == collect_row_counts(turnover_df)
    assert collect_row_counts(
        warehouse.read_days(tables.BALANCE_MART, period.days())
    ) == collect_row_counts(balances_df)


def test_refresh_overwrites_only_partitions_in_period(spark, warehouse):
    assert (
        refresh_turnover_mart(warehouse, small_bank.make_books(spark).postings, PERIOD)
        == 5
    )
    revised_books = small_bank.make_books(spark, [("1998-01-02", 1, 1, "1.00")])
    refresh_turnover_mart(
        warehouse, revised_books.postings, Period(date(1998, 1, 2), PERIOD.end)
    )
    expected = [*small_bank.TURNOVER[:2], ("1998-01-02", 1, "1.00", "1.00")]
    assert_rows(warehouse.read(tables.TURNOVER_MART), expected)


def test_daily_incremental_loads_match_full_refresh(spark, warehouse):
    for day in PERIOD.days():
        assert extend_marts(warehouse, small_bank.make_books(spark), day) == 4
    assert_rows(warehouse.read(tables.TURNOVER_MART), small_bank.TURNOVER)
    assert_rows(warehouse.read(tables.BALANCE_MART), small_bank.BALANCES)


def test_balances_carry_forward_from_mart_without_posting_history(spark, warehouse):
    refresh_balance_mart(
        warehouse, small_bank.make_books(spark), Period.ending(PERIOD.start)
    )
    books_without_history = small_bank.make_books(spark, small_bank.POSTINGS[2:])
    books = reopen_books_from_mart(warehouse, books_without_history, PERIOD.start)
    refresh_balance_mart(warehouse, books, Period.after(PERIOD.start, 2))
    assert_rows(warehouse.read(tables.BALANCE_MART), small_bank.BALANCES)


def test_incremental_load_requires_previous_day_balances(spark, warehouse):
    with pytest.raises(WarehouseError, match="before the balances of 1998-01-01"):
        extend_marts(warehouse, small_bank.make_books(spark), date(1998, 1, 2))
    assert warehouse.read(tables.TURNOVER_MART).isEmpty()


def test_late_arriving_account_balance_includes_earlier_postings(spark, warehouse):
    extend_marts(
        warehouse,
        small_bank.make_books(spark, accounts=small_bank.ACCOUNTS[:2]),
        PERIOD.start,
    )
    second_day = Period.after(PERIOD.start, 1)
    books = small_bank.make_books(spark)
    extend_marts(warehouse, books, second_day.start)
    assert_marts_match_books(books, warehouse, second_day)


def test_repair_matches_full_refresh_and_is_idempotent(spark, warehouse):
    period = Period(date(1998, 1, 2), date(1998, 1, 4))
    initial_books = small_bank.make_books(spark)
    refresh_turnover_mart(warehouse, initial_books.postings, period)
    refresh_balance_mart(warehouse, initial_books, period)
    late_postings = [
        ("1998-01-01", 4, 9, "2"),
        ("1998-01-03", 9, 4, "2"),
        ("1998-01-04", 2, 9, "1"),
    ]
    books = small_bank.make_books(spark, small_bank.POSTINGS + late_postings)
    late_postings_df = create_df(spark, tables.POSTINGS.columns, late_postings)
    assert_rows(
        repair_marts(warehouse, books, late_postings_df, period),
        [("1998-01-02", 4, "7.00", "5.00"), ("1998-01-04", 2, "-5.50", "-4.50")],
    )
    assert repair_marts(warehouse, books, late_postings_df, period).isEmpty()
    assert_marts_match_books(books, warehouse, period)


def test_form101_round_trips_and_stale_export_is_detected(spark, warehouse, tmp_path):
    export_dir = str(tmp_path / "out")
    refresh_form101_mart(warehouse, small_bank.make_books(spark, postings=[]), PERIOD)
    export_form101(warehouse, export_dir)
    refresh_form101_mart(warehouse, small_bank.make_books(spark), PERIOD)
    with pytest.raises(WarehouseError, match="differ in 4 rows"):
        reimport_form101(warehouse, export_dir)
    assert (
        export_form101(warehouse, export_dir)
        == reimport_form101(warehouse, export_dir)
        == 2
    )
    assert_rows(warehouse.read(tables.FORM101_IMPORTED), small_bank.FORM101)
    expected_totals = (
        "1998-01-01",
        "1998-01-03",
        2,
        "157.00",
        "26.50",
        "26.50",
        "186.00",
    )
    assert_rows(control_totals(spark, export_dir), [expected_totals])
