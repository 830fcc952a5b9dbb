"""Tests for the core accounting rules against a hand-calculated ledger."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from ledger_marts import Period
from ledger_marts.functions.clock import (
    seconds_between,
    to_time_bucket,
    time_bucket_start,
)
from ledger_marts.functions.money import TOTAL_TYPE, divide_to_cents
from ledger_marts.ledger.balances import (
    compute_daily_balances,
    compute_opening_balances,
)
from ledger_marts.ledger.form101 import build_form101
from ledger_marts.ledger.turnover import compute_daily_turnover, explode_posting_legs
from ledger_marts.queries.catalogue import QUERIES
from ledger_marts.queries.defaults import QUARTER, open_books
from tests import small_bank
from tests.helpers import collect_row_counts, assert_rows, create_df


def compute_balances(books, period):
    opening_df = compute_opening_balances(books, period.start)
    return compute_daily_balances(
        opening_df, explode_posting_legs(books.postings), period
    )


def test_turnover(spark):
    turnover_df = compute_daily_turnover(
        small_bank.make_books(spark).postings, small_bank.PERIOD
    )
    assert_rows(turnover_df.drop("legs"), small_bank.TURNOVER)


def test_balances(spark):
    assert_rows(
        compute_balances(small_bank.make_books(spark), small_bank.PERIOD),
        small_bank.BALANCES,
    )


def test_form101(spark):
    assert_rows(
        build_form101(small_bank.make_books(spark), small_bank.PERIOD),
        small_bank.FORM101,
    )


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_opening_balances_require_date_after_opening_date(spark):
    with pytest.raises(ValueError, match="no balances before"):
        compute_opening_balances(small_bank.make_books(spark), small_bank.OPENING_DATE)


def test_consecutive_period_balances_match_combined_period(spark, awkward_extract):
    books = open_books(spark, awkward_extract)
    first_period = Period(QUARTER.start, date(2024, 2, 28))
    second_period = Period(date(2024, 2, 29), QUARTER.end)
    union_df = compute_balances(books, first_period).union(
        compute_balances(books, second_period)
    )
    assert collect_row_counts(union_df) == collect_row_counts(
        compute_balances(books, QUARTER)
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("account_period_summary", "period_start"),
        ("average_daily_balance", "period_start"),
        ("balance_reconciliation", "on_date"),
        ("daily_ledger_sheet", "on_date"),
        ("form101_late_restatement", "period_start"),
    ],
)
def test_single_month_query_matches_filtered_quarter(
    spark, awkward_extract, name, column
):
    february = Period(date(2024, 2, 1), date(2024, 2, 29))
    expected_df = QUERIES[name](spark, awkward_extract).filter(february.covers(column))
    assert collect_row_counts(
        QUERIES[name](spark, awkward_extract, february)
    ) == collect_row_counts(expected_df)


def test_division_rounds_only_once(spark):
    cases = [
        ("0.01", "2.000001"),
        ("0.01", "2"),
        ("-0.01", "2"),
        ("-0.01", "2.000001"),
        ("0.00", "3"),
        ("100.00", "0.000003"),
        ("99999999999999999999999999.99", "999999999999.999999"),
        ("12345678901234567890123456.77", "2"),
    ]
    df = create_df(spark, {"amount": TOTAL_TYPE, "rate": "decimal(18,6)"}, cases)
    with localcontext(prec=80):
        for amount, rate, actual in df.select(
            "*", divide_to_cents("amount", "rate")
        ).collect():
            assert actual == (amount / rate).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_timestamp_arithmetic_ignores_daylight_saving(spark, setting):
    setting("spark.sql.session.timeZone", "Europe/Berlin")
    columns = {"earlier": "timestamp_ntz", "later": "timestamp_ntz"}
    timestamps_df = create_df(
        spark, columns, [("2024-03-31 02:44:59.5", "2024-03-31 03:00:00")]
    )
    result_df = timestamps_df.withColumn("slot", to_time_bucket("earlier", 900)).select(
        seconds_between("earlier", "later"),
        time_bucket_start("slot", 900).cast("string"),
    )
    assert_rows(result_df, [("900.500000", "2024-03-31 02:30:00")])
