"""Account-level reports: journal, statements, balances and interest."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledger_marts.ledger.balances import (
    compute_monthly_balances,
    compute_opening_balances,
    roll_forward_latest_snapshots,
    balance_intervals_from_books,
)
from ledger_marts.ledger.turnover import explode_posting_legs
from ledger_marts.period import Period
from ledger_marts.queries.defaults import CLOSING_MONTH, QUARTER, open_books
from ledger_marts.reports import balances, journal

DAILY_INTEREST_RATE = Decimal("0.0002")


def ledger_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's debit and credit legs with ledger account, side and currency."""
    return journal.build_journal_extract(open_books(spark, data_dir))


def account_statement(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return each account's debits and credits in order, with a running balance."""
    return journal.build_account_statements(open_books(spark, data_dir), period)


def opening_balances_as_of(
    spark: SparkSession, data_dir: str, start: date = CLOSING_MONTH.start
) -> DataFrame:
    """Roll each account's latest balance snapshot forward to ``start``."""
    return roll_forward_latest_snapshots(open_books(spark, data_dir), start)


def account_period_summary(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compute monthly turnover and balances per account, the detail underlying Form 101."""
    books = open_books(spark, data_dir)
    opening_balances = compute_opening_balances(books, period.start)
    legs = explode_posting_legs(books.postings, period)
    return compute_monthly_balances(opening_balances, legs, period)


def average_daily_balance(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compute the average, minimum and maximum end-of-day balance per account and month."""
    balance_intervals = balance_intervals_from_books(
        open_books(spark, data_dir), period
    )
    return balances.monthly_balance_statistics(balance_intervals, period)


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Find intervals of consecutive days on which an account had a negative balance."""
    return balances.find_negative_balance_intervals(
        balance_intervals_from_books(open_books(spark, data_dir), period), period
    )


def compound_interest_accrual(
    spark: SparkSession,
    data_dir: str,
    period: Period = QUARTER,
    daily_rate: Decimal = DAILY_INTEREST_RATE,
) -> DataFrame:
    """Compute monthly interest on liability accounts, compounded daily."""
    return balances.accrue_interest(open_books(spark, data_dir), period, daily_rate)


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER.end
) -> DataFrame:
    """Return accounts with no postings in the last 30 days, with their remaining balances."""
    return balances.find_dormant_accounts(open_books(spark, data_dir), as_of)


def asset_ageing(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER.end
) -> DataFrame:
    """Split each asset balance into ageing buckets, applying repayments oldest first (FIFO)."""
    return balances.age_assets(open_books(spark, data_dir), as_of)
