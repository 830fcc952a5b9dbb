"""Queries for turnover and account activity reports."""

from pyspark.sql import DataFrame, SparkSession

from ledger_marts.ledger.accounts import build_attribute_history
from ledger_marts.period import Period
from ledger_marts.queries.defaults import QUARTER, open_books
from ledger_marts.reports import activity, revaluation, turnover
from ledger_marts.sources.extract import Extract
from ledger_marts.sources.feeds import ACCOUNT_FEED, RATE_FEED


def daily_ledger_sheet(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the daily balance sheet by ledger account, side and currency."""
    return turnover.build_ledger_sheet(open_books(spark, data_dir), period)


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly turnover for each pair of debited and credited ledger accounts."""
    books = open_books(spark, data_dir)
    return turnover.build_correspondence_matrix(books.postings, books.accounts)


def turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover and active accounts by month, ledger account and currency, with subtotals."""
    books = open_books(spark, data_dir)
    return turnover.build_turnover_cube(books.postings, books.accounts)


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account was debited more than in the preceding four weeks."""
    return turnover.find_debit_spikes(open_books(spark, data_dir).postings)


def turnover_in_account_currency(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Convert foreign-currency accounts' daily turnover to account currency using the rate feed."""
    rates = Extract(spark, data_dir).latest_records(RATE_FEED)
    return turnover.convert_turnover_to_account_currency(
        open_books(spark, data_dir), rates, period
    )


def currency_revaluation(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compute the monthly gain or loss on foreign-currency balances using the rate feed."""
    rates = Extract(spark, data_dir).latest_records(RATE_FEED)
    return revaluation.revalue(open_books(spark, data_dir), rates, period)


def turnover_by_historic_ledger(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compare turnover by the ledger account as of the posting date and by the stored one."""
    books = open_books(spark, data_dir)
    changes = Extract(spark, data_dir).good_records(ACCOUNT_FEED)
    history = build_attribute_history(books.accounts, changes, period.start)
    return turnover.aggregate_turnover_by_historical_ledger(
        books.postings, books.accounts, history, period
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Count daily and trailing 30-day active accounts per ledger account."""
    books = open_books(spark, data_dir)
    return activity.count_active_accounts(books.postings, books.accounts, period)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per month and ledger account."""
    books = open_books(spark, data_dir)
    return activity.estimate_amount_quantiles(books.postings, books.accounts)


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with an estimated 0.2% or more of a month's posting legs."""
    return activity.estimate_busiest_accounts(open_books(spark, data_dir).postings)
