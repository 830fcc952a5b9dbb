"""Queries that populate the data marts and return their contents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledger_marts.functions.money import cast_to_total
from ledger_marts.ledger.accounts import build_attribute_history
from ledger_marts.ledger.balances import balance_intervals_from_books
from ledger_marts.period import Period
from ledger_marts.plans.marts import (
    extend_marts,
    refresh_balance_mart,
    refresh_turnover_mart,
    repair_marts,
)
from ledger_marts.queries.defaults import CLOSED_MONTHS_PERIOD, QUARTER, open_books
from ledger_marts.sources import tables
from ledger_marts.sources.extract import Extract
from ledger_marts.sources.feeds import ACCOUNT_FEED
from ledger_marts.sources.warehouse import Warehouse

NIGHTLY_INCREMENT_PERIOD = Period.after(QUARTER.end, 2)


def account_turnover_mart(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return debit and credit turnover per account and day."""
    warehouse = Warehouse.scratch(spark)
    refresh_turnover_mart(warehouse, open_books(spark, data_dir).postings, period)
    return warehouse.read(tables.TURNOVER_MART)


def account_balance_mart(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the end-of-day balance per account and calendar day."""
    warehouse = Warehouse.scratch(spark)
    refresh_balance_mart(warehouse, open_books(spark, data_dir), period)
    return warehouse.read(tables.BALANCE_MART)


def nightly_mart_increment(
    spark: SparkSession, data_dir: str, period: Period = NIGHTLY_INCREMENT_PERIOD
) -> DataFrame:
    """Load both marts incrementally by day, rerun the last day, and return the new rows."""
    warehouse = Warehouse.scratch(spark)
    books = open_books(spark, data_dir)
    refresh_balance_mart(warehouse, books, Period(period.eve, period.eve))
    for day in [*period.days(), period.end]:
        extend_marts(warehouse, books, day)
    balances = warehouse.read_days(tables.BALANCE_MART, period.days())
    turnover = warehouse.read_days(tables.TURNOVER_MART, period.days())
    return balances.join(turnover, ["on_date", "account_id"], "left").select(
        "on_date",
        "account_id",
        cast_to_total("debit").alias("debit"),
        cast_to_total("credit").alias("credit"),
        "balance",
    )


def backdated_mart_repair(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_MONTHS_PERIOD
) -> DataFrame:
    """Build the marts as of period end, apply backdated postings, and return changed balances."""
    warehouse = Warehouse.scratch(spark)
    books = open_books(spark, data_dir)
    is_on_time = f"date(entered_at) <= DATE '{period.end}'"
    as_of_books = books.with_table(tables.POSTINGS, books.postings.filter(is_on_time))
    refresh_turnover_mart(warehouse, as_of_books.postings, period)
    refresh_balance_mart(
        warehouse, as_of_books, period, warehouse.read(tables.TURNOVER_MART)
    )
    return repair_marts(
        warehouse, books, books.postings.filter(f"({is_on_time}) IS NOT TRUE"), period
    )


def balance_validity_intervals(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the balance mart in compact form, with one row per interval of constant balance."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        tables.BALANCE_INTERVALS,
        balance_intervals_from_books(open_books(spark, data_dir), period),
    )
    return warehouse.read(tables.BALANCE_INTERVALS)


def account_history(
    spark: SparkSession, data_dir: str, start: date = QUARTER.start
) -> DataFrame:
    """Build each account's attribute history (SCD Type 2) from the account feed."""
    warehouse = Warehouse.scratch(spark)
    extract = Extract(spark, data_dir)
    accounts = extract.read(tables.ACCOUNTS)
    changes = extract.good_records(ACCOUNT_FEED)
    warehouse.overwrite(
        tables.ACCOUNT_HISTORY, build_attribute_history(accounts, changes, start)
    )
    return warehouse.read(tables.ACCOUNT_HISTORY)
