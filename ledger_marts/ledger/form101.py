"""Form 101: the monthly trial balance by ledger account, in local and foreign currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_marts.functions.money import sign_by_side, total, sum_columns
from ledger_marts.ledger.accounts import filter_balance_accounts, with_currency_class
from ledger_marts.ledger.balances import compute_opening_balances
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.turnover import compute_monthly_turnover, explode_posting_legs
from ledger_marts.operators.sizing import HotKeys
from ledger_marts.operators.upsert import latest_per_key
from ledger_marts.period import Period
from ledger_marts.sources.tables import FORM101, FORM101_MEASURES, FORM101_PERIOD

# Maps each measure column suffix to the filter applied to its sum.
_CURRENCY_FILTERS = {"local": "is_local", "foreign": "NOT is_local", "total": None}


def split_by_currency(*measures: str) -> list[Column]:
    """Return local-currency, foreign-currency and total sums for each measure."""
    return [
        total(measure, condition).alias(f"{measure}_{suffix}")
        for measure in measures
        for suffix, condition in _CURRENCY_FILTERS.items()
    ]


def build_form101(
    books: Books, period: Period, turnover: DataFrame | None = None
) -> DataFrame:
    """Compute unrounded opening, turnover and closing amounts per month, ledger account and side.

    Accounts are aggregated before balances are carried forward across months, so that step handles
    only a few rows per report line. If given, ``turnover`` replaces the period's postings.
    """
    turnover = (
        explode_posting_legs(books.postings, period) if turnover is None else turnover
    )
    movements = (
        compute_monthly_turnover(turnover, period)
        .withColumnRenamed("period_start", "dated")
        .join(filter_balance_accounts(books.accounts), "account_id")
    )
    opening = compute_opening_balances(books, period.start).withColumn(
        "dated", F.lit(period.eve)
    )
    totals = (
        movements.unionByName(opening, allowMissingColumns=True)
        .groupBy("ledger_account", "side", "currency_id", "dated")
        .agg(*sum_columns("opening", "debit", "credit"))
        .withColumn("change", F.col("opening") + sign_by_side("debit - credit"))
    )
    return (
        with_currency_class(
            totals, books.currencies, HotKeys(books.accounts, ["currency_id"])
        )
        .withColumn("period_start", period.each_month())
        .withColumns(
            {
                "period_end": period.month_end("period_start"),
                "opening": F.expr("IF(dated < period_start, change, 0)"),
                "debit": F.expr("IF(dated = period_start, debit, 0)"),
                "credit": F.expr("IF(dated = period_start, credit, 0)"),
                "closing": F.expr("IF(dated <= period_start, change, 0)"),
            }
        )
        .groupBy(*FORM101.keys)
        .agg(*split_by_currency(*FORM101_MEASURES))
    )


def flag_file_versions(records: DataFrame) -> DataFrame:
    """Deduplicate report lines within each file and add ``in_first`` and ``in_latest`` flags.

    ``records`` must be valid records. Each ``file_date`` is a complete version of its period; for
    duplicate lines within a version, the one with the highest ``seq`` is kept.
    """
    lines = latest_per_key(records, [*FORM101.keys, "file_date"], "seq")
    date_bounds = records.groupBy(*FORM101_PERIOD).agg(
        F.min("file_date").alias("first_date"), F.max("file_date").alias("latest_date")
    )
    return lines.join(date_bounds, list(FORM101_PERIOD)).selectExpr(
        *FORM101.columns,
        "file_date = first_date AS in_first",
        "file_date = latest_date AS in_latest",
    )


def get_latest_version(records: DataFrame) -> DataFrame:
    """Return the lines of each period's latest file, dropping those found only in earlier files."""
    return flag_file_versions(records).filter("in_latest").select(*FORM101.columns)
