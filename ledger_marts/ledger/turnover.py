"""Compute debit and credit turnover from postings.

*Turnover* is any DataFrame with ``on_date``, ``account_id``, ``debit`` and ``credit``, such as
individual posting legs or the daily mart. Functions that accept it do their own aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.functions.money import sum_columns
from ledger_marts.period import Period

IS_COMPLETE_SQL = "debit_account_id IS NOT NULL AND credit_account_id IS NOT NULL AND amount IS NOT NULL"
# A leg's contribution to the net debit (debits minus credits).
NET_DEBIT_SQL = "IF(leg = 'D', amount, -amount)"


def filter_complete_postings(
    postings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return postings with both accounts and an amount, including duplicates and reversals."""
    complete = postings.filter(IS_COMPLETE_SQL)
    return complete.filter(period.covers("posting_date")) if period else complete


def filter_payments(postings: DataFrame) -> DataFrame:
    """Return complete postings with a positive amount, excluding reversals and zero amounts."""
    return filter_complete_postings(postings).filter("amount > 0")


def explode_posting_legs(
    postings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Explode each complete posting into a debit leg (D) and a credit leg (C) in a single scan.

    Each leg's amount appears in ``amount`` and in either ``debit`` or ``credit``.
    """
    return (
        filter_complete_postings(postings, period)
        .withColumn("leg", F.expr("explode(array('D', 'C'))"))
        .selectExpr(
            "posting_date AS on_date",
            "entered_at",
            "leg",
            "IF(leg = 'D', debit_account_id, credit_account_id) AS account_id",
            "IF(leg = 'D', credit_account_id, debit_account_id) AS counterparty_id",
            "amount",
            "IF(leg = 'D', amount, NULL) AS debit",
            "IF(leg = 'C', amount, NULL) AS credit",
        )
    )


def compute_daily_turnover(
    postings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Sum debits and credits and count legs for each account and day with postings.

    Partial aggregation means even a skewed account shuffles only one row per day and task.
    """
    return (
        explode_posting_legs(postings, period)
        .groupBy("on_date", "account_id")
        .agg(*sum_columns("debit", "credit"), F.count("*").alias("legs"))
    )


def compute_monthly_turnover(turnover: DataFrame, period: Period) -> DataFrame:
    """Sum debits and credits per account and month; ``legs`` is the number of rows aggregated."""
    return (
        turnover.filter(period.covers("on_date"))
        .groupBy(period.month_start("on_date").alias("period_start"), "account_id")
        .agg(*sum_columns("debit", "credit"), F.count("*").alias("legs"))
    )
