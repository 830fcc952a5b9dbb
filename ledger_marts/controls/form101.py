"""Consistency checks, revision diffs and restatements for Form 101."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_marts.functions.money import sign_by_side, total, sum_columns
from ledger_marts.ledger.accounts import filter_balance_accounts
from ledger_marts.ledger.balances import compute_opening_balances
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.form101 import flag_file_versions
from ledger_marts.ledger.turnover import explode_posting_legs
from ledger_marts.operators.lookup import join_null_safe
from ledger_marts.period import Period
from ledger_marts.sources.tables import FORM101, FORM101_AMOUNTS, FORM101_MEASURES

_LINE_KEYS = ("ledger_account", "side")

# Check name -> (stated value, expected value), as SQL expressions.
_CHECKS = {
    **{
        f"{m}_split": (f"{m}_total", f"{m}_local + {m}_foreign")
        for m in FORM101_MEASURES
    },
    "roll_forward": ("closing_total", "opening_total + movement"),
    "continuity": ("opening_total", "previous_closing"),
}


def find_failed_checks(report: DataFrame) -> DataFrame:
    """Return one row per report line and check where the stated and expected values differ.

    Local and foreign amounts must sum to the total, opening balance plus net turnover must equal
    closing balance, and opening balance must match the previous period's closing balance, if any.
    """
    previous_closings = report.groupBy(
        F.date_add("period_end", 1).alias("period_start"), *_LINE_KEYS
    ).agg(F.max_by("closing_total", "period_start").alias("previous_closing"))
    checks_sql = ", ".join(
        f"'{name}', {stated}, CAST({expected} AS decimal(38,2))"
        for name, (stated, expected) in _CHECKS.items()
    )
    return (
        join_null_safe(report, previous_closings, ["period_start", *_LINE_KEYS], "left")
        .withColumn("movement", sign_by_side("debit_total - credit_total"))
        .selectExpr(
            *FORM101.keys,
            f"stack({len(_CHECKS)}, {checks_sql}) AS (check_name, stated, expected)",
        )
        .filter("stated <> expected")
    )


def find_revised_cells(records: DataFrame) -> DataFrame:
    """Return cells that differ between a period's first and latest file, given valid records.

    A line present in only one file returns all its cells, with null for the missing version.
    """
    return (
        flag_file_versions(records)
        .filter("in_first <> in_latest")
        .unpivot([*FORM101.keys, "in_first"], list(FORM101_AMOUNTS), "measure", "value")
        .groupBy(*FORM101.keys, "measure")
        .agg(
            F.expr("max(value) FILTER (WHERE in_first) AS old_value"),
            F.expr("max(value) FILTER (WHERE NOT in_first) AS new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def compute_late_restatement(books: Books, period: Period) -> DataFrame:
    """Return each line's closing balance as known at month end and now, with its late turnover.

    Legs are pre-aggregated by posting month and entry month, so only a few rows per line are
    expanded across the reporting months. A value that depends on a posting without an entry time
    is unknown and returned as null.
    """
    history = books.since_opening(period.end)

    def to_month_bucket(date_sql: str) -> Column:
        """Bucket dates by month, with one bucket for all before the period and one for all after."""
        before = period.eve
        after = period.end + timedelta(1)
        out_of_range_bucket = F.when(F.expr(date_sql) >= after, after).otherwise(before)
        return F.when(period.covers(date_sql), period.month_start(date_sql)).otherwise(
            out_of_range_bucket
        )

    posting_month = to_month_bucket("on_date")
    entry_month = F.when(F.isnotnull("entered_at"), to_month_bucket("date(entered_at)"))
    movements = (
        explode_posting_legs(books.postings, history)
        .groupBy(
            "account_id", posting_month.alias("dated"), entry_month.alias("entered")
        )
        .agg(*sum_columns("debit", "credit"))
        .join(filter_balance_accounts(books.accounts), "account_id")
        .withColumn("change", sign_by_side("debit - credit"))
    )
    opening_balances = compute_opening_balances(books, history.start).withColumns(
        {
            "change": F.col("opening"),
            "dated": F.lit(period.eve),
            "entered": F.lit(period.eve),
        }
    )

    def sum_if_entry_known(amount: str, month_filter: str, entry_filter: str) -> Column:
        has_entry_times = F.expr(f"NOT any({month_filter} AND entered IS NULL)")
        return F.when(
            has_entry_times, total(amount, f"{month_filter} AND {entry_filter}")
        )

    late_filters = "dated = period_start", "entered > period_start"
    on_time_filters = "dated <= period_start", "entered <= period_start"
    return (
        movements.unionByName(opening_balances, allowMissingColumns=True)
        .groupBy(*_LINE_KEYS, "dated", "entered")
        .agg(*sum_columns("debit", "credit", "change"))
        .withColumn("period_start", period.each_month())
        .groupBy("period_start", *_LINE_KEYS)
        .agg(
            sum_if_entry_known("change", *on_time_filters).alias("closing_then"),
            total("change", "dated <= period_start").alias("closing_now"),
            sum_if_entry_known("debit", *late_filters).alias("late_debit"),
            sum_if_entry_known("credit", *late_filters).alias("late_credit"),
        )
    )
