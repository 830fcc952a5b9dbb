"""End-of-day balances.

An ``opening`` DataFrame holds the asset and liability accounts, with their balance on the day
before a period in the ``opening`` column. Balances are computed from it and the period's turnover
in a single pass rather than one job per day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.money import (
    TOTAL_TYPE,
    cast_to_total,
    sign_by_side,
    total,
    sum_columns,
)
from ledger_marts.ledger.accounts import filter_balance_accounts
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.turnover import (
    compute_daily_turnover,
    compute_monthly_turnover,
    explode_posting_legs,
)
from ledger_marts.period import Period


def compute_opening_balances(books: Books, start: date) -> DataFrame:
    """Compute opening balances as the opening snapshot plus later postings before ``start``.

    An account whose snapshot is missing or null starts from 0.
    """
    days_between = (start - books.opening_date).days - 1
    if days_between < 0:
        raise ValueError(f"the books have no balances before {books.opening_date}")
    snapshot = books.snapshots.filter(f"on_date = DATE '{books.opening_date}'")
    opening = (
        filter_balance_accounts(books.accounts)
        .join(
            snapshot.selectExpr("account_id", "balance AS opening"),
            "account_id",
            "left",
        )
        .withColumn("opening", cast_to_total("opening"))
    )
    if not days_between:
        return opening
    return carry_forward(
        opening,
        explode_posting_legs(
            books.postings, Period.after(books.opening_date, days_between)
        ),
    )


def carry_forward(opening: DataFrame, turnover: DataFrame) -> DataFrame:
    """Apply all of ``turnover`` to ``opening`` and return the next period's opening balances."""
    movements = turnover.groupBy("account_id").agg(*sum_columns("debit", "credit"))
    closing = F.col("opening") + sign_by_side("coalesce(debit - credit, 0)")
    joined = opening.join(movements, "account_id", "left")
    return joined.withColumn("opening", closing.cast(TOTAL_TYPE)).drop(
        "debit", "credit"
    )


def roll_forward_latest_snapshots(books: Books, start: date) -> DataFrame:
    """Compute each account's opening balance from its latest snapshot before ``start``.

    Unlike :func:`compute_opening_balances`, this trusts the source's later snapshots and does not
    require a snapshot date shared by all accounts.
    """
    previous_day = start - timedelta(1)
    latest_snapshots = (
        books.snapshots.filter(
            f"balance IS NOT NULL AND on_date <= DATE '{previous_day}'"
        )
        .groupBy("account_id")
        .agg(
            F.max("on_date").alias("snapshot_date"),
            F.max_by("balance", "on_date").alias("snapshot_balance"),
        )
    )
    daily_turnover = compute_daily_turnover(
        books.postings.filter(f"posting_date <= DATE '{previous_day}'")
    )
    is_after_snapshot = "snapshot_date IS NULL OR on_date > snapshot_date"
    return (
        filter_balance_accounts(books.accounts)
        .join(latest_snapshots, "account_id", "left")
        .join(daily_turnover, "account_id", "left")
        .groupBy("account_id", "side", "snapshot_date", "snapshot_balance")
        .agg(total("debit - credit", is_after_snapshot).alias("net"))
        .withColumn("movement", sign_by_side("net"))
        .withColumn(
            "opening_balance", cast_to_total("coalesce(snapshot_balance, 0) + movement")
        )
        .drop("side", "net")
    )


def build_opening_rows(opening: DataFrame, period: Period) -> DataFrame:
    """Convert opening balances to movement rows dated the day before the period.

    Each row sorts before the account's actual movements and seeds the running sum with its initial
    ``net`` debit and ``sign``, which avoids joining the movements to the accounts.
    """
    return opening.select(
        "account_id",
        F.lit(period.eve).alias("on_date"),
        sign_by_side("1").alias("sign"),
        sign_by_side("opening").alias("net"),
    )


def balance_from_net_debit(net_debit: str) -> Column:
    """Convert a running net debit seeded by :func:`build_opening_rows` to a balance."""
    return cast_to_total(f"IF(sign > 0, {net_debit}, -({net_debit}))")


def compute_balance_intervals(
    opening: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Return one row per account and maximal date range with a constant end-of-day balance.

    Turnover is pre-aggregated, so even a skewed account's window has at most one row per day.
    """
    changes = (
        turnover.filter(period.covers("on_date"))
        .groupBy("account_id", "on_date")
        .agg(total("coalesce(debit - credit, debit, -credit)").alias("net"))
        .filter("net <> 0")
    )
    window = Window.partitionBy("account_id").orderBy("on_date")
    return (
        build_opening_rows(opening, period)
        .unionByName(changes, allowMissingColumns=True)
        .select(
            "account_id",
            "on_date",
            F.first("sign").over(window).alias("sign"),
            F.sum("net").over(window).alias("net"),
            F.lead("on_date").over(window).alias("next_change"),
        )
        .filter(
            f"sign IS NOT NULL AND next_change IS DISTINCT FROM DATE '{period.start}'"
        )
        .select(
            "account_id",
            F.expr(f"greatest(on_date, DATE '{period.start}') AS valid_from"),
            F.expr(
                f"coalesce(date_sub(next_change, 1), DATE '{period.end}') AS valid_to"
            ),
            balance_from_net_debit("net").alias("balance"),
        )
    )


def balance_intervals_from_books(books: Books, period: Period) -> DataFrame:
    """Run :func:`compute_balance_intervals` on the opening balances and postings of ``books``."""
    opening = compute_opening_balances(books, period.start)
    return compute_balance_intervals(
        opening, explode_posting_legs(books.postings, period), period
    )


def compute_daily_balances(
    opening: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Compute each account's closing balance per calendar day, exploding intervals last."""
    return (
        compute_balance_intervals(opening, turnover, period)
        .withColumn(
            "day", F.expr("explode(sequence(0, datediff(valid_to, valid_from)))")
        )
        .selectExpr("date_add(valid_from, day) AS on_date", "account_id", "balance")
    )


def compute_monthly_balances(
    opening: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Compute opening, debit, credit and closing per account and month, even with no postings."""
    window = Window.partitionBy("account_id").orderBy("period_start")
    change = sign_by_side("debit - credit")
    return (
        opening.withColumn("period_start", period.each_month())
        .join(
            compute_monthly_turnover(turnover, period),
            ["period_start", "account_id"],
            "left",
        )
        .withColumns(
            {"debit": cast_to_total("debit"), "credit": cast_to_total("credit")}
        )
        .fillna(0, "legs")
        .withColumn(
            "closing", (F.col("opening") + F.sum(change).over(window)).cast(TOTAL_TYPE)
        )
        .withColumn("opening", (F.col("closing") - change).cast(TOTAL_TYPE))
        .select(
            "period_start",
            "account_id",
            "opening",
            "debit",
            "credit",
            "closing",
            "legs",
        )
    )
