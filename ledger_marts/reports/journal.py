"""Reports with one row per posting leg."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.money import TOTAL_TYPE, sign_by_side, total
from ledger_marts.ledger.balances import (
    balance_from_net_debit,
    compute_opening_balances,
    build_opening_rows,
)
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.turnover import NET_DEBIT_SQL, explode_posting_legs
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.operators.running import with_running_aggregates
from ledger_marts.operators.sizing import HotKeys
from ledger_marts.period import Period
from ledger_marts.sources.folders import materialize


def build_journal_extract(books: Books) -> DataFrame:
    """Enrich every posting leg with its account's classification, or null if unknown."""
    legs = lookup_join(
        explode_posting_legs(books.postings),
        books.accounts.drop("account_name"),
        ["account_id"],
    )
    return lookup_join(legs, books.currencies, ["currency_id"]).select(
        F.col("on_date").alias("posting_date"),
        "account_id",
        "leg",
        "counterparty_id",
        "amount",
        "ledger_account",
        "side",
        "currency_code",
        sign_by_side(NET_DEBIT_SQL).alias("balance_effect"),
    )


def build_account_statements(books: Books, period: Period) -> DataFrame:
    """Return each balance account's legs with sequential line numbers and a running balance.

    Daily totals per account provide each day's starting line number and balance, so legs are only
    sorted within a day. The same totals identify hot keys: days still too large for one task.
    """
    day_keys = ["account_id", "on_date"]
    legs = explode_posting_legs(books.postings, period).drop("debit", "credit")
    daily_totals = legs.groupBy(*day_keys).agg(
        F.count("*").alias("legs"), total(NET_DEBIT_SQL).alias("net")
    )
    account_window = Window.partitionBy("account_id").orderBy("on_date")
    prior_days_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_offsets = materialize(
        build_opening_rows(compute_opening_balances(books, period.start), period)
        .unionByName(daily_totals, allowMissingColumns=True)
        .select(
            *day_keys,
            "legs",
            F.max("sign").over(prior_days_window).alias("sign"),
            F.sum("legs").over(prior_days_window).alias("lines_before"),
            F.sum("net").over(prior_days_window).cast(TOTAL_TYPE).alias("net_before"),
        )
        .filter("legs > 0")
    )
    hot_keys = HotKeys(daily_offsets, day_keys, size="legs")
    lines = with_running_aggregates(
        legs,
        day_keys,
        ["entered_at", "leg", "counterparty_id", "amount"],
        sums={"line_no": F.lit(1), "net": F.expr(NET_DEBIT_SQL)},
        hot=hot_keys,
    )
    return lookup_join(
        lines, daily_offsets.filter("sign IS NOT NULL"), day_keys, "inner", hot_keys
    ).select(
        "account_id",
        F.expr("coalesce(lines_before, 0) + line_no AS line_no"),
        F.col("on_date").alias("posting_date"),
        "entered_at",
        "leg",
        "counterparty_id",
        "amount",
        balance_from_net_debit("net_before + net").alias("balance_after"),
    )
