"""Activity reports: active account counts, amount quantiles and the busiest accounts."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.ledger.turnover import filter_payments, explode_posting_legs
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.period import Period

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def count_active_accounts(
    postings: DataFrame, accounts: DataFrame, period: Period, window_days: int = 30
) -> DataFrame:
    """Count active accounts per ledger account, daily and over the trailing ``window_days``.

    Each account emits +1 on the day it enters the trailing window and -1 on the day it leaves, and
    a running sum gives the count. This reuses the shuffle by account that the ledger account
    lookup already requires, so it is cheaper than merging daily sketches and is exact.
    """
    scan_period = Period.ending(period.end, len(period) + window_days - 1)
    gap_before = "datediff(active[i], get(active, i - 1))"
    gap_after = "datediff(get(active, i + 1), active[i])"
    deltas = (
        explode_posting_legs(postings, scan_period)
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_set("on_date")).alias("active"))
        .join(accounts.filter("ledger_account IS NOT NULL"), "account_id")
        .selectExpr("ledger_account", "active", "posexplode(active) AS (i, day)")
        .selectExpr(
            "ledger_account",
            f"stack(2, day, 1, IF({gap_before} <= {window_days}, 0, 1), "
            f"date_add(day, {window_days}), 0, IF({gap_after} <= {window_days}, 0, -1)) "
            "AS (on_date, active_day, change)",
        )
    )
    date_spine = (
        accounts.select("ledger_account")
        .distinct()
        .withColumn("on_date", period.each_day())
        .selectExpr("*", "0 AS active_day", "0 AS change")
    )
    trailing_count = F.sum("change").over(
        Window.partitionBy("ledger_account").orderBy("on_date")
    )
    return (
        deltas.unionByName(date_spine)
        .groupBy("on_date", "ledger_account")
        .agg(F.sum("active_day").alias("active_day"), F.sum("change").alias("change"))
        .withColumn(f"active_{window_days}_days", trailing_count)
        .filter(period.covers("on_date"))
        .filter(f"active_{window_days}_days > 0")
        .drop("change")
    )


def estimate_amount_quantiles(
    postings: DataFrame, accounts: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate payment amount quantiles per month and debited ledger account.

    Tasks build mergeable sketches, so no single task has to collect all of a group's amounts. An
    estimate's rank is off by at most ``rank_error`` times the group size.
    """
    amounts = filter_payments(postings).selectExpr(
        "trunc(posting_date, 'month') AS period_start",
        "debit_account_id AS account_id",
        "double(amount) AS amount",
    )
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        lookup_join(
            amounts, accounts.select("account_id", "ledger_account"), ["account_id"]
        )
        .groupBy("period_start", "ledger_account")
        .agg(F.count("*").alias("postings"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def estimate_busiest_accounts(postings: DataFrame, share: float = 0.002) -> DataFrame:
    """Find accounts with at least ``share`` of a month's legs, with their estimated leg counts.

    A single pass builds a frequent-items sketch per month, and only the sketches are shuffled.
    Counts are never underestimated, so there are no false negatives. They are overestimated by
    less than a fifth of ``share``.
    """
    top_k = math.ceil(2 / share)
    return (
        explode_posting_legs(postings)
        .groupBy(F.trunc("on_date", "month").alias("period_start"))
        .agg(
            F.expr(f"approx_top_k(account_id, {top_k}, {10 * top_k}) AS busiest"),
            F.count("*").alias("month_legs"),
        )
        .selectExpr(
            "period_start", "inline(busiest) AS (account_id, legs)", "month_legs"
        )
        .filter(f"legs >= month_legs * {share:.12f}")
    )
