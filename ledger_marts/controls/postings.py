"""Journal audit checks: duplicates, reversals, late entries and monetary unit sampling."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.clock import to_time_bucket
from ledger_marts.functions.money import TOTAL_TYPE, cast_to_total, total
from ledger_marts.ledger.turnover import filter_complete_postings, filter_payments
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.operators.running import with_running_aggregates
from ledger_marts.operators.sizing import HotKeys
from ledger_marts.period import Period
from ledger_marts.sources.folders import materialize

_ACCOUNT_COLUMNS = ("debit_account_id", "credit_account_id")


def find_duplicate_payments(postings: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Find sessions of identical payments, each entered at most ``gap_seconds`` after the previous.

    Counting by hash first filters out unique payments, which are the majority. The rest are grouped
    into time buckets of ``gap_seconds``. Payments in a bucket always share a session, so each bucket
    is pre-aggregated to one row and a retry storm cannot skew the window.

    Payments without an entry time cannot be ruled out. Those that match any other payment are
    reported as a separate session with null timestamps.
    """
    payment_keys = ("posting_date", *_ACCOUNT_COLUMNS, "amount")
    hashed = filter_payments(postings).select(
        *payment_keys, "entered_at", F.xxhash64(*payment_keys).alias("hash")
    )
    duplicate_hashes = materialize(hashed.groupBy("hash").count().filter("count > 1"))
    hot_keys = HotKeys(duplicate_hashes, ["hash"], size="count")
    payment_window = Window.partitionBy(*payment_keys).orderBy("slot")
    new_session_sql = (
        f"IF(earliest - previous <= INTERVAL '{gap_seconds}' SECOND, 0, 1)"
    )
    return (
        lookup_join(hashed, duplicate_hashes, ["hash"], "left_semi", hot_keys)
        .groupBy(*payment_keys, to_time_bucket("entered_at", gap_seconds).alias("slot"))
        .agg(
            F.min("entered_at").alias("earliest"),
            F.max("entered_at").alias("latest"),
            F.count("*").alias("postings"),
        )
        .withColumn("previous", F.lag("latest").over(payment_window))
        .withColumn("run", F.sum(F.expr(new_session_sql)).over(payment_window))
        .groupBy(*payment_keys, "run")
        .agg(
            F.min("earliest").alias("first_entered_at"),
            F.max("latest").alias("last_entered_at"),
            F.sum("postings").alias("postings"),
        )
        .filter("postings > 1 OR first_entered_at IS NULL")
        .withColumn("excess", cast_to_total("amount * (postings - 1)"))
        .drop("run")
    )


def summarize_daily_controls(
    postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Count all postings and those flagged by each control for every day of a period.

    ``untimed`` postings have no entry time, so they can be neither ``late`` nor
    ``duplicate_suspects``. ``from_unlisted`` counts payments from accounts missing from ``accounts``.
    """
    period_postings = postings.filter(period.covers("posting_date"))
    count_exprs = {
        "postings": "count(*)",
        "untimed": "count_if(entered_at IS NULL)",
        "categorized": "count(category)",
        "late": "count_if(date(entered_at) > posting_date)",
        "paid": "count_if(amount > 0 AND debit_account_id IS NOT NULL)",
    }
    listed_accounts = accounts.selectExpr(
        "account_id AS debit_account_id", "true AS listed"
    )
    payer_counts = (
        period_postings.groupBy("posting_date", "debit_account_id")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
        .join(listed_accounts, "debit_account_id", "left")
        .withColumn("from_unlisted", F.expr("IF(listed, 0, paid)"))
    )
    duplicates = find_duplicate_payments(period_postings).filter(
        "first_entered_at IS NOT NULL"
    )
    dfs = (
        payer_counts,
        duplicates.selectExpr("posting_date", "postings AS duplicate_suspects"),
        postings.sparkSession.range(1).select(period.each_day().alias("posting_date")),
    )
    metrics = (
        "postings",
        "untimed",
        "categorized",
        "late",
        "duplicate_suspects",
        "from_unlisted",
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy(F.col("posting_date").alias("on_date"))
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics))
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match each reversal to the latest prior unreversed posting by accounts and absolute amount.

    As in bracket matching, a running sum of +1 per posting and -1 per reversal assigns a depth, and
    a reversal cancels the latest earlier posting at the same depth. Both passes are running
    aggregates, so even a hot account pair, such as a high-volume standing order, is split across tasks.
    """
    match_keys = [*_ACCOUNT_COLUMNS, "size"]
    nonzero_postings = filter_complete_postings(postings).filter("amount <> 0")
    entries = nonzero_postings.selectExpr(
        *_ACCOUNT_COLUMNS,
        "abs(amount) AS size",
        "entered_at",
        "amount < 0 AS reverses",
        "posting_date",
    )
    reversed_groups = materialize(
        entries.filter("reverses").select(*match_keys).distinct()
    )
    candidates = materialize(
        lookup_join(entries, reversed_groups, match_keys, "left_semi")
    )
    hot_keys = HotKeys(candidates, match_keys)
    entries_with_depth = with_running_aggregates(
        candidates,
        match_keys,
        ["entered_at", "reverses", "posting_date"],
        sums={"place": F.lit(1), "depth": F.expr("IF(reverses, -1, 1)")},
        hot=hot_keys,
    ).withColumn("depth", F.expr("IF(reverses, depth + 1, depth)"))
    original = F.expr("IF(reverses, NULL, struct(place, posting_date, entered_at))")
    return (
        with_running_aggregates(
            entries_with_depth,
            [*match_keys, "depth"],
            ["place"],
            maxima={"original": original},
            hot=hot_keys,
        )
        .filter("reverses")
        .selectExpr(
            "posting_date",
            *_ACCOUNT_COLUMNS,
            "-size AS amount",
            "entered_at",
            "original.posting_date AS original_date",
            "original.entered_at AS original_entered_at",
        )
    )


def compute_entry_lag(postings: DataFrame) -> DataFrame:
    """Compute each month's journal completeness by days after month end, to help schedule the close.

    Day 0 covers everything entered by month end. ``share_entered`` is the cumulative share of the
    month's postings entered by the end of the day, and ``outstanding`` the gross amount remaining.
    Postings without an entry time are ordered last, with a null ``days_after``.
    """
    running_window = Window.partitionBy("period_start").orderBy(
        F.asc_nulls_last("days_after")
    )
    month_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share_entered = F.sum("postings").over(running_window) / F.sum("postings").over(
        month_window
    )
    outstanding = F.sum("gross").over(month_window) - F.sum("gross").over(
        running_window
    )
    days_sql = "datediff(date(entered_at), last_day(posting_date))"
    lag_sql = f"IF({days_sql} < 0, 0, {days_sql}) AS days_after"
    return (
        filter_complete_postings(postings)
        .selectExpr("trunc(posting_date, 'month') AS period_start", lag_sql, "amount")
        .groupBy("period_start", "days_after")
        .agg(F.count("*").alias("postings"), total("abs(amount)").alias("gross"))
        .withColumns(
            {
                "share_entered": share_entered,
                "outstanding": outstanding.cast(TOTAL_TYPE),
            }
        )
    )


def monetary_unit_sample(postings: DataFrame, interval: int) -> DataFrame:
    """Sample the postings where the cumulative absolute amount reaches a multiple of ``interval``.

    Every monetary unit is equally likely to be selected, postings of ``interval`` or more are always
    included, and the sample is reproducible for audit. The interval is a whole number of units.
    """
    if interval < 1:
        raise ValueError(f"the sampling interval must be positive: {interval}")

    def count_intervals_sql(amount: str) -> str:
        # Integer division is much cheaper than wide decimal division and equally exact.
        return f"coalesce(try_cast({amount} AS bigint) div {interval:d}, ({amount}) div {interval})"

    journal = filter_complete_postings(postings).select(
        "posting_date", *_ACCOUNT_COLUMNS, "amount", "entered_at"
    )
    sort_columns = ["posting_date", "entered_at", *_ACCOUNT_COLUMNS, "amount"]
    hits_sql = f"{count_intervals_sql('cumulative')} - {count_intervals_sql('cumulative - abs(amount)')}"
    return (
        with_running_aggregates(
            journal, [], sort_columns, sums={"cumulative": F.abs("amount")}
        )
        .withColumn("cumulative", cast_to_total("cumulative"))
        .withColumn("hits", F.expr(hits_sql))
        .filter("hits > 0")
    )
