"""Referential integrity and reconciliation checks across the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.money import TOTAL_TYPE, cast_to_total, total, sum_columns
from ledger_marts.ledger.accounts import filter_balance_accounts
from ledger_marts.ledger.balances import (
    balance_from_net_debit,
    compute_opening_balances,
    build_opening_rows,
)
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.turnover import (
    IS_COMPLETE_SQL,
    NET_DEBIT_SQL,
    compute_daily_turnover,
    explode_posting_legs,
)
from ledger_marts.period import Period


def find_orphans(books: Books) -> DataFrame:
    """Find foreign keys with no matching account, currency or ledger account, including nulls.

    Rows are aggregated by key before the join, so a hot key is looked up only once.
    """
    null_date_sql = "CAST(NULL AS date) AS on_date"
    posting_refs = books.postings.selectExpr(
        "stack(2, 'ft_posting_f.debit_account_id', debit_account_id, "
        "'ft_posting_f.credit_account_id', credit_account_id) AS (source_column, value)",
        "posting_date AS on_date",
    )
    snapshot_refs = books.snapshots.selectExpr(
        "'ft_balance_f.account_id' AS source_column", "account_id AS value", "on_date"
    )
    orphan_dfs = [
        _find_unmatched_keys(
            posting_refs.unionByName(snapshot_refs), books.accounts, "account_id"
        )
    ]
    for column, dimension in (
        ("currency_id", books.currencies),
        ("ledger_account", books.chart),
    ):
        refs = books.accounts.selectExpr(
            f"'md_account_d.{column}' AS source_column",
            f"{column} AS value",
            null_date_sql,
        )
        orphan_dfs.append(_find_unmatched_keys(refs, dimension, column))
    return reduce(DataFrame.unionByName, orphan_dfs)


def _find_unmatched_keys(refs: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    return (
        refs.groupBy("source_column", "value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("on_date").alias("first_date"),
            F.max("on_date").alias("last_date"),
        )
        .join(dimension.selectExpr(f"{key} AS value"), "value", "left_anti")
        .withColumn("missing_value", F.col("value").cast("string"))
        .select(
            "source_column", "missing_value", "row_count", "first_date", "last_date"
        )
    )


def reconcile_balances(books: Books, period: Period) -> DataFrame:
    """Compare each reported balance with the balance computed from postings.

    A difference is only 'timing' if postings entered after the snapshot date explain it fully.
    A late leg is missing from the source between its posting date and entry date, so it is emitted
    on both. One window per account then accumulates both the balance and the amount not yet entered.
    If postings without an entry time might explain a difference, it is 'untimed', not a 'break'.
    """
    history = books.since_opening(period.end)
    movements = (
        explode_posting_legs(books.postings, history)
        .withColumn("late", F.expr("date(entered_at) > on_date"))
        .withColumn(
            "on_entry", F.expr("explode(IF(late, array(false, true), array(false)))")
        )
        .groupBy(
            "account_id", F.expr("IF(on_entry, date(entered_at), on_date) AS on_date")
        )
        .agg(
            total(NET_DEBIT_SQL, "NOT on_entry").alias("net"),
            total(f"IF(on_entry, -{NET_DEBIT_SQL}, {NET_DEBIT_SQL})", "late").alias(
                "unseen"
            ),
            F.expr("any(entered_at IS NULL) AS untimed"),
        )
    )
    reported_balances = books.snapshots.filter(period.covers("on_date"))
    running_window = Window.partitionBy("account_id").orderBy("on_date")
    return (
        build_opening_rows(compute_opening_balances(books, history.start), history)
        .unionByName(movements, allowMissingColumns=True)
        .unionByName(reported_balances, allowMissingColumns=True)
        .withColumns(
            {
                "sign": F.max("sign").over(running_window),
                "net": F.sum("net").over(running_window),
                "unseen": F.sum("unseen").over(running_window),
                "untimed": F.max("untimed").over(running_window),
            }
        )
        .filter("balance IS NOT NULL AND sign IS NOT NULL")
        .select("on_date", "account_id", "balance", "sign", "net", "unseen", "untimed")
        .withColumnRenamed("balance", "reported")
        .withColumn("computed", balance_from_net_debit("net"))
        .withColumn("difference", cast_to_total("reported - computed"))
        .withColumn("late_effect", balance_from_net_debit("unseen"))
        .selectExpr(
            "* EXCEPT (sign, net, unseen, untimed)",
            "CASE difference WHEN 0 THEN 'match' WHEN -late_effect THEN 'timing' "
            "ELSE IF(untimed, 'untimed', 'break') END AS status",
        )
    )


def check_daily_double_entry(
    postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Compute the daily imbalance between the debits and credits included in the report.

    They differ when one leg of a posting references an account that is unlisted or has no valid side.
    """
    posting_totals = (
        postings.filter(period.covers("posting_date"))
        .groupBy(F.col("posting_date").alias("on_date"))
        .agg(
            F.count("*").alias("postings"),
            F.expr(f"count_if(NOT ({IS_COMPLETE_SQL})) AS incomplete"),
            total("amount", IS_COMPLETE_SQL).alias("total"),
        )
    )
    booked_turnover = (
        compute_daily_turnover(postings, period)
        .join(filter_balance_accounts(accounts), "account_id", "left_semi")
        .selectExpr("on_date", "debit AS booked_debit", "credit AS booked_credit")
    )
    calendar = postings.sparkSession.range(1).select(period.each_day().alias("on_date"))
    # The unpartitioned window is safe: its input is one row per calendar day.
    cumulative_imbalance = F.sum("imbalance").over(Window.orderBy("on_date"))
    return (
        calendar.unionByName(posting_totals, allowMissingColumns=True)
        .unionByName(booked_turnover, allowMissingColumns=True)
        .groupBy("on_date")
        .agg(
            F.expr("coalesce(sum(postings), 0) AS postings"),
            F.expr("coalesce(sum(incomplete), 0) AS incomplete"),
            *sum_columns("total", "booked_debit", "booked_credit"),
        )
        .withColumn("imbalance", cast_to_total("booked_debit - booked_credit"))
        .withColumn("cumulative_imbalance", cumulative_imbalance.cast(TOTAL_TYPE))
    )
