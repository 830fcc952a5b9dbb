"""Form 101 reports: top movers, rounding to thousands and chart of accounts rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.money import TOTAL_TYPE, sign_by_side, total, sum_columns
from ledger_marts.ledger.accounts import filter_balance_accounts
from ledger_marts.ledger.balances import compute_opening_balances
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.turnover import compute_monthly_turnover, explode_posting_legs
from ledger_marts.operators.hierarchy import find_ancestors
from ledger_marts.operators.lookup import join_null_safe
from ledger_marts.period import Period
from ledger_marts.sources.tables import FORM101, FORM101_AMOUNTS, FORM101_MEASURES

_LINE_KEYS = ("period_start", "ledger_account", "side")
_CURRENCIES = ("local", "foreign")


def rank_top_movers(
    postings: DataFrame, accounts: DataFrame, period: Period, top_n: int = 5
) -> DataFrame:
    """Return the top accounts by absolute movement per month and line, with their share of it.

    Spark keeps only the first ``top_n`` rows per line in each task before the ranking shuffle.
    """
    movements = (
        compute_monthly_turnover(explode_posting_legs(postings, period), period)
        .filter("debit <> credit")
        .join(filter_balance_accounts(accounts), "account_id")
        .select(
            *_LINE_KEYS,
            "account_id",
            sign_by_side("debit - credit").cast(TOTAL_TYPE).alias("movement"),
        )
    )
    line_totals = movements.groupBy(*_LINE_KEYS).agg(
        total("movement").alias("line_movement"), F.expr("sum(abs(movement)) AS gross")
    )
    rank_window = Window.partitionBy(*_LINE_KEYS).orderBy(
        F.abs("movement").desc(), "account_id"
    )
    top_movers = movements.withColumn("place", F.row_number().over(rank_window)).filter(
        f"place <= {top_n}"
    )
    return join_null_safe(top_movers, line_totals, _LINE_KEYS).selectExpr(
        *_LINE_KEYS,
        "place",
        "account_id",
        "movement",
        "line_movement",
        "double(abs(movement)) / double(gross) AS share",
    )


def round_to_thousands(report: DataFrame) -> DataFrame:
    """Round the twelve amounts to whole thousands so that every line still reconciles.

    Six amounts are independent: opening, debit and credit, each local and foreign. The rest are
    derived. Of the 64 combinations of rounding the six down or up, prefer those that keep every
    error below 1,000, then pick the one with the smallest total error. Such a combination always
    exists for a line that reconciles (Cox and Ernst, "Controlled Rounding", 1982).
    """
    base_columns = [
        f"{name}_{currency}"
        for name in ("opening", "debit", "credit")
        for currency in _CURRENCIES
    ]
    rounded_amounts = {
        name: F.expr(f"bigint(floor({name} * 0.001)) + getbit(way, {bit})")
        for bit, name in enumerate(base_columns)
    }
    closing_balances = {
        f"closing_{currency}": F.col(f"opening_{currency}")
        + sign_by_side(f"debit_{currency} - credit_{currency}")
        for currency in _CURRENCIES
    }
    totals = {
        f"{name}_total": F.expr(f"{name}_local + {name}_foreign")
        for name in FORM101_MEASURES
    }
    errors = [f"abs({name} * 1000.00 - exact.{name})" for name in FORM101_AMOUNTS]
    rank_window = Window.partitionBy(*FORM101.keys).orderBy(
        F.expr(f"greatest({', '.join(errors)}) >= 1000"),
        F.expr(" + ".join(errors)),
        "way",
    )
    return (
        report.withColumn("exact", F.struct(*FORM101_AMOUNTS))
        .withColumn(
            "way", F.expr(f"explode(sequence(0, {2 ** len(base_columns) - 1}))")
        )
        .withColumns(rounded_amounts)
        .withColumns(closing_balances)
        .withColumns(totals)
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select(*report.columns)
    )


def roll_up_chart(books: Books, period: Period) -> DataFrame:
    """Roll up turnover and closing balances to every node in the chart of accounts.

    Accounts are pre-aggregated by ledger account, so only those totals are joined to the hierarchy.
    """
    legs = explode_posting_legs(books.postings, period)
    turnover = legs.groupBy("account_id").agg(*sum_columns("debit", "credit"))
    node_totals = (
        compute_opening_balances(books, period.start)
        .join(turnover, "account_id", "left")
        .withColumn(
            "closing", F.col("opening") + sign_by_side("coalesce(debit - credit, 0)")
        )
        .groupBy(F.col("ledger_account").alias("node"))
        .agg(
            F.count("*").alias("accounts"),
            *sum_columns("debit", "credit"),
            total("closing", "side = 'A'").alias("closing_assets"),
            total("closing", "side = 'L'").alias("closing_liabilities"),
        )
    )
    return (
        find_ancestors(books.chart, "ledger_account", "parent_account")
        .join(node_totals, "node", "left")
        .groupBy(F.col("ancestor").alias("ledger_account"))
        .agg(
            F.expr("coalesce(sum(accounts), 0) AS accounts"),
            *sum_columns("debit", "credit", "closing_assets", "closing_liabilities"),
        )
    )
