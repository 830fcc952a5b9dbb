"""Revalue foreign-currency balances at month-end rates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.money import (
    TOTAL_TYPE,
    cast_to_total,
    sign_by_side,
    total,
    sum_columns,
)
from ledger_marts.ledger.accounts import filter_balance_accounts, with_currency_class
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.rates import forward_fill_rates
from ledger_marts.ledger.turnover import NET_DEBIT_SQL
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.period import Period, on_days
from ledger_marts.sources.folders import materialize
from ledger_marts.sources.tables import CURRENCY_LEGS, CURRENCY_SNAPSHOTS

_LINE_KEYS = ("ledger_account", "side", "currency_id")


def revalue(books: Books, rates: DataFrame, period: Period) -> DataFrame:
    """Compute the FX revaluation gain or loss per month, ledger account, side and currency.

    Each account's position, held in its own currency, is valued at month end and rounded to cents.
    ``gain`` is the change in value net of ``booked`` amounts; an increase in a liability is a loss.
    Values and gains are null while a currency has no rate. Legs are partially aggregated by account
    and month within each task, so high-volume accounts do not cause skew.
    """
    month_ends = (day for day in period.days()[:-1] if (day + timedelta(1)).day == 1)
    valuation_dates = [period.eve, *month_ends, period.end]
    is_before_period = F.col("posting_date") < period.start
    valuation_date = F.when(is_before_period, period.eve).otherwise(
        period.month_end("posting_date")
    )
    net_in_currency = "IF(leg = 'D', amount_in_currency, -amount_in_currency)"
    movements = (
        books.read(CURRENCY_LEGS)
        .filter(books.since_opening(period.end).covers("posting_date"))
        .filter(
            "leg IN ('D', 'C') AND amount IS NOT NULL AND amount_in_currency IS NOT NULL"
        )
        .groupBy("account_id", valuation_date.alias("on_date"))
        .agg(
            total(NET_DEBIT_SQL).alias("net"),
            total(net_in_currency).alias("net_in_currency"),
        )
    )
    snapshot = books.read(CURRENCY_SNAPSHOTS).filter(
        F.col("on_date") == books.opening_date
    )
    account_window = Window.partitionBy("account_id").orderBy("on_date")
    line_window = Window.partitionBy(*_LINE_KEYS).orderBy("on_date")
    positions = (
        with_currency_class(filter_balance_accounts(books.accounts), books.currencies)
        .filter("NOT is_local")
        .join(snapshot.drop("on_date"), "account_id", "left")
        .withColumn("on_date", F.explode(F.lit(valuation_dates)))
        .join(movements, ["account_id", "on_date"], "left")
        .withColumn(
            "so_far", F.sum(sign_by_side("net_in_currency")).over(account_window)
        )
        .withColumn(
            "position",
            cast_to_total("coalesce(balance_in_currency, 0) + coalesce(so_far, 0)"),
        )
    )
    closing_rates = forward_fill_rates(rates, Period(period.eve, period.end)).filter(
        on_days("on_date", valuation_dates)
    )
    return (
        lookup_join(positions, materialize(closing_rates), ["currency_id", "on_date"])
        .withColumn("booked", sign_by_side("net"))
        .groupBy(*_LINE_KEYS, "on_date", "rate")
        .agg(
            *sum_columns("position", "booked"),
            F.sum(_position_value()).cast(TOTAL_TYPE).alias("closing_value"),
        )
        .withColumn("opening_value", F.lag("closing_value").over(line_window))
        .filter(period.covers("on_date"))
        .select(
            period.month_start("on_date").alias("period_start"),
            *_LINE_KEYS,
            "rate",
            F.col("position").alias("closing_position"),
            "opening_value",
            "booked",
            "closing_value",
            sign_by_side("closing_value - opening_value - booked")
            .cast(TOTAL_TYPE)
            .alias("gain"),
        )
    )


def _position_value() -> Column:
    """Return ``position * rate`` rounded once; Spark would first round a direct product to scale 6."""
    whole = "CAST(floor(rate) AS decimal(12,0))"
    fraction = "CAST(rate % 1 AS decimal(6,6))"
    return F.expr(
        f"CAST(position * {whole} AS {TOTAL_TYPE}) + CAST(position * {fraction} AS {TOTAL_TYPE})"
    )
