"""Forecast daily debit turnover per ledger account using calendar seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.money import total, sum_columns
from ledger_marts.ledger.turnover import filter_complete_postings
from ledger_marts.period import Period

# Day-of-month effects have few samples, so shrink them toward 1 with this many pseudo-observations.
_ORDINARY_DAYS = 4
# Clip each day's ratio to its weekday baseline to [1 / _MAX_RATIO, _MAX_RATIO].
_MAX_RATIO = 1.5


def forecast_debits(
    postings: DataFrame,
    accounts: DataFrame,
    training_period: Period,
    days_ahead: int = 14,
) -> DataFrame:
    """Return forecast and actual debits after ``training_period`` for ledger accounts debited in it.

    The forecast is the weekday median, which is robust to outliers, multiplied by a day-of-month
    effect, which captures paydays. Window partitions hold at most one row per calendar day.
    """
    forecast_period = Period.after(training_period.end, days_ahead)
    full_period = Period(training_period.start, forecast_period.end)
    daily_debits = (
        filter_complete_postings(postings, full_period)
        .groupBy(F.col("debit_account_id").alias("account_id"), "posting_date")
        .agg(total("amount").alias("debit"))
        .join(accounts.filter("ledger_account IS NOT NULL"), "account_id")
        .groupBy("ledger_account", "posting_date")
        .agg(*sum_columns("debit"))
    )
    series = (
        daily_debits.groupBy("ledger_account")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(posting_date, debit))) AS debits"
            )
        )
        .filter(f"array_min(map_keys(debits)) <= DATE '{training_period.end}'")
        .withColumn("on_date", full_period.each_day())
        .selectExpr(
            "ledger_account", "on_date", "coalesce(debits[on_date], 0) AS actual_debit"
        )
        .withColumn(
            "seen",
            F.when(training_period.covers("on_date"), F.expr("double(actual_debit)")),
        )
    )
    weekday_window = Window.partitionBy("ledger_account", F.dayofweek("on_date"))
    day_of_month_window = (
        Window.partitionBy("ledger_account", F.dayofmonth("on_date"))
        .orderBy("on_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    clipped_ratio_sql = (
        f"least(greatest(seen / level, 1 / {_MAX_RATIO}D), {_MAX_RATIO}D)"
    )
    day_of_month_effect = (
        F.coalesce(F.sum("ratio").over(day_of_month_window), F.lit(0)) + _ORDINARY_DAYS
    ) / (F.count("ratio").over(day_of_month_window) + _ORDINARY_DAYS)
    return (
        series.withColumn(
            "level", F.greatest(F.median("seen").over(weekday_window), F.lit(0.0))
        )
        .withColumn(
            "ratio",
            F.expr(f"IF(level > 0 AND seen IS NOT NULL, {clipped_ratio_sql}, NULL)"),
        )
        .withColumn("forecast_debit", F.col("level") * day_of_month_effect)
        .filter(forecast_period.covers("on_date"))
        .select("ledger_account", "on_date", "actual_debit", "forecast_debit")
    )
