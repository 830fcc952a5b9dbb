"""Exchange rates, quoted in the reporting currency per unit of each currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.period import Period


def forward_fill_rates(rates: DataFrame, period: Period) -> DataFrame:
    """Forward-fill each currency's rate to every day of the period, starting at its first rate.

    Filling weekends and gaps lets fact tables look up rates with an equi-join.
    """
    next_date = F.lead("rate_date").over(
        Window.partitionBy("currency_id").orderBy("rate_date")
    )
    return (
        rates.withColumn("next_date", next_date)
        .selectExpr(
            "currency_id",
            "rate",
            f"greatest(rate_date, DATE '{period.start}') AS valid_from",
            f"least(date_sub(next_date, 1), DATE '{period.end}') AS valid_to",
        )
        .filter("valid_from <= valid_to")
        .selectExpr(
            "currency_id", "explode(sequence(valid_from, valid_to)) AS on_date", "rate"
        )
    )
