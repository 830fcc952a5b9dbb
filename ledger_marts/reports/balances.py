"""Reports on end-of-day balances.

They operate on intervals of constant balance instead of one row per account and day, and reuse the
intervals' partitioning by account. An account never has more intervals than the period has days.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.money import (
    TOTAL_TYPE,
    cast_to_total,
    divide_to_cents,
    sign_by_side,
    total,
)
from ledger_marts.ledger.balances import (
    compute_balance_intervals,
    compute_opening_balances,
)
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.turnover import (
    NET_DEBIT_SQL,
    compute_daily_turnover,
    explode_posting_legs,
)
from ledger_marts.period import Period

# Maximum age in days for each band; anything older falls into OLDEST_BAND.
AGE_BANDS = {"age_0_30": 30, "age_31_60": 60, "age_61_90": 90}
OLDEST_BAND = "age_over_90"


def _split_intervals_by_month(intervals: DataFrame, period: Period) -> DataFrame:
    """Split intervals at month boundaries, adding ``period_start`` and the number of ``days``."""
    months_sql = "sequence(trunc(valid_from, 'month'), valid_to, INTERVAL 1 MONTH)"
    return (
        intervals.withColumn("month", F.explode(F.expr(months_sql)))
        .select(
            "account_id",
            period.month_start("month").alias("period_start"),
            F.expr("greatest(valid_from, month) AS valid_from"),
            F.expr("least(valid_to, last_day(month)) AS valid_to"),
            "balance",
        )
        .withColumn("days", F.expr("datediff(valid_to, valid_from) + 1"))
    )


def monthly_balance_statistics(intervals: DataFrame, period: Period) -> DataFrame:
    """Compute the day-weighted mean, min and max end-of-day balance per account and month."""
    return (
        _split_intervals_by_month(intervals, period)
        .groupBy("account_id", "period_start")
        .agg(
            F.expr("sum(balance * days) AS balance_days"),
            F.expr("int(sum(days)) AS days"),
            F.expr("min(struct(balance, valid_from)) AS low"),
            F.max("balance").alias("high_balance"),
        )
        .select(
            "period_start",
            "account_id",
            divide_to_cents("balance_days", "days").alias("average_balance"),
            F.col("low.balance").alias("low_balance"),
            "high_balance",
            F.col("low.valid_from").alias("low_date"),
        )
    )


def find_negative_balance_intervals(intervals: DataFrame, period: Period) -> DataFrame:
    """Return one row per account and run of consecutive days with a negative balance."""
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    return (
        intervals.withColumn(
            "spell", F.count_if(F.col("balance") >= 0).over(account_window)
        )
        .filter("balance < 0")
        .groupBy("account_id", "spell")
        .agg(
            F.min("valid_from").alias("first_date"),
            F.max("valid_to").alias("last_date"),
            F.min("balance").alias("low_balance"),
        )
        .selectExpr(
            "account_id",
            "first_date",
            "last_date",
            "datediff(last_date, first_date) + 1 AS days",
            "low_balance",
            f"last_date = DATE '{period.end}' AS still_open",
        )
    )


def accrue_interest(books: Books, period: Period, daily_rate: Decimal) -> DataFrame:
    """Compute monthly interest on liability accounts, compounded and rounded to cents daily.

    Interest accrues on each day's balance plus accrued interest, unless that sum is negative. Daily
    rounding rules out a closed-form formula, so ``aggregate`` iterates over each account's daily
    balances inside the JVM.
    """
    opening = compute_opening_balances(books, period.start).filter("side = 'L'")
    intervals = compute_balance_intervals(
        opening, explode_posting_legs(books.postings, period), period
    )
    daily_balances_sql = (
        "flatten(transform(stretches, s -> array_repeat(s.balance, s.days)))"
    )
    balances_by_month = (
        _split_intervals_by_month(intervals, period)
        .groupBy("account_id", "period_start")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(valid_from, days, balance))) AS stretches"
            )
        )
        .withColumn("daily", F.expr(daily_balances_sql))
        .groupBy("account_id")
        .agg(F.expr("sort_array(collect_list(struct(period_start, daily))) AS months"))
    )
    daily_accrual_sql = f"CAST(so_far + round(greatest(balance + so_far, 0) * {daily_rate:f}, 2) AS {TOTAL_TYPE})"
    monthly_accrual_sql = f"aggregate(month.daily, element_at(ends, -1), (so_far, balance) -> {daily_accrual_sql})"
    cumulative_interest_sql = (
        f"aggregate(months, CAST(array(0) AS array<{TOTAL_TYPE}>), "
        f"(ends, month) -> array_append(ends, {monthly_accrual_sql}))"
    )
    return (
        balances_by_month.withColumn("accrued", F.expr(cumulative_interest_sql))
        .selectExpr("account_id", "accrued", "posexplode(months) AS (i, month)")
        .select(
            "account_id",
            "month.period_start",
            cast_to_total("accrued[i + 1] - accrued[i]").alias("interest"),
            cast_to_total("element_at(month.daily, -1) + accrued[i + 1]").alias(
                "closing_with_interest"
            ),
        )
    )


def find_dormant_accounts(books: Books, as_of: date, idle_days: int = 30) -> DataFrame:
    """Return balance accounts with no postings in the ``idle_days`` to ``as_of``, with balances."""
    history_period = books.since_opening(as_of)
    affects_balance = f"on_date >= DATE '{history_period.start}'"
    activity = (
        explode_posting_legs(books.postings.filter(f"posting_date <= DATE '{as_of}'"))
        .groupBy("account_id")
        .agg(
            F.max("on_date").alias("last_posting_date"),
            total(NET_DEBIT_SQL, affects_balance).alias("net"),
        )
    )
    return (
        compute_opening_balances(books, history_period.start)
        .join(activity, "account_id", "left")
        .select(
            "account_id",
            "last_posting_date",
            F.expr(f"datediff(DATE '{as_of}', last_posting_date) AS idle_days"),
            (F.col("opening") + sign_by_side("coalesce(net, 0)"))
            .cast(TOTAL_TYPE)
            .alias("balance"),
        )
        .filter(f"idle_days IS NULL OR idle_days >= {idle_days}")
    )


def age_assets(books: Books, as_of: date) -> DataFrame:
    """Split each positive asset balance into age bands, assuming FIFO repayment.

    Under FIFO, the outstanding balance consists of the most recent increases. The amount within a
    band's maximum age is the lesser of the balance and the increases within that age, so no sort
    by date is needed.
    """
    history_period = books.since_opening(as_of)
    age_sql = f"datediff(DATE '{as_of}', on_date)"
    increases = (
        compute_daily_turnover(books.postings, history_period)
        .groupBy("account_id")
        .agg(
            total("debit - credit").alias("net"),
            *(
                total(
                    "debit - credit", f"debit > credit AND {age_sql} <= {max_age}"
                ).alias(band)
                for band, max_age in AGE_BANDS.items()
            ),
        )
    )
    cumulative = [
        "0",
        *(f"least(balance, coalesce({band}, 0))" for band in AGE_BANDS),
        "balance",
    ]
    bands = zip([*AGE_BANDS, OLDEST_BAND], cumulative, cumulative[1:], strict=False)
    return (
        compute_opening_balances(books, history_period.start)
        .filter("side = 'A'")
        .join(increases, "account_id", "left")
        .withColumn("balance", cast_to_total("opening + coalesce(net, 0)"))
        .filter("balance > 0")
        .select(
            "account_id",
            "balance",
            *(
                cast_to_total(f"{upper} - {lower}").alias(band)
                for band, lower, upper in bands
            ),
        )
    )
