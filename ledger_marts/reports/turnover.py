"""Turnover reports. Posting legs are aggregated per account before any dimension join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.money import (
    TOTAL_TYPE,
    divide_to_cents,
    sign_by_side,
    total,
    sum_columns,
)
from ledger_marts.ledger.accounts import (
    filter_balance_accounts,
    with_currency_class,
    with_ledger_pair,
)
from ledger_marts.ledger.balances import compute_opening_balances
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.rates import forward_fill_rates
from ledger_marts.ledger.turnover import (
    filter_complete_postings,
    compute_daily_turnover,
    explode_posting_legs,
)
from ledger_marts.period import Period


def build_ledger_sheet(books: Books, period: Period) -> DataFrame:
    """Compute turnover and balance per ledger account, side and currency for every calendar day.

    Balances are carried forward at this grain, which avoids exploding each account into daily rows.
    """
    group_cols = ("ledger_account", "side", "currency_id")
    opening_df = (
        compute_opening_balances(books, period.start)
        .groupBy(*group_cols)
        .agg(*sum_columns("opening"))
        .withColumn("on_date", period.each_day())
    )
    turnover_df = compute_daily_turnover(books.postings, period).join(
        filter_balance_accounts(books.accounts), "account_id"
    )
    running_net = F.sum(sign_by_side("debit - credit")).over(
        Window.partitionBy(*group_cols).orderBy("on_date")
    )
    return (
        opening_df.unionByName(turnover_df, allowMissingColumns=True)
        .groupBy("on_date", *group_cols)
        .agg(*sum_columns("opening", "debit", "credit"))
        .withColumn("balance", (F.col("opening") + running_net).cast(TOTAL_TYPE))
        .drop("opening")
    )


def build_correspondence_matrix(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate monthly turnover for each pair of debit and credit ledger accounts."""
    entries_df = filter_complete_postings(postings).selectExpr(
        "trunc(posting_date, 'month') AS period_start",
        "debit_account_id",
        "credit_account_id",
        "amount",
    )
    return (
        with_ledger_pair(entries_df, accounts)
        .groupBy("period_start", "debit_ledger", "credit_ledger")
        .agg(
            F.count("*").alias("postings"),
            total("amount").alias("amount"),
            total("amount", "amount < 0").alias("reversed_amount"),
        )
    )


def build_turnover_cube(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build a cube of turnover and active account counts by month, ledger account and currency.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for ledger account and 1
    for currency. Each account has one ledger account and one currency, so after months are rolled
    up per account, a row count gives the exact number of distinct accounts.
    """
    sum_exprs = (*sum_columns("debit", "credit"), F.sum("legs").alias("legs"))
    account_totals_df = (
        explode_posting_legs(postings)
        .groupBy("account_id", F.trunc("on_date", "month").alias("period_start"))
        .agg(*sum_columns("debit", "credit"), F.count("*").alias("legs"))
        .withColumn("period_start", F.expr("explode(array(period_start, NULL))"))
        .groupBy("account_id", "period_start")
        .agg(*sum_exprs)
    )
    dim_cols = ("ledger_account", "currency_id")
    grouping_sets = [
        ["period_start", *cols] for cols in (dim_cols, dim_cols[:1], dim_cols[1:], ())
    ]
    return (
        account_totals_df.join(accounts, "account_id", "left")
        .groupingSets(grouping_sets, "period_start", *dim_cols)
        .agg(
            F.grouping_id().alias("rolled_up"),
            *sum_exprs,
            F.count("*").alias("accounts"),
        )
        .selectExpr(
            "int(rolled_up + IF(period_start IS NULL, 4, 0)) AS rolled_up",
            "* EXCEPT (rolled_up)",
        )
    )


def find_debit_spikes(
    postings: DataFrame, lookback_days: int = 28, min_days: int = 5
) -> DataFrame:
    """Find days on which an account's debits exceed its total over the prior ``lookback_days``.

    The lookback window must contain at least ``min_days`` days with debits and a positive total.
    """
    lookback_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("on_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        filter_complete_postings(postings)
        .selectExpr(
            "debit_account_id AS account_id", "posting_date AS on_date", "amount"
        )
        .groupBy("account_id", "on_date")
        .agg(total("amount").alias("debit"))
        .select(
            "*",
            F.count("*").over(lookback_window).cast("int").alias("prior_days"),
            F.sum("debit").over(lookback_window).cast(TOTAL_TYPE).alias("prior_debit"),
            F.max("debit").over(lookback_window).alias("prior_peak"),
        )
        .filter(f"prior_days >= {min_days} AND prior_debit > 0 AND debit > prior_debit")
    )


def convert_turnover_to_account_currency(
    books: Books, rates: DataFrame, period: Period
) -> DataFrame:
    """Convert the daily turnover of foreign-currency accounts to the account currency.

    Converted amounts are null until an exchange rate is available.
    """
    accounts_df = with_currency_class(books.accounts, books.currencies)
    foreign_accounts_df = accounts_df.filter("NOT is_local").select(
        "account_id", "currency_id"
    )
    return (
        compute_daily_turnover(books.postings, period)
        .join(foreign_accounts_df, "account_id")
        .join(forward_fill_rates(rates, period), ["currency_id", "on_date"], "left")
        .select(
            "on_date",
            "account_id",
            "currency_id",
            "debit",
            "credit",
            "rate",
            divide_to_cents("debit", "rate").alias("debit_in_currency"),
            divide_to_cents("credit", "rate").alias("credit_in_currency"),
        )
    )


def aggregate_turnover_by_historical_ledger(
    postings: DataFrame, accounts: DataFrame, history: DataFrame, period: Period
) -> DataFrame:
    """Aggregate monthly turnover by current ledger account and the one valid on the posting date.

    ``history`` holds account attributes with validity dates (SCD Type 2). Rows where the two ledger
    accounts differ show the turnover moved by a reclassification.
    """
    current_df = accounts.selectExpr("account_id", "ledger_account AS stored_ledger")
    versions_df = history.selectExpr(
        "account_id AS versioned_id",
        "ledger_account AS historic_ledger",
        "valid_from",
        "valid_to",
    )
    as_of_condition = F.expr(
        "account_id = versioned_id AND on_date >= valid_from AND (on_date > valid_to) IS NOT TRUE"
    )
    month = period.month_start("on_date").alias("period_start")
    return (
        compute_daily_turnover(postings, period)
        .join(current_df, "account_id", "left")
        .join(versions_df, as_of_condition, "left")
        .groupBy(month, "stored_ledger", "historic_ledger")
        .agg(*sum_columns("debit", "credit"), F.sum("legs").alias("legs"))
    )
