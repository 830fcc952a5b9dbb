"""Account filtering, classification and attribute history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.operators.lookup import lookup_join
from ledger_marts.operators.sizing import HotKeys

ATTRIBUTE_COLUMNS = ("account_name", "ledger_account", "side", "currency_id")


def filter_balance_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts that can carry a balance: assets (A) and liabilities (L)."""
    return accounts.filter("side IN ('A', 'L')")


def get_customer_account_ids(
    accounts: DataFrame, alias: str = "account_id"
) -> DataFrame:
    """Return the IDs of customer accounts, which are the bank's liabilities."""
    return accounts.filter("side = 'L'").selectExpr(f"account_id AS {alias}")


def with_currency_class(
    df: DataFrame, currencies: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Look up ``is_local`` by ``currency_id``. Missing or unclassified currencies are foreign."""
    joined = lookup_join(
        df, currencies.select("currency_id", "is_local"), ["currency_id"], hot=hot_keys
    )
    return joined.withColumn("is_local", F.expr("is_local IS TRUE"))


def with_ledger_pair(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``debit_ledger`` and ``credit_ledger``, which are null for unmatched accounts."""
    account_ids = postings.selectExpr(
        "explode(array(debit_account_id, credit_account_id)) AS account_id"
    )
    result = postings
    hot_keys = HotKeys(account_ids, ["account_id"])
    for leg in ("debit", "credit"):
        join_key = f"{leg}_account_id"
        ledgers = accounts.selectExpr(
            f"account_id AS {join_key}", f"ledger_account AS {leg}_ledger"
        )
        result = lookup_join(
            result, ledgers, [join_key], hot=hot_keys.named([join_key])
        )
    return result


def build_attribute_history(
    accounts: DataFrame, changes: DataFrame, start: date
) -> DataFrame:
    """Build an SCD Type 2 history of account attributes from ``start`` onward.

    ``changes`` must be valid account records. Each day uses the highest ``seq`` received so far,
    falling back to the stored row, so late-arriving older records have no effect. The current
    version has a null ``valid_to``. Records are deduplicated per account and day before windowing.
    """
    state_expr = f"struct({', '.join(ATTRIBUTE_COLUMNS)}) AS state"
    stored = accounts.selectExpr(
        "account_id",
        f"DATE '{start}' AS valid_from",
        "CAST(NULL AS bigint) AS seq",
        state_expr,
    )
    updates = changes.selectExpr(
        "account_id",
        f"greatest(file_date, DATE '{start}') AS valid_from",
        "seq",
        state_expr,
    )
    window = Window.partitionBy("account_id").orderBy("valid_from")
    return (
        stored.unionByName(updates)
        .groupBy("account_id", "valid_from")
        .agg(F.expr("max(struct(seq, state)) AS newest"))
        .withColumn("state", F.max("newest").over(window)["state"])
        .withColumn("before", F.lag("state").over(window))
        .filter("state IS DISTINCT FROM before")
        .select(
            "account_id",
            "state.*",
            "valid_from",
            F.date_sub(F.lead("valid_from").over(window), 1).alias("valid_to"),
        )
    )
