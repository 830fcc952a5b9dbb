"""Profile and validate a delivery before loading it."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.money import cast_to_total, sum_columns
from ledger_marts.ledger.accounts import ATTRIBUTE_COLUMNS
from ledger_marts.operators.compare import count_differences
from ledger_marts.period import Period
from ledger_marts.sources.feeds import (
    ENVELOPE_COLUMNS,
    POSTING_FEED,
    Feed,
    filter_accepted,
)

_POSTING_MATCH_KEYS = (
    "posting_date",
    "debit_account_id",
    "credit_account_id",
    "amount",
)


def parse_posting_lines(lines: DataFrame) -> DataFrame:
    """Parse posting lines into typed columns. Invalid lines get null values and a reject reason."""
    value_exprs = (
        f"IF(reject_reason IS NULL, {name}, NULL) AS {name}"
        for name in POSTING_FEED.columns
    )
    parsed = POSTING_FEED.parse_lines(lines)
    return parsed.selectExpr("file_name", "line_no", *value_exprs, "reject_reason")


def summarize_posting_files(lines: DataFrame) -> DataFrame:
    """Return line counts, date range and total amount per posting file, for the sender to reconcile.

    ``header_ok`` is false unless line 1 is the expected header. Fields are mapped by position, so a
    file with its two account columns swapped would otherwise pass, with every payment reversed.
    """
    is_header = (F.col("line_no") == 1) & (F.col("line_text") == POSTING_FEED.header)
    header_checks = lines.groupBy("file_name").agg(F.some(is_header).alias("header_ok"))
    file_stats = (
        parse_posting_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("amount").alias("good_lines"),
            F.count("reject_reason").alias("bad_lines"),
            F.min("posting_date").alias("first_date"),
            F.max("posting_date").alias("last_date"),
            *sum_columns("amount"),
        )
    )
    return (
        header_checks.join(file_stats, "file_name", "left")
        .fillna(0, ["good_lines", "bad_lines"])
        .withColumn("amount", cast_to_total("amount"))
    )


def summarize_rejects(deliveries: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute the reject count and rate per feed and reject reason from validated records."""
    reason_dfs = (
        records.select(F.lit(feed.table.name).alias("target_table"), "reject_reason")
        for feed, records in deliveries.items()
    )
    total_records = F.sum("records").over(Window.partitionBy("target_table"))
    return (
        reduce(DataFrame.unionByName, reason_dfs)
        .groupBy("target_table", "reject_reason")
        .agg(F.count("*").alias("records"))
        .withColumn("share", F.col("records") / total_records)
        .filter("reject_reason IS NOT NULL")
    )


def profile_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, blank, padded and distinct values per source, delivery day and raw text column.

    Pre-aggregating by value gives an exact distinct count and keeps constant columns cheap.
    """
    unpivoted_dfs = (
        records.unpivot(
            "file_date", _get_text_columns(records), "column_name", "text"
        ).withColumn("source_table", F.lit(name))
        for name, records in sources.items()
    )
    group_keys = ("source_table", "file_date", "column_name")
    conditions = {
        "row_count": "true",
        "null_count": "text IS NULL",
        "blank_count": "trim(text) = ''",
        "padded_count": "trim(text) NOT IN ('', text)",
    }
    return (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy(*group_keys, "text")
        .agg(F.count("*").alias("copies"))
        .groupBy(*group_keys)
        .agg(
            *(
                F.expr(f"sum(IF({condition}, copies, 0)) AS {name}")
                for name, condition in conditions.items()
            ),
            F.count("text").alias("distinct_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def _get_text_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name not in ENVELOPE_COLUMNS]


def preview_account_upsert(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Dry-run an upsert of valid ``records``, returning each account's action and changed columns."""
    latest_records = records.groupBy("account_id").agg(
        F.count_distinct("seq").alias("records"),
        F.max("seq").alias("winning_seq"),
        F.max_by(F.struct(*ATTRIBUTE_COLUMNS), "seq").alias("incoming"),
    )
    stored = accounts.select("account_id", F.struct(*ATTRIBUTE_COLUMNS).alias("stored"))
    changed_columns_sql = ", ".join(
        f"IF(stored.{c} <=> incoming.{c}, NULL, '{c}')" for c in ATTRIBUTE_COLUMNS
    )
    return latest_records.join(stored, "account_id", "left").selectExpr(
        "account_id",
        "records",
        "winning_seq",
        "CASE WHEN stored IS NULL THEN 'insert' "
        "WHEN stored <=> incoming THEN 'unchanged' ELSE 'update' END AS action",
        f"IF(stored IS NULL, NULL, nullif(concat_ws(',', {changed_columns_sql}), '')) AS changed_columns",
    )


def find_conflicting_snapshots(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Return keys whose valid ``records`` disagree on balance, with the latest and stored values."""
    keys = ["on_date", "account_id"]
    return (
        records.groupBy(*keys)
        .agg(
            F.count_distinct("seq").alias("versions"),
            F.min("balance").alias("low_balance"),
            F.max("balance").alias("high_balance"),
            F.max_by("balance", "seq").alias("winning_balance"),
        )
        .filter("low_balance < high_balance")
        .join(snapshots.withColumnRenamed("balance", "stored_balance"), keys, "left")
    )


def diff_redelivered_postings(
    postings: DataFrame, lines: DataFrame, period: Period
) -> DataFrame:
    """Preview a reload by returning postings whose counts differ between the files and the table."""
    stored, delivered = (
        df.filter(period.covers("posting_date")).select(*_POSTING_MATCH_KEYS)
        for df in (postings, filter_accepted(POSTING_FEED.parse_lines(lines)))
    )
    return count_differences(stored, delivered, ("stored_count", "delivered_count"))
