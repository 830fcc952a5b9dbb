"""Incrementally update turnover, balances and Form 101 turnover from a stream of postings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_marts.functions.money import TOTAL_TYPE, sign_by_side, sum_columns
from ledger_marts.ledger.accounts import filter_balance_accounts, with_currency_class
from ledger_marts.ledger.balances import compute_opening_balances
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.form101 import split_by_currency
from ledger_marts.ledger.turnover import compute_daily_turnover, explode_posting_legs
from ledger_marts.sources.tables import FORM101_PARTS, TURNOVER_MART
from ledger_marts.sources.warehouse import Warehouse
from ledger_marts.streaming.batches import (
    BATCH_COLUMNS,
    LiveTable,
    initialize,
    record,
    start,
)

LIVE_TURNOVER = LiveTable(
    "dm.dm_account_turnover_live_f",
    {**TURNOVER_MART.columns, "legs": "bigint", **BATCH_COLUMNS},
    keys=TURNOVER_MART.keys,
    cluster_by=TURNOVER_MART.keys,
)
LIVE_BALANCES = LiveTable(
    "dm.dm_account_balance_live_f",
    {
        "account_id": "bigint",
        "balance": TOTAL_TYPE,
        "legs": "bigint",
        "last_entered_at": "timestamp_ntz",
        **BATCH_COLUMNS,
    },
    keys=("account_id",),
    maxima=("last_entered_at",),
)
LIVE_FORM101 = LiveTable(
    "dm.dm_f101_turnover_live_f",
    {
        "period_start": "date",
        "ledger_account": "string",
        "side": "string",
        **{
            f"{name}_{part}": TOTAL_TYPE
            for name in ("debit", "credit")
            for part in FORM101_PARTS
        },
        **BATCH_COLUMNS,
    },
    keys=("period_start", "ledger_account", "side"),
)


def start_turnover(
    warehouse: Warehouse, postings: DataFrame, **trigger: object
) -> StreamingQuery:
    """Add each posting to the turnover for its posting date, regardless of how late it arrives."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        record(warehouse, LIVE_TURNOVER, compute_daily_turnover(batch_df), batch_id)

    return start(
        warehouse,
        LIVE_TURNOVER,
        _prune_text_columns(postings),
        process_batch,
        **trigger,
    )


def start_balances(
    warehouse: Warehouse, books: Books, postings: DataFrame, **trigger: object
) -> StreamingQuery:
    """Maintain each booked account's balance, starting from the opening snapshot in ``books``."""
    first_day = books.opening_date + timedelta(1)
    initial_balances = compute_opening_balances(books, first_day).selectExpr(
        "*", "opening AS balance", "0 AS legs", "NULL AS last_entered_at"
    )
    initialize(warehouse, LIVE_BALANCES, initial_balances)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = (
            explode_posting_legs(batch_df)
            .groupBy("account_id")
            .agg(
                *sum_columns("debit", "credit"),
                F.count("*").alias("legs"),
                F.max("entered_at").alias("last_entered_at"),
            )
            .join(filter_balance_accounts(books.accounts), "account_id")
            .withColumn("balance", sign_by_side("debit - credit"))
            .select("account_id", "balance", "legs", "last_entered_at")
        )
        record(warehouse, LIVE_BALANCES, changes, batch_id)

    postings_since_opening = _prune_text_columns(postings).filter(
        f"posting_date >= DATE '{first_day}'"
    )
    return start(
        warehouse, LIVE_BALANCES, postings_since_opening, process_batch, **trigger
    )


def start_form101_turnover(
    warehouse: Warehouse, books: Books, postings: DataFrame, **trigger: object
) -> StreamingQuery:
    """Maintain the debit and credit columns of Form 101 for every month that has postings."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        monthly_turnover = (
            explode_posting_legs(batch_df)
            .groupBy("account_id", F.trunc("on_date", "month").alias("period_start"))
            .agg(*sum_columns("debit", "credit"))
            .join(
                with_currency_class(
                    filter_balance_accounts(books.accounts), books.currencies
                ),
                "account_id",
            )
            .groupBy(*LIVE_FORM101.keys)
            .agg(*split_by_currency("debit", "credit"))
        )
        record(warehouse, LIVE_FORM101, monthly_turnover, batch_id)

    return start(
        warehouse, LIVE_FORM101, _prune_text_columns(postings), process_batch, **trigger
    )


def _prune_text_columns(postings: DataFrame) -> DataFrame:
    """Drop unused text columns early; Spark cannot prune columns from inside ``foreachBatch``."""
    return postings.drop("narrative", "category")
