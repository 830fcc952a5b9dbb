"""Streaming ingestion of the posting and account feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_marts.operators.upsert import latest_per_key
from ledger_marts.plans.quarantine import quarantine_invalid_records
from ledger_marts.sources.feeds import ACCOUNT_FEED, POSTING_FEED
from ledger_marts.sources.folders import staging_folder
from ledger_marts.sources.tables import ACCOUNTS
from ledger_marts.sources.warehouse import Warehouse
from ledger_marts.streaming.batches import (
    BATCH_COLUMNS,
    LiveTable,
    initialize,
    record,
    start,
)

POSTING_LINES = LiveTable(
    "ds.ft_posting_line_f",
    {
        "file_name": "string",
        "line_no": "bigint",
        **POSTING_FEED.columns,
        **BATCH_COLUMNS,
    },
    cluster_by=("posting_date",),
)
LIVE_ACCOUNTS = LiveTable(
    "ds.md_account_live_d",
    {**ACCOUNTS.columns, "last_seq": "bigint", **BATCH_COLUMNS},
    keys=ACCOUNTS.keys,
    newest_by="last_seq",
)


def start_posting_ingest(
    warehouse: Warehouse, lines: DataFrame, **trigger: object
) -> StreamingQuery:
    """Append valid lines from incoming posting files and quarantine invalid ones.

    ``lines`` must come from ``stream_lines`` or already have line numbers. This job only stores the
    lines; use ``booking.start_booking`` to load them into the posting fact table and marts instead.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_folder(warehouse.spark) as staging_path:
            records = POSTING_FEED.records(batch_df, staging_path)
            validation = quarantine_invalid_records(
                warehouse, POSTING_LINES, records, delivery=f"batch-{batch_id}"
            )
            record(warehouse, POSTING_LINES, validation.good, batch_id)

    return start(warehouse, POSTING_LINES, lines, process_batch, **trigger)


def start_account_upsert(
    warehouse: Warehouse, accounts: DataFrame, records: DataFrame, **trigger: object
) -> StreamingQuery:
    """Upsert a stream of account records into a copy of ``accounts``.

    ``records`` must come from ``ACCOUNT_FEED.stream`` or already be split into fields. Each row
    stores the ``seq`` of its source record, so out-of-order and duplicate records are harmless.
    """
    initialize(warehouse, LIVE_ACCOUNTS, accounts.withColumn("last_seq", F.lit(None)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_folder(warehouse.spark) as staging_path:
            parsed_records = ACCOUNT_FEED.records(batch_df, staging_path)
            validation = quarantine_invalid_records(
                warehouse, LIVE_ACCOUNTS, parsed_records, delivery=f"batch-{batch_id}"
            )
            valid_records = validation.good.selectExpr(
                *ACCOUNTS.columns, "seq AS last_seq"
            )
            latest_records = latest_per_key(valid_records, ACCOUNTS.keys, "last_seq")
            record(warehouse, LIVE_ACCOUNTS, latest_records, batch_id)

    return start(warehouse, LIVE_ACCOUNTS, records, process_batch, **trigger)
