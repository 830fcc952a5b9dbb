"""Streaming alerts on postings and run log entries.

Each job persists its input history. Every micro-batch recomputes alerts only for the keys and time
ranges it affects, so late-arriving data can raise, update or retract an alert.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_marts.functions.clock import to_time_bucket, time_bucket_start
from ledger_marts.functions.money import AMOUNT_TYPE, TOTAL_TYPE, sum_columns
from ledger_marts.ledger.turnover import filter_payments
from ledger_marts.plans.run_log import FAILED, STARTED, SUCCEEDED
from ledger_marts.sources.folders import materialize_with_metrics, staging_folder
from ledger_marts.sources.warehouse import Warehouse
from ledger_marts.streaming.batches import (
    BATCH_COLUMNS,
    LiveTable,
    read_changes,
    record,
    start,
)

_QUARTER_HOUR_SECONDS = 900
# Offset from the first to the last 15-minute bucket of a one-hour window.
_MAX_QUARTER_OFFSET = 3
_STEP_COLUMNS = {"run_id": "string", "step": "string"}
_DEBIT_COLUMNS = {"postings": "bigint", "amount": TOTAL_TYPE, "largest": AMOUNT_TYPE}

DEBIT_QUARTER_HOURS = LiveTable(
    "dm.dm_debit_quarter_hour_f",
    {"account_id": "bigint", "quarter": "bigint", **_DEBIT_COLUMNS, **BATCH_COLUMNS},
    keys=("account_id", "quarter"),
    cluster_by=("quarter",),
    maxima=("largest",),
)
VELOCITY_ALERTS = LiveTable(
    "dm.dm_debit_velocity_alert_f",
    {
        "account_id": "bigint",
        "window_start": "timestamp_ntz",
        **_DEBIT_COLUMNS,
        **BATCH_COLUMNS,
    },
    keys=("account_id", "window_start"),
    cluster_by=("window_start",),
    newest_by="batch_id",
)
STEP_EVENTS = LiveTable(
    "logs.step_event",
    {
        **_STEP_COLUMNS,
        "status": "string",
        "logged_at": "timestamp_ntz",
        **BATCH_COLUMNS,
    },
    keys=(*_STEP_COLUMNS, "status", "logged_at"),
    cluster_by=("logged_at",),
)
STEP_ALERTS = LiveTable(
    "logs.step_alert",
    {
        **_STEP_COLUMNS,
        "started_at": "timestamp_ntz",
        "alert": "string",
        "failed_at": "timestamp_ntz",
        **BATCH_COLUMNS,
    },
    keys=(*_STEP_COLUMNS, "started_at"),
    cluster_by=("started_at",),
    newest_by="batch_id",
    visible="alert IS NOT NULL",
)


def start_debit_velocity(
    warehouse: Warehouse, postings: DataFrame, min_postings: int = 5, **trigger: object
) -> StreamingQuery:
    """Alert on accounts with at least ``min_postings`` debits in a one-hour sliding window.

    Windows start every 15 minutes. Debits without an entry time could belong to any window, so they
    are always reported, with a null ``window_start``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets = batch_df.groupBy(*DEBIT_QUARTER_HOURS.keys).agg(
            F.count("*").alias("postings"),
            *sum_columns("amount"),
            F.max("amount").alias("largest"),
        )
        with staging_folder(warehouse.spark) as staging_path:
            buckets, bounds = materialize_with_metrics(
                buckets,
                staging_path,
                first=f"min(quarter) - {_MAX_QUARTER_OFFSET}",
                last=f"max(quarter) + {_MAX_QUARTER_OFFSET}",
            )
            record(warehouse, DEBIT_QUARTER_HOURS, buckets, batch_id)
            buckets_in_range = (
                read_changes(warehouse, DEBIT_QUARTER_HOURS, batch_id)
                .filter(
                    F.col("quarter").between(bounds["first"], bounds["last"])
                    | F.isnull("quarter")
                )
                .join(buckets, "account_id", "left_semi")
            )
            affected_keys = buckets.selectExpr(
                *DEBIT_QUARTER_HOURS.keys, "true AS touched"
            )
            alerts = _find_high_velocity_windows(
                buckets_in_range.unionByName(affected_keys, allowMissingColumns=True),
                min_postings,
            )
            record(warehouse, VELOCITY_ALERTS, alerts, batch_id)

    debits = filter_payments(postings).select(
        F.col("debit_account_id").alias("account_id"),
        to_time_bucket("entered_at", _QUARTER_HOUR_SECONDS).alias("quarter"),
        "amount",
    )
    return start(warehouse, VELOCITY_ALERTS, debits, process_batch, **trigger)


def _find_high_velocity_windows(buckets: DataFrame, min_postings: int) -> DataFrame:
    """Aggregate buckets into sliding one-hour windows; keep ``touched`` ones meeting the threshold.

    Most buckets have too few neighboring postings to trigger an alert, so they are filtered out
    before the explode multiplies the row count.
    """
    neighbor_window = (
        Window.partitionBy("account_id")
        .orderBy("quarter")
        .rangeBetween(-_MAX_QUARTER_OFFSET, _MAX_QUARTER_OFFSET)
    )
    return (
        buckets.withColumn("nearby", F.sum("postings").over(neighbor_window))
        .filter(f"nearby >= {min_postings} OR quarter IS NULL")
        .withColumn(
            "first_quarter",
            F.expr(
                f"explode_outer(sequence(quarter - {_MAX_QUARTER_OFFSET}, quarter))"
            ),
        )
        .groupBy("account_id", "first_quarter")
        .agg(
            F.sum("postings").alias("postings"),
            *sum_columns("amount"),
            F.max("largest").alias("largest"),
            F.max("touched").alias("touched"),
        )
        .filter(f"touched AND (postings >= {min_postings} OR first_quarter IS NULL)")
        .withColumn(
            "window_start", time_bucket_start("first_quarter", _QUARTER_HOUR_SECONDS)
        )
    )


def start_load_monitor(
    warehouse: Warehouse, log: DataFrame, timeout_seconds: int = 600, **trigger: object
) -> StreamingQuery:
    """Alert on every step start that is not followed by a success within ``timeout_seconds``.

    A step that is still running is reported as overdue until its success event arrives.
    """
    if timeout_seconds < 1:
        raise ValueError(f"patience must be a second or more: {timeout_seconds}")
    timeout = f"INTERVAL '{timeout_seconds}' SECOND"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_folder(warehouse.spark) as staging_path:
            # Collect the bounds as strings to avoid time zone conversion.
            new_events, bounds = materialize_with_metrics(
                batch_df.distinct(),
                staging_path,
                first=f"string(min(logged_at) - {timeout})",
                last=f"string(max(logged_at) + {timeout})",
            )
            record(warehouse, STEP_EVENTS, new_events, batch_id)
            affected_steps = new_events.groupBy(*_STEP_COLUMNS).agg(
                F.expr(f"min(logged_at) - {timeout} AS first"),
                F.expr("max(logged_at) AS last"),
            )
            min_ts, max_ts = (
                F.lit(bounds[key]).cast("timestamp_ntz") for key in ("first", "last")
            )
            events_in_range = (
                read_changes(warehouse, STEP_EVENTS, batch_id)
                .filter(F.col("logged_at").between(min_ts, max_ts))
                .join(affected_steps, list(_STEP_COLUMNS))
                .filter(f"logged_at BETWEEN first AND last + {timeout}")
            )
            starts = classify_step_starts(
                STEP_EVENTS.fold(events_in_range), timeout_seconds
            )
            alerts = starts.join(affected_steps, list(_STEP_COLUMNS)).filter(
                "started_at <= last"
            )
            record(warehouse, STEP_ALERTS, alerts, batch_id)

    events = log.filter(F.col("status").isin(STARTED, SUCCEEDED, FAILED)).select(
        *STEP_EVENTS.keys
    )
    return start(warehouse, STEP_ALERTS, events, process_batch, **trigger)


def classify_step_starts(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Classify each step start by its outcome within the timeout.

    ``alert`` is null if the step succeeded in time. Otherwise it is 'failed' if the step failed in
    time, and 'overdue' if it did neither.

    Events are grouped into time buckets as wide as the timeout, and each end event is also copied
    to the previous bucket. A start can then find its next end events within its own bucket, which
    avoids joining it to every end event.
    """
    lookahead = Window.partitionBy("run_id", "step", "slot").orderBy(
        F.desc("logged_at")
    )
    deadline = F.expr(f"logged_at + INTERVAL '{timeout_seconds}' SECOND")

    def find_next_within_timeout(status: str) -> Column:
        next_ts = F.min(F.when(F.col("status") == status, F.col("logged_at"))).over(
            lookahead
        )
        return F.when(next_ts <= deadline, next_ts)

    slots_expr = (
        f"explode(IF(status = '{STARTED}', array(slot), array(slot, slot - 1)))"
    )
    return (
        events.withColumn("slot", to_time_bucket("logged_at", timeout_seconds))
        .withColumn("slot", F.expr(slots_expr))
        .withColumns(
            {
                "succeeded_at": find_next_within_timeout(SUCCEEDED),
                "failed_at": find_next_within_timeout(FAILED),
            }
        )
        .filter(f"status = '{STARTED}'")
        .selectExpr(
            "run_id",
            "step",
            "logged_at AS started_at",
            "IF(succeeded_at IS NULL, IF(failed_at IS NULL, 'overdue', 'failed'), NULL) AS alert",
            "failed_at",
        )
    )
