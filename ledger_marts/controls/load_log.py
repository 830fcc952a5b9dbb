"""Reconstruct step attempts from the load log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.functions.clock import seconds_between
from ledger_marts.operators.running import with_running_aggregates
from ledger_marts.operators.sizing import HotKeys
from ledger_marts.plans.run_log import FAILED, STARTED, SUCCEEDED

UNFINISHED = "UNFINISHED"
_STEP_KEYS = ("run_id", "step")


def get_step_attempts(log: DataFrame) -> DataFrame:
    """Return one row per step attempt, with the outcome that directly follows its start, if any.

    A step needs a restart if no success follows its last start. A running count of starts assigns
    each log entry an attempt number and the rest is an aggregation, so a heavily retried step does
    not cause task skew.
    """
    entries = (
        log.filter(F.col("status").isin(STARTED, FAILED, SUCCEEDED))
        .groupBy(*_STEP_KEYS, "logged_at", "status")
        .agg(F.max("rows_written").alias("rows_written"))
        .withColumn("is_end", F.col("status") != STARTED)
    )
    numbered_entries = with_running_aggregates(
        entries,
        _STEP_KEYS,
        ["logged_at", "is_end"],
        sums={"attempt": F.expr("IF(is_end, 0, 1)")},
        hot=HotKeys(log, _STEP_KEYS),
    )
    # Duplicate each start entry so the copy marks the previous attempt as retried.
    flagged_entries = numbered_entries.withColumn(
        "is_retry", F.expr("explode(IF(is_end, array(false), array(false, true)))")
    )
    return (
        flagged_entries.groupBy(
            *_STEP_KEYS, F.expr("int(IF(is_retry, attempt - 1, attempt)) AS attempt")
        )
        .agg(
            F.expr(
                "min(logged_at) FILTER (WHERE NOT is_end AND NOT is_retry) AS started_at"
            ),
            F.expr(
                "min(struct(logged_at, status, rows_written)) FILTER (WHERE is_end) AS ended"
            ),
            F.expr(f"NOT any(is_retry OR status = '{SUCCEEDED}') AS needs_restart"),
        )
        .filter("attempt > 0")
        .select(
            *_STEP_KEYS,
            "attempt",
            "started_at",
            F.expr(f"coalesce(ended.status, '{UNFINISHED}') AS outcome"),
            F.floor(seconds_between("started_at", "ended.logged_at") * 1000)
            .cast("bigint")
            .alias("duration_ms"),
            "ended.rows_written",
            "needs_restart",
        )
    )


def summarize_step_reliability(attempts: DataFrame) -> DataFrame:
    """Summarize attempt outcomes and the duration of successful attempts per month and step."""
    success_filter = f"FILTER (WHERE outcome = '{SUCCEEDED}')"
    month = F.expr("trunc(date(started_at), 'month') AS period_start")
    return attempts.groupBy(month, "step").agg(
        F.count("*").alias("attempts"),
        F.expr("count_if(attempt > 1) AS retries"),
        F.expr(f"count_if(outcome = '{FAILED}') AS failed"),
        F.expr(f"count_if(outcome = '{UNFINISHED}') AS unfinished"),
        F.expr("count_if(needs_restart) AS abandoned"),
        F.expr(f"avg(duration_ms) {success_filter} AS mean_duration_ms"),
        F.expr(f"max(duration_ms) {success_filter} AS max_duration_ms"),
    )
