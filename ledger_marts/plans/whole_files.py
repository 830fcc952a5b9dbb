"""All-or-nothing loading of posting files, for senders that resend files instead of patching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.operators.lookup import lookup_join
from ledger_marts.plans.run_log import FAILED, STARTED, SUCCEEDED, RunLog, format_error
from ledger_marts.sources.feeds import POSTING_FEED
from ledger_marts.sources.folders import materialize, staging_folder
from ledger_marts.sources.tables import POSTINGS
from ledger_marts.sources.warehouse import Warehouse, WarehouseError


def load_valid_files(
    warehouse: Warehouse, lines: DataFrame, log: RunLog | None = None
) -> DataFrame:
    """Append files with no invalid lines and return the run's log entries for all processed files.

    Each file is logged as its own step, but all files are validated and written in one batch, using
    a fixed number of Spark jobs. Files already loaded under the same run ID are skipped.
    """
    log = log or RunLog(warehouse)
    if log.may_resume:
        lines = _filter_unloaded_files(lines, log)
    files = materialize(lines.select("file_name").distinct())
    start_entries = files.selectExpr("file_name AS step", f"'{STARTED}' AS status")
    log.record(POSTINGS, start_entries)
    try:
        with staging_folder(warehouse.spark) as staging_dir:
            records = POSTING_FEED.parse_lines(lines).drop("line_text", "record")
            parsed_df = materialize(records, staging_dir)
            outcomes = materialize(_file_outcomes(files, parsed_df))
            failed_files = outcomes.filter(F.col("status") == FAILED).selectExpr(
                "step AS file_name"
            )
            valid_df = lookup_join(parsed_df, failed_files, ["file_name"], "left_anti")
            warehouse.append(POSTINGS, POSTING_FEED.as_table_rows(valid_df))
    except Exception as error:
        failure_columns = {
            "status": F.lit(FAILED),
            "error_text": F.lit(format_error(error)),
        }
        log.record(POSTINGS, start_entries.withColumns(failure_columns))
        raise
    log.record(POSTINGS, outcomes)
    return (
        log.entries()
        .join(start_entries, "step", "left_semi")
        .join(outcomes.drop("rows_written", "error_text"), ["step", "status"], "left")
        .select(*outcomes.columns)
    )


def _filter_unloaded_files(lines: DataFrame, log: RunLog) -> DataFrame:
    """Filter out lines from files that this run has already loaded.

    Raises if a file has no final status: postings have no key, so a retry could duplicate them.
    """
    latest_statuses = materialize(
        log.entries()
        .groupBy(F.col("step").alias("file_name"))
        .agg(F.max_by("status", "logged_at").alias("status"))
        .join(lines.select("file_name").distinct(), "file_name", "left_semi")
    )
    if interrupted_load := latest_statuses.filter(F.col("status") == STARTED).first():
        raise WarehouseError(
            f"run {log.run_id} stopped while loading {interrupted_load.file_name}; check whether its "
            "postings were stored, then load what is missing under a new run id"
        )
    return lookup_join(
        lines,
        latest_statuses.filter(F.col("status") == SUCCEEDED),
        ["file_name"],
        "left_anti",
    )


def _file_outcomes(files: DataFrame, parsed_df: DataFrame) -> DataFrame:
    reject_filter_sql = "FILTER (WHERE reject_reason IS NOT NULL)"
    file_stats = parsed_df.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.expr(f"sum(1) {reject_filter_sql} AS bad_lines"),
        F.expr(f"min(line_no) {reject_filter_sql} AS first_bad_line"),
    )
    return files.join(file_stats, "file_name", "left").selectExpr(
        "file_name AS step",
        f"IF(bad_lines IS NULL, '{SUCCEEDED}', '{FAILED}') AS status",
        "IF(bad_lines IS NULL, coalesce(lines, 0), NULL) AS rows_written",
        "bad_lines",
        "first_bad_line",
        "concat('bad lines: ', bad_lines, ', from line ', first_bad_line, ' on') AS error_text",
    )
