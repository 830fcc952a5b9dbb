"""Queries that build, export, import, validate and format Form 101."""

from pyspark.sql import DataFrame, SparkSession

from ledger_marts.controls.form101 import (
    find_failed_checks,
    compute_late_restatement,
    find_revised_cells,
)
from ledger_marts.ledger.form101 import build_form101, get_latest_version
from ledger_marts.period import Period
from ledger_marts.plans.exchange import control_totals, export_form101, reimport_form101
from ledger_marts.plans.marts import refresh_form101_mart
from ledger_marts.queries.defaults import CLOSING_MONTH, MID_MONTH, QUARTER, open_books
from ledger_marts.reports.filing import prepare_filing
from ledger_marts.reports.form101 import (
    round_to_thousands,
    roll_up_chart,
    rank_top_movers,
)
from ledger_marts.sources.csv_files import import_csv
from ledger_marts.sources.extract import Extract
from ledger_marts.sources.feeds import FORM101_FEED
from ledger_marts.sources.folders import new_scratch_path
from ledger_marts.sources.tables import FILING_RULES, FORM101, FORM101_IMPORTED
from ledger_marts.sources.warehouse import Warehouse


def _build_warehouse_with_report(
    spark: SparkSession, data_dir: str, period: Period
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    refresh_form101_mart(warehouse, open_books(spark, data_dir), period)
    return warehouse


def form101_report(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return opening balance, turnover and closing balance per month, ledger account and side."""
    return _build_warehouse_with_report(spark, data_dir, period).read(FORM101)


def form101_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = QUARTER,
    folder: str | None = None,
) -> DataFrame:
    """Export the stored report as CSV and return control totals computed from the files."""
    folder = folder or new_scratch_path(spark, "export")
    export_form101(_build_warehouse_with_report(spark, data_dir, period), folder)
    return control_totals(spark, folder)


def form101_period_export(
    spark: SparkSession, data_dir: str, interim_period: Period = MID_MONTH
) -> DataFrame:
    """Export the closing month, overwrite it with an interim report and read back the folder."""
    warehouse = _build_warehouse_with_report(spark, data_dir, QUARTER)
    folder = new_scratch_path(spark, "export")
    refresh_form101_mart(warehouse, open_books(spark, data_dir), interim_period)
    for period in (CLOSING_MONTH, interim_period):
        export_form101(warehouse, folder, period)
    return import_csv(spark, folder, FORM101)


def form101_round_trip(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Export and reimport the report, verify it against the original and return the import."""
    warehouse = _build_warehouse_with_report(spark, data_dir, period)
    folder = new_scratch_path(spark, "export")
    export_form101(warehouse, folder)
    reimport_form101(warehouse, folder)
    return warehouse.read(FORM101_IMPORTED)


def form101_control_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figures in the landed Form 101 files that fail arithmetic or continuity checks."""
    return find_failed_checks(
        get_latest_version(Extract(spark, data_dir).good_records(FORM101_FEED))
    )


def form101_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that changed between the first and latest landed file for each period."""
    return find_revised_cells(Extract(spark, data_dir).good_records(FORM101_FEED))


def form101_late_restatement(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compute the impact of postings entered after month end on each report line."""
    return compute_late_restatement(open_books(spark, data_dir), period)


def form101_top_accounts(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the five accounts with the largest movements for each report line."""
    books = open_books(spark, data_dir)
    return rank_top_movers(books.postings, books.accounts, period)


def form101_in_thousands(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Round the report to whole thousands so that every line still reconciles."""
    return round_to_thousands(build_form101(open_books(spark, data_dir), period))


def form101_chart_rollup(
    spark: SparkSession, data_dir: str, period: Period = CLOSING_MONTH
) -> DataFrame:
    """Roll up turnover and closing balances to every node of the chart of accounts."""
    return roll_up_chart(open_books(spark, data_dir), period)


def form101_regulatory_filing(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Build the regulatory filing by chapter, in thousands, with totals and acceptance checks."""
    books = open_books(spark, data_dir)
    return prepare_filing(
        build_form101(books, period), books.chart, books.read(FILING_RULES)
    )
