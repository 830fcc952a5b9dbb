"""Export and import tables as CSV files, primarily Form 101."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_marts.functions.csv_text import CsvFormat
from ledger_marts.functions.money import sum_columns
from ledger_marts.ledger.form101 import get_latest_version
from ledger_marts.operators.compare import count_differences
from ledger_marts.period import Period
from ledger_marts.plans.quarantine import quarantine_invalid_records
from ledger_marts.sources.csv_files import export_csv, export_path, import_csv
from ledger_marts.sources.feeds import FORM101_FEED
from ledger_marts.sources.folders import staging_folder
from ledger_marts.sources.tables import (
    FORM101,
    FORM101_IMPORTED,
    FORM101_MEASURES,
    FORM101_PERIOD,
    Table,
)
from ledger_marts.sources.warehouse import Warehouse, WarehouseError

EXPORT_CSV_FORMAT = CsvFormat()


def export_rows(
    df: DataFrame, table: Table, folder: str, csv_format: CsvFormat = EXPORT_CSV_FORMAT
) -> int:
    """Write a table's rows as the folder's current export and return the row count."""
    return export_csv(df.select(*table.columns), folder, csv_format)


def read_export(
    spark: SparkSession,
    table: Table,
    folder: str,
    csv_format: CsvFormat = EXPORT_CSV_FORMAT,
) -> DataFrame:
    """Read the folder's current export, failing on a header mismatch or a malformed record."""
    return import_csv(spark, export_path(folder), table, csv_format)


def import_table(
    warehouse: Warehouse,
    table: Table,
    folder: str,
    csv_format: CsvFormat = EXPORT_CSV_FORMAT,
) -> int:
    """Import the folder's current export as is, overwriting the partitions it contains."""
    return warehouse.overwrite(
        table, read_export(warehouse.spark, table, folder, csv_format)
    )


def export_form101(
    warehouse: Warehouse, folder: str, period: Period | None = None
) -> int:
    """Export the stored Form 101 that exactly matches ``period``, or all periods if omitted."""
    return export_rows(_read_stored_report(warehouse, period), FORM101, folder)


def _read_stored_report(warehouse: Warehouse, period: Period | None) -> DataFrame:
    report = warehouse.read(FORM101)
    if period is None:
        return report
    return report.filter(
        (report.period_start == period.start) & (report.period_end == period.end)
    )


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute record counts and sums per period from the export, for the recipient to verify."""
    sums = sum_columns(*(f"{measure}_total" for measure in FORM101_MEASURES))
    records = read_export(spark, FORM101, folder)
    return records.groupBy(*FORM101_PERIOD).agg(F.count("*").alias("records"), *sums)


def reimport_form101(
    warehouse: Warehouse, folder: str, period: Period | None = None
) -> int:
    """Load an export into ``FORM101_IMPORTED`` and fail if it differs from ``FORM101``.

    ``period`` should match the one used for the export. Other periods in the imported table, such
    as those loaded by :func:`import_form101`, are not compared.
    """
    rows_written = import_table(warehouse, FORM101_IMPORTED, folder)
    report = _read_stored_report(warehouse, period)
    periods = report.select(*FORM101_PERIOD).distinct()
    imported_df = warehouse.read(FORM101_IMPORTED).join(
        periods, list(FORM101_PERIOD), "left_semi"
    )
    if diff_count := count_differences(report, imported_df).count():
        raise WarehouseError(
            f"{FORM101.name} and {FORM101_IMPORTED.name} differ in {diff_count} rows"
        )
    return rows_written


def import_form101(warehouse: Warehouse, path: str, strict: bool = False) -> int:
    """Validate external Form 101 files and load them into ``FORM101_IMPORTED``.

    The latest file for a period overwrites that period. Totals are stored as given, not recomputed.
    """
    with staging_folder(warehouse.spark) as staging_dir:
        records = FORM101_FEED.read(warehouse.spark, path, staging_dir)
        validation = quarantine_invalid_records(
            warehouse, FORM101_IMPORTED, records, strict
        )
        latest_df = get_latest_version(validation.good.select(*FORM101_FEED.columns))
        return warehouse.overwrite(FORM101_IMPORTED, latest_df)
