"""Lossless CSV export and import.

Null is an unquoted empty field and an empty string is ``""``, as in PostgreSQL's ``COPY ... CSV``.
No string is reserved as a null marker, so every value round-trips.
"""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from ledger_marts.functions.csv_text import CsvFormat, format_value
from ledger_marts.operators.conform import conform_to_schema, assert_rows
from ledger_marts.sources import folders
from ledger_marts.sources.tables import Table

# Cap the file size because each exported file is read back by a single task.
RECORDS_PER_FILE = 2_000_000

# Spark reads any value equal to nullValue as null, even when quoted. Using a sentinel that
# appears in no file ensures that only unquoted empty fields become null.
_SENTINEL_TEXT = uuid4().hex
# Padding for single-column tables, where a null would otherwise be a blank line that readers skip.
_END_OF_RECORD = "end_of_record"
_EXPORT_FILE_PATTERN = re.compile(rf"part-.*\.csv|{folders.SUCCESS_MARKER}")


def _dialect_options(csv: CsvFormat) -> dict[str, str]:
    options = {
        "header": "true",
        "sep": csv.delimiter,
        "encoding": csv.encoding,
        "escape": '"',
    }
    return options | {"lineSep": csv.line_separator}


def write_csv(df: DataFrame, path: str, csv: CsvFormat = CsvFormat()) -> None:
    """Write ``df`` to a new directory in parallel, with a header in each CSV file."""
    _build_writer(_format_as_strings(df, csv), csv).save(path)


def _format_as_strings(df: DataFrame, csv: CsvFormat) -> DataFrame:
    """Format every column as a string for CSV output.

    Spark's writer replaces a line feed inside a value with the line separator, so such values
    fail the write unless the separator is itself a line feed.
    """
    if csv.line_separator != "\n":
        for name in (name for name, data_type in df.dtypes if data_type == "string"):
            has_no_line_feed = F.expr(rf"contains(`{name}`, '\n') IS NOT TRUE")
            df = assert_rows(
                df, has_no_line_feed, F.lit(f"a line feed in {name} would not survive")
            )
    formatted_df = df.select(
        *(
            format_value(name, data_type, csv).alias(name)
            for name, data_type in df.dtypes
        )
    )
    return (
        formatted_df.withColumn(_END_OF_RECORD, F.lit(None).cast("string"))
        if len(formatted_df.columns) == 1
        else formatted_df
    )


def _build_writer(formatted_df: DataFrame, csv: CsvFormat) -> DataFrameWriter:
    return formatted_df.write.format("csv").options(
        **_dialect_options(csv),
        maxRecordsPerFile=RECORDS_PER_FILE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def export_path(folder: str) -> str:
    """Return the subdirectory of ``folder`` that holds the current export."""
    return f"{folder}/export=current"


def export_csv(df: DataFrame, folder: str, csv: CsvFormat = CsvFormat()) -> int:
    """Export ``df`` to ``folder``, replacing any previous export, and return the row count.

    Dynamic partition overwrite replaces :func:`export_path` only after all rows are written, so a
    failed export leaves the previous one intact. Nothing else in ``folder`` is modified. Raises
    ``FileExistsError`` if the export subdirectory contains anything other than export files.
    """
    path = export_path(folder)
    observation = Observation()
    for name in folders.list_folder(df.sparkSession, path):
        if not _EXPORT_FILE_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an export"
            )
    formatted_df = _format_as_strings(df, csv)
    export_df = formatted_df.observe(
        observation, F.count("*").alias("rows")
    ).withColumn("export", F.lit("current"))
    _build_writer(export_df, csv).save(
        folder, mode="overwrite", partitionBy="export", partitionOverwriteMode="dynamic"
    )
    if not observation.get["rows"]:
        _build_writer(formatted_df.limit(0), csv).save(path, mode="overwrite")
    return observation.get["rows"]


def import_csv(
    spark: SparkSession, path: str, table: Table, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Recursively read exported CSV files using the schema of ``table``.

    Nulls are allowed. A header mismatch or a malformed record fails the read.
    """
    column_names = [
        *table.columns,
        *[_END_OF_RECORD] * (len(table.columns) == 1),
        "_malformed",
    ]
    quoted_names = [f"`{name}`" for name in column_names]
    raw_df = spark.read.options(**_dialect_options(csv)).csv(
        path,
        schema=", ".join(f"{name} string" for name in quoted_names),
        # The default is U+0000, which would be stripped from quoted values.
        charToEscapeQuoteEscaping='"',
        columnNameOfCorruptRecord="_malformed",
        enforceSchema=False,
        multiLine=True,
        nullValue=_SENTINEL_TEXT,
        recursiveFileLookup=True,
    )
    annotated_df = raw_df.selectExpr(
        *quoted_names,
        "_metadata.file_name",
        f"struct({', '.join(quoted_names)}) AS record",
        "IF(_malformed IS NOT NULL, 'shape', NULL) AS reject_reason",
    )
    records_df = conform_to_schema(
        annotated_df, table.columns, csv, optional=table.columns
    )
    error_message = F.format_string(
        "bad %s in %s: %s", "reject_reason", "file_name", F.to_json("record")
    )
    return assert_rows(records_df, F.isnull("reject_reason"), error_message).select(
        *table.columns
    )
