"""Definitions, parsing and validation of the CSV feeds delivered by source systems."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledger_marts.functions.csv_text import CsvFormat, split_record, unquote
from ledger_marts.operators.conform import with_columns_no_pushdown, conform_to_schema
from ledger_marts.sources import tables
from ledger_marts.sources.folders import materialize, new_scratch_path
from ledger_marts.sources.spanning_records import (
    HAS_ODD_QUOTE_COUNT,
    merge_multiline_records,
)
from ledger_marts.sources.tables import Table
from ledger_marts.sources.text_lines import number_lines, scan_lines, stream_lines

# The source system's sequence number (higher is newer) and the date the file was sent.
ENVELOPE_COLUMNS = {"seq": "bigint", "file_date": "date"}

ID_PATTERN = "[0-9]{1,18}"
LEDGER_ACCOUNT_PATTERN = "[0-9]{5}"
CHART_NODE_PATTERN = "[0-9]{1,5}"
CURRENCY_CODE_PATTERN = "[0-9]{3}"
SIDE_PATTERN = "A|L"


@dataclass(frozen=True, eq=False)
class Feed:
    """The format and validation rules of the files loaded into a table.

    A record holds the ``envelope`` columns followed by the table's columns, except those in
    ``omitted``. Every field must match the format of its type, or a stricter regex in ``forms``,
    unless it is empty and ``optional``. A string column without a regex is free text. ``checks``
    maps additional reject reasons to SQL conditions that valid records must satisfy. Deduplication
    keeps the record with the highest ``order_by`` value for each key.

    With ``multi_line``, quoted fields may contain line breaks; otherwise each line is one record.
    With ``headed``, each file must start with the header. With ``empty_is_null``, ``""`` is read as
    null rather than an empty string.
    """

    name: str
    table: Table
    csv: CsvFormat = CsvFormat()
    forms: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    omitted: tuple[str, ...] = ()
    envelope: Mapping[str, str] = field(default_factory=ENVELOPE_COLUMNS.copy)
    order_by: str | None = "seq"
    multi_line: bool = True
    headed: bool = True
    empty_is_null: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """The column names and types of a record, in file order."""
        fields = {**self.envelope, **self.table.columns}
        return {
            name: data_type
            for name, data_type in fields.items()
            if name not in self.omitted
        }

    @property
    def header(self) -> str:
        return self.csv.delimiter.join(self.columns)

    def validate(self, raw_df: DataFrame) -> DataFrame:
        """Cast string fields to the feed's schema and set ``reject_reason`` on invalid records.

        The raw field values are preserved in ``record``.
        """
        if "record" not in raw_df.columns:
            raw_df = raw_df.withColumn("record", F.struct(*self.columns))
        return conform_to_schema(
            raw_df, self.columns, self.csv, self.forms, self.optional, self.checks
        )

    def good(self, raw_df: DataFrame) -> DataFrame:
        """Return only the valid records, cast to the feed's schema."""
        return filter_accepted(self.validate(raw_df)).select(*self.columns)

    def as_table_rows(self, valid_df: DataFrame) -> DataFrame:
        """Project valid records onto the table's schema, filling omitted columns with null."""
        return valid_df.selectExpr(
            *(
                (
                    f"CAST(NULL AS {data_type}) AS `{name}`"
                    if name in self.omitted
                    else f"`{name}`"
                )
                for name, data_type in self.table.columns.items()
            )
        )

    def read(
        self, spark: SparkSession, path: str, staging_dir: str | None = None
    ) -> DataFrame:
        """Read the files under ``path`` and parse them with :meth:`records`."""
        return self.records(scan_lines(spark, path, self.csv.encoding), staging_dir)

    def stream(self, spark: SparkSession, folder: str, **options: str) -> DataFrame:
        """Stream lines from files arriving in ``folder``; parse each batch with :meth:`records`."""
        return stream_lines(spark, folder, self.csv.encoding, **options)

    def records(self, raw_df: DataFrame, staging_dir: str | None = None) -> DataFrame:
        """Parse, validate and materialize records, so that reusing them does not parse them again.

        ``raw_df`` may hold scanned lines, numbered lines, or records already split into fields.
        Files are split across tasks and parsed the same way regardless of size. A header mismatch
        fails the read.
        """
        staging_dir = staging_dir or new_scratch_path(raw_df.sparkSession, "records")
        if "line_text" not in raw_df.columns:
            return materialize(self.validate(raw_df), f"{staging_dir}/records")
        if "line_no" in raw_df.columns:
            return materialize(
                _keep_raw_text_for_rejects(self.parse_lines(raw_df)),
                f"{staging_dir}/records",
            )
        parsed_df = self._parse(raw_df).drop("record")
        observation = Observation()
        # Only multiline free text can contain a line that merely looks like a valid record.
        # Otherwise valid lines are complete records, so their raw text is not needed for merging.
        if not (self.multi_line and self._has_free_text):
            parsed_df = _keep_raw_text_for_rejects(parsed_df)
        lines_df = number_lines(
            parsed_df.observe(
                observation, F.expr(f"any({HAS_ODD_QUOTE_COUNT}) AS odd")
            ),
            staging_dir,
        )
        if self.multi_line and observation.get["odd"]:
            lines_df = merge_multiline_records(
                lines_df, self.csv, self._parse, f"{staging_dir}/spanning"
            )
        return self._without_headers(lines_df)

    @property
    def _has_free_text(self) -> bool:
        return any(
            self.columns[name] == "string" for name in self.columns.keys() - self.forms
        )

    def parse_lines(self, lines_df: DataFrame) -> DataFrame:
        """Parse and validate each ``line_text`` separately, so an unclosed quote affects one line.

        Empty lines and headers are skipped wherever they appear. Fields map to columns by position.
        """
        return self._parse(lines_df.filter(~F.col("line_text").isin("", self.header)))

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        """Split and validate lines, recovering the envelope where possible to identify malformed ones."""

        def build_field_sql(index: int, name: str) -> str:
            raw_sql = f"_fields[{index}]"
            if name in self.envelope:
                delimiter = f"decode(X'{self.csv.delimiter.encode().hex()}', 'UTF-8')"
                raw_sql = f"coalesce({raw_sql}, split_part(line_text, {delimiter}, {index + 1}))"
            return (
                f"nullif({unquote(raw_sql)}, '')"
                if self.empty_is_null
                else unquote(raw_sql)
            )

        fields_array = split_record("line_text", len(self.columns), self.csv)
        split_df = with_columns_no_pushdown(lines_df, {"_fields": fields_array})
        field_exprs = (
            f"{build_field_sql(index, name)} AS `{name}`"
            for index, name in enumerate(self.columns)
        )
        is_non_record = (
            F.isnull("_fields") | (F.col("line_text") == "") | self._is_header()
        )
        reject_reason = F.when(is_non_record, "shape").alias("reject_reason")
        return self.validate(
            split_df.select(*lines_df.columns, *map(F.expr, field_exprs), reject_reason)
        )

    def _is_header(self) -> Column:
        """Match header lines. For ``headed`` feeds, ignore case and allow quoted column names."""
        if not self.headed:
            return F.col("line_text") == self.header
        name_patterns = (f'"?{re.escape(name)}"?' for name in self.columns)
        return F.col("line_text").rlike(
            rf"(?i)\A{re.escape(self.csv.delimiter).join(name_patterns)}\z"
        )

    def _without_headers(self, lines_df: DataFrame) -> DataFrame:
        is_header = F.coalesce(self._is_header(), F.lit(False))
        error_message = F.format_string(
            "%s does not start with %s", "file_name", F.lit(self.header)
        )
        is_header_missing = F.lit(self.headed) & (F.col("line_no") == 1) & ~is_header
        is_record = ~is_header & ~F.col("line_text").eqNullSafe("")
        return lines_df.filter(
            F.when(is_header_missing, F.raise_error(error_message)).otherwise(is_record)
        )


def _keep_raw_text_for_rejects(records_df: DataFrame) -> DataFrame:
    rejected_text = F.expr("IF(reject_reason IS NOT NULL, line_text, NULL)")
    return records_df.withColumn("line_text", rejected_text).drop("record")


def filter_accepted(records_df: DataFrame) -> DataFrame:
    return records_df.filter("reject_reason IS NULL")


def filter_rejected(records_df: DataFrame) -> DataFrame:
    return records_df.filter("reject_reason IS NOT NULL")


CURRENCY_FEED = Feed(
    "currencies",
    tables.CURRENCIES,
    forms={"currency_id": ID_PATTERN, "currency_code": CURRENCY_CODE_PATTERN},
)
RATE_FEED = Feed(
    "rates",
    tables.RATES,
    CsvFormat(delimiter=";", date_format="dd.MM.yyyy", decimal_mark=","),
    forms={"currency_id": ID_PATTERN},
    checks={"rate_not_positive": "rate > 0"},
)
CHART_FEED = Feed(
    "chart",
    tables.CHART,
    forms={"ledger_account": CHART_NODE_PATTERN, "parent_account": CHART_NODE_PATTERN},
    optional=("parent_account",),
)
ACCOUNT_FEED = Feed(
    "accounts",
    tables.ACCOUNTS,
    forms={
        "account_id": ID_PATTERN,
        "ledger_account": LEDGER_ACCOUNT_PATTERN,
        "side": SIDE_PATTERN,
        "currency_id": ID_PATTERN,
    },
)
BALANCE_FEED = Feed("balances", tables.SNAPSHOTS, forms={"account_id": ID_PATTERN})
POSTING_FEED = Feed(
    "postings",
    tables.POSTINGS,
    forms={"debit_account_id": ID_PATTERN, "credit_account_id": ID_PATTERN},
    omitted=("entered_at", "category"),
    envelope={},
    order_by=None,
    multi_line=False,
    headed=False,
    empty_is_null=True,
)
FORM101_FEED = Feed(
    "form101",
    tables.FORM101_IMPORTED,
    forms={"ledger_account": LEDGER_ACCOUNT_PATTERN, "side": SIDE_PATTERN},
    checks={"period_reversed": "period_start <= period_end"},
)

DETAIL_FEEDS = (
    CURRENCY_FEED,
    RATE_FEED,
    CHART_FEED,
    ACCOUNT_FEED,
    BALANCE_FEED,
    POSTING_FEED,
)
