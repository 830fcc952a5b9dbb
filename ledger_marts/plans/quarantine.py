"""Split a delivery into valid and invalid records, quarantining the latter for inspection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.sources.feeds import filter_accepted, filter_rejected
from ledger_marts.sources.tables import QUARANTINE, Table
from ledger_marts.sources.warehouse import Warehouse

_CHECKSUM_SQL = (
    "sum(IF(record IS NULL, NULL, CAST(xxhash64(file_name, record) AS decimal(20))))"
)
_METADATA_COLUMNS = (
    "file_path",
    "file_name",
    "line_no",
    "line_text",
    "crlf",
    "reject_reason",
)


class BadDelivery(ValueError):
    """Raised when a strict load finds invalid records. The target table is left unchanged."""


@dataclass(frozen=True)
class QuarantineResult:
    good: DataFrame
    rows_read: int
    rows_rejected: int


def quarantine_invalid_records(
    warehouse: Warehouse,
    table: Table,
    records: DataFrame,
    strict: bool = False,
    delivery: str | None = None,
) -> QuarantineResult:
    """Quarantine the invalid rows in materialized ``records``, such as those from ``Feed.records``.

    Invalid records overwrite those with the same ``delivery`` ID. The ID defaults to a checksum of
    the invalid records, so reloading the same files creates no duplicates. With ``strict``, any
    invalid record fails the load before the target table is modified.
    """
    records = _with_source_metadata(records)
    # Counting scans every record, so a header mismatch fails here, before anything is written.
    rows_read, rows_rejected, checksum = records.selectExpr(
        "count(*)", "count(reject_reason)", f"md5(string({_CHECKSUM_SQL}))"
    ).first()
    if rows_rejected:
        delivery = delivery or checksum
        audit_columns = {"target_table": F.lit(table.name), "delivery": F.lit(delivery)}
        warehouse.overwrite(
            QUARANTINE, filter_rejected(records).withColumns(audit_columns)
        )
        if strict:
            raise BadDelivery(
                f"{rows_rejected} of {rows_read} records for {table.name} are bad; "
                f"see delivery {delivery} in {QUARANTINE.name}"
            )
    return QuarantineResult(filter_accepted(records), rows_read, rows_rejected)


def _with_source_metadata(records: DataFrame) -> DataFrame:
    """Capture the raw text of invalid records and default missing source columns to null.

    The raw text is the original record from the file, falling back to its fields as JSON.
    """
    fields = (
        "record"
        if "record" in records.columns
        else F.struct(*records.drop(*_METADATA_COLUMNS).columns)
    )
    text_candidates = ["line_text"] * ("line_text" in records.columns) + [
        F.to_json(fields)
    ]
    raw_record_column = {
        "record": F.when(F.isnotnull("reject_reason"), F.coalesce(*text_candidates))
    }
    missing_columns = {
        name: F.lit(None).cast(QUARANTINE.columns[name])
        for name in ("file_name", "line_no")
        if name not in records.columns
    }
    return records.withColumns(raw_record_column | missing_columns).drop("line_text")
