"""Helpers for building small DataFrames and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledger_marts import Feed
from ledger_marts.queries.specification import with_definitions

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing ``except Exception`` handlers."""


def _arrow_column(dtype: str, values: Iterable[object]) -> pa.Array:
    base_type, _, params = dtype.rstrip(")").partition("(")
    arrow_type = (
        pa.decimal128(*map(int, params.split(","))) if params else _ARROW_TYPES[dtype]
    )
    parse = _STRING_PARSERS.get(base_type, str)
    return pa.array([parse(v) if isinstance(v, str) else v for v in values], arrow_type)


def arrow_table(
    columns: Mapping[str, str], rows: Sequence[Sequence[object]]
) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls.

    Dates, timestamps and decimals may be passed as strings.
    """
    return pa.table(
        {
            name: _arrow_column(
                dtype, (row[i] if i < len(row) else None for row in rows)
            )
            for i, (name, dtype) in enumerate(columns.items())
        }
    )


def create_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence[object]]
) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(arrow_table(columns, rows), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect rows as a multiset, converting dates, timestamps and decimals to strings."""
    return Counter(
        tuple(
            str(value) if isinstance(value, date | Decimal) else value for value in row
        )
        for row in collect_rows(df)
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert collect_row_counts(df) == Counter(expected)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in an extract."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def select(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared SQL definitions."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_definitions(sql)).fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns and rows match the DuckDB query, with a tolerance for doubles only."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(sql)
        assert df.columns == relation.columns
        expected = relation.fetchall()
    double_indices = [i for i, (_, dtype) in enumerate(df.dtypes) if dtype == "double"]

    def row_key(row: tuple) -> tuple:
        return tuple(value for i, value in enumerate(row) if i not in double_indices)

    actual = collect_rows(df)
    assert Counter(map(row_key, actual)) == Counter(map(row_key, expected))
    expected_by_key = {row_key(row): row for row in expected}
    for row in actual:
        expected_row = expected_by_key[row_key(row)]
        assert all(
            math.isclose(row[i], expected_row[i], rel_tol=1e-9) for i in double_indices
        ), (row, expected_row)


def write_files(folder: Path, **files: str) -> str:
    """Write each text verbatim to ``<name>.csv`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def csv_text(feed: Feed, *lines: str) -> str:
    """Build CSV content from the feed's header and the given lines."""
    return "\n".join([feed.header, *lines, ""])


def write_feed_file(folder: Path, feed: Feed, *lines: str) -> str:
    """Write a CSV file to a subfolder named after the feed and return the subfolder path."""
    return write_files(folder / feed.name, **{feed.name: csv_text(feed, *lines)})
