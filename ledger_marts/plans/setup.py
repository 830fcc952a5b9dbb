"""Create the warehouse and move existing data in."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.session import run_concurrently
from ledger_marts.sources.tables import MART_TABLES, STORED_TABLES, Table
from ledger_marts.sources.warehouse import Warehouse

ALL_TABLES = (*STORED_TABLES, *MART_TABLES)


def set_up_warehouse(
    warehouse: Warehouse, read_source: Callable[[Table], DataFrame] | None = None
) -> None:
    """Create all nine tables and seed ``STORED_TABLES`` from ``read_source``. Idempotent."""
    if read_source:
        load_tasks = [
            partial(warehouse.fill_once, table, read_source(table))
            for table in STORED_TABLES
        ]
        run_concurrently(warehouse.spark, load_tasks)
    warehouse.create(*ALL_TABLES)


def describe_tables(
    warehouse: Warehouse, tables: Iterable[Table] = ALL_TABLES
) -> DataFrame:
    """Return each table's catalog column names and row count."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        column_names = warehouse.spark.table(warehouse.catalog_name(table)).columns
        return df.select(
            F.lit(table.schema_name).alias("schema_name"),
            F.lit(table.table_name).alias("table_name"),
            F.lit(",".join(sorted(name.lower() for name in column_names))).alias(
                "column_names"
            ),
            F.count("*").alias("row_count"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, tables))
