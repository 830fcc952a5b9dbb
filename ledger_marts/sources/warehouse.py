"""Parquet tables stored under one root directory and registered in the Spark catalog.

Each table supports a single writer at a time. To recover from an interrupted write, rerun it.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledger_marts.operators.upsert import replace_by_key
from ledger_marts.period import on_days
from ledger_marts.sources import catalog, folders
from ledger_marts.sources.tables import Table

# Marker files used to detect an interrupted write after a restart.
_BEGUN, _DONE = "_BEGUN", "_DONE"


class WarehouseError(RuntimeError):
    """Raised when the warehouse is not in the state that a job requires."""


class MergeResult(NamedTuple):
    """The number of change rows merged and, for a partitioned table, the affected dates."""

    rows: int
    days: set[date]


class Warehouse:
    """Reads and writes the tables stored under ``root``.

    ``prefix`` is prepended to schema names in the catalog so that several warehouses can share one
    Spark session.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.prefix = prefix
        self._registered: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, for trial runs."""
        return cls(
            spark, folders.new_scratch_path(spark, "warehouse"), f"w{uuid4().hex[:12]}_"
        )

    def catalog_name(self, table: Table) -> str:
        """Return the table's qualified name in the Spark catalog."""
        return f"{self.prefix}{table.name}"

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.schema_name}/{table.table_name}"

    def create(self, *tables: Table) -> None:
        """Create missing schemas and tables, and complete any interrupted rewrites."""
        for table in tables:
            self._open(table)
            for staging_path in self._unfinished_rewrites(table):
                self._insert(
                    table, self.spark.read.parquet(staging_path), overwrite=True
                )
                folders.touch(self.spark, f"{staging_path}/{_DONE}")

    def read(self, table: Table) -> DataFrame:
        """Read the table with its columns in declared order."""
        self._open(table)
        if self._unfinished_rewrites(table):
            raise WarehouseError(
                f"{table.name} is being rewritten; if its job has stopped, run that job again"
            )
        self.spark.catalog.refreshTable(self.catalog_name(table))
        return self.spark.table(self.catalog_name(table)).select(*table.columns)

    def read_days(self, table: Table, days: Iterable[date]) -> DataFrame:
        """Read ``days`` from a date-partitioned table; other partitions are pruned, not listed."""
        return self.read(table).filter(on_days(table.day_column, days))

    def days(self, table: Table) -> set[date]:
        """Return the partition dates of a date-partitioned table."""
        self._open(table)
        return catalog.list_partition_dates(self.spark, self.catalog_name(table))

    def discover(self, table: Table) -> None:
        """Register partitions that another session has added to the table."""
        self._open(table)
        self.spark.catalog.recoverPartitions(self.catalog_name(table))

    def row_counts(self, tables: Sequence[Table]) -> dict[Table, int]:
        """Return the row count of each table, computed in a single query."""
        if not tables:
            return {}
        counts = (
            self.read(table).selectExpr(f"{i}", "count(*)")
            for i, table in enumerate(tables)
        )
        return {
            tables[i]: count for i, count in reduce(DataFrame.union, counts).collect()
        }

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` to the table and return the number of rows written."""
        self.create(table)
        return self._insert(table, df, overwrite=False)["rows"]

    def overwrite(self, table: Table, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        The table is left unchanged if computing ``df`` fails.
        """
        self.create(table)
        if table.partition_by or not self._has_files(table):
            return self._insert(table, df, overwrite=True)["rows"]
        return self._rewrite(table, df)

    def replace_days(self, table: Table, df: DataFrame, days: Iterable[date]) -> int:
        """Overwrite the partitions for ``days`` with ``df``, clearing any that receive no rows."""
        self.create(table)
        existing_days = set(days) & self.days(table)
        metrics = self._insert(table, df, overwrite=True, note_days=bool(existing_days))
        for day in sorted(existing_days.difference(metrics.get("days", ()))):
            catalog.clear_day_partition(
                self.spark, self.catalog_name(table), table, day
            )
        return metrics["rows"]

    def fill_once(self, table: Table, df: DataFrame) -> None:
        """Run the table's initial load, unless it already has data or was loaded before."""
        self._register(table)
        markers = self._fill_marks(table)
        if _DONE in markers:
            return
        if (
            _BEGUN in markers
            or not self._has_files(table)
            or self.read(table).isEmpty()
        ):
            folders.touch(self.spark, f"{self._fills(table)}/{_BEGUN}")
            self._insert(table, df, overwrite=True)
        folders.touch(self.spark, f"{self._fills(table)}/{_DONE}")

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Insert ``df``, replacing existing rows with the same key. Expects one row per key."""
        return self.merge(table, df, partial(replace_by_key, keys=table.keys)).rows

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> MergeResult:
        """Write the result of ``merge_fn(existing, changes)`` to the table.

        For a date-partitioned table, only partitions with changes are read and written.
        """
        if not table.keys or not set(table.partition_by) <= set(table.keys):
            raise ValueError(
                f"{table.name} needs a key that includes its partition column"
            )
        self.create(table)
        days_expr = (
            f"collect_set({table.day_column})" if table.partition_by else "array()"
        )
        with folders.staging_folder(self.spark) as staging_path:
            changes, metrics = folders.materialize_with_metrics(
                changes, staging_path, size="count(*)", days=days_expr
            )
            result = MergeResult(metrics["size"], set(metrics["days"]))
            if not result.rows:
                return result
            if table.partition_by:
                existing = self.read_days(table, result.days)
                has_overlap = bool(result.days & self.days(table))
            else:
                existing, has_overlap = self.read(table), self._has_files(table)
            if has_overlap:
                self._rewrite(table, merge_fn(existing, changes))
            else:
                new_rows = merge_fn(existing.limit(0), changes)
                self._insert(table, new_rows, overwrite=bool(table.partition_by))
        return result

    def _register(self, table: Table) -> None:
        if table.name in self._registered:
            return
        name = self.catalog_name(table)
        schema = table.schema_name
        location = self.location(table)
        catalog.create_schema(
            self.spark, f"{self.prefix}{schema}", f"{self.root}/{schema}"
        )
        if not self.spark.catalog.tableExists(name):
            folders.make_folder(self.spark, location)
            catalog.create_table(self.spark, name, table, location)
            if table.partition_by and self._has_files(table):
                self.spark.catalog.recoverPartitions(name)
        elif not catalog.was_created_at(self.spark, name, location):
            raise WarehouseError(f"the catalog's {name} does not belong to {self.root}")
        self._registered.add(table.name)

    def _open(self, table: Table) -> None:
        """Register the table, and raise if its initial load did not complete."""
        self._register(table)
        if self._fill_marks(table) == {_BEGUN}:
            raise WarehouseError(
                f"the first fill of {table.name} did not finish; run it again"
            )

    def _fills(self, table: Table) -> str:
        return f"{self.root}/_fills/{table.name}"

    def _fill_marks(self, table: Table) -> set[str]:
        return set(folders.list_folder(self.spark, self._fills(table)))

    def _has_files(self, table: Table) -> bool:
        return not folders.is_empty(self.spark, self.location(table))

    def _insert(
        self, table: Table, df: DataFrame, overwrite: bool, note_days: bool = False
    ) -> dict:
        """Write ``df`` and return the observed metrics: row count and, optionally, dates."""
        partition_cols = table.partition_by
        ordered_cols = [
            *(name for name in table.columns if name not in partition_cols),
            *partition_cols,
        ]
        df = df.selectExpr(*(f"`{name}`" for name in ordered_cols))
        metrics = [F.count("*").alias("rows")]
        if note_days:
            metrics.append(F.collect_set(table.day_column).alias("days"))
        if partition_cols:
            # Rebalance to coalesce small date partitions and split skewed ones across tasks.
            df = df.hint("rebalance", *partition_cols, *table.cluster_by[:1])
            df = df.sortWithinPartitions(*partition_cols, *table.cluster_by)
        observation = Observation()
        df.observe(observation, *metrics).write.insertInto(
            self.catalog_name(table), overwrite
        )
        return observation.get

    def _rewrite(self, table: Table, df: DataFrame) -> int:
        """Overwrite via a staging copy, protecting existing rows that a rerun could not rebuild.

        An overwrite deletes the old files before the new ones are committed, so the new data is
        fully staged first. After a crash, :meth:`create` completes the write from the staged copy.
        """
        with folders.staging_folder(self.spark, self._rewrites(table)) as staging_path:
            return self._insert(
                table, folders.materialize(df, staging_path), overwrite=True
            )["rows"]

    def _rewrites(self, table: Table) -> str:
        return f"{self.root}/_rewrites/{table.name}"

    def _unfinished_rewrites(self, table: Table) -> list[str]:
        parent = self._rewrites(table)
        return [
            f"{parent}/{name}"
            for name in folders.list_folder(self.spark, parent)
            if folders.exists(self.spark, f"{parent}/{name}/{folders.SUCCESS_MARKER}")
            and not folders.exists(self.spark, f"{parent}/{name}/{_DONE}")
        ]
