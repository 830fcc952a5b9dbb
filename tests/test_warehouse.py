"""Test that table data is preserved across reruns, failures, crashes and new sessions."""

from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from ledger_marts import Table, Warehouse, WarehouseError
from ledger_marts.sources import folders
from ledger_marts.sources.tables import POSTINGS
from tests.helpers import SimulatedCrash, assert_rows, create_df

COLUMNS = {"day": "date", "id": "bigint", "note": "string"}
PARTITIONED_TABLE = Table(
    "ds.by_day", COLUMNS, keys=("day", "id"), partition_by=("day",)
)
UNPARTITIONED_TABLE = Table("ds.flat", COLUMNS, keys=("day", "id"))
STORED = [("2024-01-01", 1, "a"), ("2024-01-02", 1, "b"), ("2024-01-02", 2, "c")]
CHANGES = [("2024-01-02", 2, None), ("2024-01-03", 1, "d")]
MERGED = [*STORED[:2], *CHANGES]
INDEXES_QUERY = "(SELECT conglomeratename AS name FROM sys.sysconglomerates WHERE isindex) AS indexes"


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a new prefix to simulate a session with an empty catalog."""
    return Warehouse(warehouse.spark, warehouse.root, f"t{uuid4().hex[:12]}_")


def crash_after_first_row(monkeypatch):
    """Patch the next write to insert only one row and then raise SimulatedCrash."""
    original_insert = Warehouse._insert

    def insert_one_row_and_crash(self, table, df, overwrite):
        monkeypatch.undo()
        original_insert(
            self, table, df.orderBy("day", F.desc("id")).limit(1), overwrite
        )
        raise SimulatedCrash

    monkeypatch.setattr(Warehouse, "_insert", insert_one_row_and_crash)


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=["partitioned", "flat"]
)
class TestEitherLayout:
    def test_upsert_is_idempotent(self, spark, warehouse, table):
        warehouse.append(table, create_df(spark, COLUMNS, STORED))
        for _ in range(2):
            assert warehouse.upsert(table, create_df(spark, COLUMNS, CHANGES)) == 2
        assert warehouse.upsert(table, create_df(spark, COLUMNS, [])) == 0
        assert_rows(reopen_warehouse(warehouse).read(table), MERGED)

    def test_failed_overwrite_leaves_table_unchanged(self, spark, warehouse, table):
        warehouse.append(table, create_df(spark, COLUMNS, STORED))
        failing_df = spark.range(2).selectExpr(
            "DATE '2024-01-01' day", "id", "raise_error('no') note"
        )
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            warehouse.overwrite(
                table, failing_df.withColumn("note", F.col("note").cast("string"))
            )
        assert_rows(warehouse.read(table), STORED)

    def test_upsert_recovers_from_crash_without_data_loss(
        self, spark, warehouse, table, monkeypatch
    ):
        warehouse.append(table, create_df(spark, COLUMNS, STORED))
        crash_after_first_row(monkeypatch)
        with pytest.raises(SimulatedCrash):
            warehouse.upsert(table, create_df(spark, COLUMNS, CHANGES))
        reopened_warehouse = reopen_warehouse(warehouse)
        with pytest.raises(WarehouseError, match="being rewritten"):
            reopened_warehouse.read(table)
        reopened_warehouse.upsert(table, create_df(spark, COLUMNS, CHANGES))
        assert_rows(reopened_warehouse.read(table), MERGED)

    def test_interrupted_initial_load_can_be_retried(
        self, spark, warehouse, table, monkeypatch
    ):
        crash_after_first_row(monkeypatch)
        with pytest.raises(SimulatedCrash):
            warehouse.fill_once(table, create_df(spark, COLUMNS, STORED))
        with pytest.raises(WarehouseError, match="did not finish"):
            warehouse.append(table, create_df(spark, COLUMNS, CHANGES))
        warehouse.fill_once(table, create_df(spark, COLUMNS, STORED))
        warehouse.fill_once(table, create_df(spark, COLUMNS, CHANGES))
        assert_rows(warehouse.read(table), STORED)

    def test_initial_load_skips_populated_table(self, spark, warehouse, table):
        warehouse.append(table, create_df(spark, COLUMNS, STORED))
        warehouse.fill_once(table, create_df(spark, COLUMNS, CHANGES))
        assert_rows(warehouse.read(table), STORED)


def test_partition_replaced_with_no_rows_stays_empty_in_new_session(spark, warehouse):
    warehouse.append(PARTITIONED_TABLE, create_df(spark, COLUMNS, STORED))
    partition_dates = [date(2024, 1, 2), date(2024, 1, 3)]
    assert (
        warehouse.replace_days(
            PARTITIONED_TABLE, create_df(spark, COLUMNS, CHANGES[1:]), partition_dates
        )
        == 1
    )
    assert warehouse.days(PARTITIONED_TABLE) == {date(2024, 1, 1), date(2024, 1, 3)}
    assert_rows(
        reopen_warehouse(warehouse).read(PARTITIONED_TABLE), [STORED[0], CHANGES[1]]
    )


def test_tables_can_be_queried_with_sql(spark, warehouse):
    warehouse.append(PARTITIONED_TABLE, create_df(spark, COLUMNS, STORED))
    assert_rows(
        spark.sql(
            f"SELECT day, id, note FROM {warehouse.catalog_name(PARTITIONED_TABLE)}"
        ),
        STORED,
    )


def test_create_rejects_same_table_name_at_different_location(
    spark, warehouse, tmp_path
):
    warehouse.create(PARTITIONED_TABLE)
    Warehouse(spark, warehouse.root, warehouse.prefix).create(PARTITIONED_TABLE)
    with pytest.raises(WarehouseError, match="does not belong"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).create(
            PARTITIONED_TABLE
        )


def test_staging_removes_only_its_own_folder(spark, tmp_path):
    (tmp_path / "neighbour").write_text("stays")
    with folders.staging_folder(spark, str(tmp_path)) as staging_path:
        folders.materialize(spark.range(3), staging_path)
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]
