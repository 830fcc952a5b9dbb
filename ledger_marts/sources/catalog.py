"""SQL helpers that keep the Spark catalog in sync with the warehouse directories."""

import json
from datetime import date
from urllib.parse import unquote

from pyspark.sql import SparkSession

from ledger_marts.sources.tables import Table


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_sql_literal(location)}")


def create_table(spark: SparkSession, name: str, table: Table, location: str) -> None:
    """Create an external Parquet table with dynamic partition overwrite enabled."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({table.ddl}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION {_sql_literal(location)}"
    )


def was_created_at(spark: SparkSession, name: str, location: str) -> bool:
    """Return whether an existing table was created at ``location`` by :func:`create_table`."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    options = {
        key.lower(): value
        for key, value in metadata.get("storage_properties", {}).items()
    }
    return (
        unquote(metadata.get("location", "")) == unquote(location)
        and options.get("partitionoverwritemode") == "dynamic"
    )


def list_partition_dates(spark: SparkSession, name: str) -> set[date]:
    partitions = spark.sql(f"SHOW PARTITIONS {name}").collect()
    return {date.fromisoformat(row.partition.partition("=")[2]) for row in partitions}


def clear_day_partition(
    spark: SparkSession, name: str, table: Table, day: date
) -> None:
    partition_spec = f"PARTITION ({table.day_column} = '{day}')"
    null_columns = ", ".join(["NULL"] * (len(table.columns) - 1))
    # Dropping the partition alone would leave its data files for the next session to rediscover.
    spark.sql(
        f"INSERT OVERWRITE {name} {partition_spec} SELECT {null_columns} WHERE false"
    )
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition_spec}")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
