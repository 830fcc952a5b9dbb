"""Hadoop FileSystem helpers and management of the cluster's shared scratch space."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
# Writer options that create the success marker even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_PROCESS_ID = uuid4().hex
_scratch_roots: dict[str, str] = {}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory is missing or empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return not (
        file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path))
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``) shared by all executors.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledger-marts-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this process's scratch root in the checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_roots:
        _scratch_roots[checkpoint_dir] = qualify_path(
            spark, f"{checkpoint_dir}/ledger-marts-{_PROCESS_ID}"
        )
    return f"{_scratch_roots[checkpoint_dir]}/{prefix}-{uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating any DataFrames backed by them."""
    while _scratch_roots:
        _delete_scratch_path(spark, _scratch_roots.popitem()[1])


@contextmanager
def staging_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a unique staging path that is deleted on success and kept on error."""
    folder = (
        f"{parent}/staged-{uuid4().hex}"
        if parent
        else new_scratch_path(spark, "staged")
    )
    yield folder
    # Delete the marker first so a partially deleted directory is never mistaken for a complete one.
    _delete_scratch_path(spark, f"{folder}/{SUCCESS_MARKER}")
    _delete_scratch_path(spark, folder)


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    """Delete a path recursively. Use only on random paths this module generated in this process."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage, tolerates executor loss and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "rows")
    df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, folder: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect the named SQL aggregates in the same pass."""
    observation = Observation()
    metrics = (F.expr(sql).alias(name) for name, sql in aggregates.items())
    return materialize(df.observe(observation, *metrics), folder), observation.get
