"""Run vectorized Python functions on Spark's Arrow batches in slices of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_marts.sources.folders import is_local_mode

# Intermediate arrays are tens of times larger than the input text, so this bounds worker memory.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 * SLICE_BYTES
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size if unset, and add the library to local workers' ``PYTHONPATH``.

    Several copies of each batch are held off-heap. Plans are evaluated lazily, so the setting must
    stay in place; it does not affect results. On a cluster, the library must already be installed.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    if is_local_mode(spark):
        environment = spark.sparkContext.environment
        paths = environment.get("PYTHONPATH", "").split(os.pathsep)
        paths.append(str(Path(__file__).resolve().parents[2]))
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(paths)))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``SLICE_BYTES``, keeping values intact."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def apply_vectorized(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to slices of ``column`` in an Arrow UDF, producing one result per value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield func(batch[batch_slice])
        # Release memory because the worker stays alive during stages that do not use Python.
        pa.default_memory_pool().release_unused()

    configure_session(SparkSession.active())
    return F.arrow_udf(apply, return_type)(column)


def sum_batch_vectors(
    df: DataFrame,
    vector_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``vector_fn`` yields for each batch of ``df``.

    Each task computes a partial sum, and these are shuffled by vector index, so the driver
    collects at most ``size`` values regardless of the number of rows and tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for vector in vector_fn(batch):
                total += vector
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"position": nonzero_indices, "total": total[nonzero_indices]}
        )

    configure_session(df.sparkSession)
    partial_sums = df.mapInArrow(sum_partition, "position bigint, total double")
    sums = partial_sums.groupBy("position").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(size)
    total[sums["position"].to_numpy()] = sums["total"].to_numpy()
    return total
