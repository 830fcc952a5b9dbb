"""Tests for concurrent jobs that share a SparkSession."""

from functools import partial
from threading import Barrier

import pytest

from ledger_marts.session import run_concurrently


def test_concurrent_jobs_have_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def run_job(name: str) -> None:
        sc.setLocalProperty("job.name", name)
        barrier.wait(timeout=60)
        assert sc.getLocalProperty("job.name") == name

    run_concurrently(spark, [partial(run_job, "first"), partial(run_job, "second")])


def test_concurrent_job_exception_propagates(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
