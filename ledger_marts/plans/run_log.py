"""ETL run log that tracks step status so that a resumed run can skip completed steps."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.sources.tables import ETL_LOG, Table
from ledger_marts.sources.warehouse import Warehouse

STARTED = "STARTED"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"


@dataclass
class StepResult:
    """Metrics logged when a step succeeds."""

    rows_written: int | None = None


class RunLog:
    """A single run's entries in ``logs.etl_log``. Pass an existing ``run_id`` to resume a run."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None) -> None:
        self.warehouse = warehouse
        self.run_id = run_id or f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid4().hex[:8]}"
        self.may_resume = run_id is not None

    def entries(self) -> DataFrame:
        return self.warehouse.read(ETL_LOG).filter(F.col("run_id") == self.run_id)

    def finished(self, step: str) -> bool:
        """Return whether this is a resumed run in which the step has already succeeded."""
        if not self.may_resume:
            return False
        success_entries = self.entries().filter(
            (F.col("step") == step) & (F.col("status") == SUCCEEDED)
        )
        return not success_entries.isEmpty()

    @contextmanager
    def step(self, step: str, table: Table | None) -> Iterator[StepResult]:
        """Log the start and final status of the enclosed block, re-raising any exception.

        A killed or interrupted run leaves a STARTED entry with no final status.
        """
        self._record_one(step, table, STARTED)
        step_result = StepResult()
        try:
            yield step_result
        except Exception as error:
            self._record_one(step, table, FAILED, error_text=format_error(error))
            raise
        self._record_one(step, table, SUCCEEDED, rows_written=step_result.rows_written)

    def run(self, step: str, table: Table | None, step_fn: Callable[[], int]) -> None:
        """Run ``step_fn`` and log the row count it returns, unless the step already succeeded."""
        if not self.finished(step):
            with self.step(step, table) as step_result:
                step_result.rows_written = step_fn()

    def record(self, table: Table | None, entries: DataFrame) -> None:
        """Append a batch of log entries. The ``step`` and ``status`` columns are required."""
        defaults = {
            "run_id": self.run_id,
            "target_table": table and table.name,
            "logged_at": f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}",
        }
        missing_columns = {
            name: F.lit(defaults.get(name)).cast(data_type)
            for name, data_type in ETL_LOG.columns.items()
            if name not in entries.columns
        }
        self.warehouse.append(ETL_LOG, entries.withColumns(missing_columns))

    def _record_one(
        self, step: str, table: Table | None, status: str, **details: object
    ) -> None:
        values = {"step": step, "status": status, **details}
        columns = (
            F.lit(value).alias(name)
            for name, value in values.items()
            if value is not None
        )
        self.record(table, self.warehouse.spark.sql("VALUES (1)").select(*columns))


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
