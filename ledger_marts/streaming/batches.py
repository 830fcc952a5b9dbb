"""Apply micro-batches to warehouse tables at a cost that depends on batch size, not table size.

Each batch writes its changes to its own partition, which is overwritten on replay. Compaction is
tiered: every 8th batch compacts the previous 7 into its partition, every 64th the previous 63, and
so on. Later batches reuse the freed partitions, which keeps the partition count low. Active
partitions are never written to, so a table can be read while its stream is running.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_marts.sources.tables import Table
from ledger_marts.sources.warehouse import Warehouse, WarehouseError

BATCH_COLUMNS = {"batch_id": "bigint", "batch_slot": "string"}
# Sentinel batch ID for rows loaded before the stream started.
INITIAL_BATCH = -1
FAN_IN = 8
# Compaction limit for time-ordered tables, whose rows rarely merge with much older ones.
MAX_DATED_BATCHES = FAN_IN**3


@dataclass(frozen=True, eq=False)
class LiveTable(Table):
    """A merge-on-read table of changes, with the rules for merging them into one row per key.

    Value columns are summed, except those in ``maxima``, which take the maximum. If ``newest_by``
    is set, only the change with the highest value in that column is kept instead. Without ``keys``,
    changes are not merged. ``visible`` is a SQL predicate that filters the current rows.
    """

    partition_by: tuple[str, ...] = ("batch_slot",)
    maxima: tuple[str, ...] = ()
    newest_by: str | None = None
    visible: str = "true"

    def fold(self, changes: DataFrame) -> DataFrame:
        if not self.keys:
            return changes
        value_cols = [
            name for name in self.columns if name not in (*self.keys, "batch_slot")
        ]
        if self.newest_by:
            latest = F.max(
                F.struct(*dict.fromkeys([self.newest_by, *value_cols]))
            ).alias("newest")
            return (
                changes.groupBy(*self.keys).agg(latest).select(*self.keys, "newest.*")
            )
        agg_fns = {
            name: F.max if name in (*self.maxima, "batch_id") else F.sum
            for name in value_cols
        }
        return changes.groupBy(*self.keys).agg(
            *(
                agg_fn(name).cast(self.columns[name]).alias(name)
                for name, agg_fn in agg_fns.items()
            )
        )


def start(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    **trigger: object,
) -> StreamingQuery:
    """Start or resume the single streaming query that maintains ``table``.

    The checkpoint is stored in the warehouse because batch IDs are only meaningful for the table
    they were applied to.
    """
    warehouse.create(table)
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{table.name}"
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def initialize(warehouse: Warehouse, table: LiveTable, df: DataFrame) -> None:
    """Load the table's initial state, unless it has already been initialized."""
    warehouse.fill_once(table, _with_batch_columns(table, df, INITIAL_BATCH))


def record(
    warehouse: Warehouse, table: LiveTable, changes: DataFrame, batch_id: int
) -> int:
    """Write a batch's changes (at most one per key) and return the number of rows written."""
    if batch_id == 0 and not warehouse.read(table).filter("batch_id > 0").isEmpty():
        raise WarehouseError(
            f"{table.name} is ahead of its stream; has the checkpoint been lost?"
        )
    df = _with_batch_columns(table, changes, batch_id)
    if ids_to_compact := _in_use(table, batch_id - 1) - _in_use(table, batch_id):
        df = _with_batch_columns(
            table,
            table.fold(_read_batches(warehouse, table, ids_to_compact).union(df)),
            batch_id,
        )
    return warehouse.overwrite(table, df)


def read_changes(warehouse: Warehouse, table: LiveTable, batch_id: int) -> DataFrame:
    """Read all changes up to the latest batch, so that callers can filter before merging."""
    return _read_batches(warehouse, table, _in_use(table, batch_id))


def current(warehouse: Warehouse, table: LiveTable) -> DataFrame:
    """Return the table's current snapshot, which stays readable while the next batch is applied."""
    warehouse.discover(table)
    latest_batch = (
        warehouse.read(table)
        .selectExpr(f"coalesce(max(batch_id), {INITIAL_BATCH})")
        .first()
    )
    snapshot = table.fold(read_changes(warehouse, table, latest_batch[0])).filter(
        table.visible
    )
    return snapshot.select(
        *(name for name in table.columns if name not in BATCH_COLUMNS)
    )


def _with_batch_columns(table: LiveTable, df: DataFrame, batch_id: int) -> DataFrame:
    batch_cols = {
        "batch_id": F.lit(batch_id),
        "batch_slot": F.lit(_get_batch_slot(table, batch_id)),
    }
    return df.withColumns(batch_cols).select(*table.columns)


def _read_batches(
    warehouse: Warehouse, table: LiveTable, batch_ids: set[int]
) -> DataFrame:
    """Read the given batches, filtering by ID too as an empty batch leaves stale rows in a slot."""
    slot_filter = F.col("batch_slot").isin(
        [_get_batch_slot(table, batch_id) for batch_id in batch_ids]
    )
    return warehouse.read(table).filter(slot_filter & F.col("batch_id").isin(batch_ids))


def _span(table: LiveTable, batch_id: int) -> int:
    """Return how many consecutive batches, ending at ``batch_id``, its partition covers."""
    span = 1
    while span * FAN_IN <= batch_id + 1 and (batch_id + 1) % (span * FAN_IN) == 0:
        span *= FAN_IN
    return min(span, MAX_DATED_BATCHES) if table.cluster_by else span


def _get_batch_slot(table: LiveTable, batch_id: int) -> str:
    span = _span(table, batch_id)
    slot_index = (batch_id + 1) // span
    is_permanent = table.cluster_by and span == MAX_DATED_BATCHES
    return f"{span}x{slot_index if is_permanent else slot_index % FAN_IN}"


def _in_use(table: LiveTable, latest_batch_id: int) -> set[int]:
    """Return the batch IDs whose partitions together hold all changes up to ``latest_batch_id``."""
    batch_ids = {INITIAL_BATCH}
    while latest_batch_id >= 0:
        batch_ids.add(latest_batch_id)
        latest_batch_id -= _span(table, latest_batch_id)
    return batch_ids
