"""The detail tables from which every balance is derived."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from ledger_marts.period import Period
from ledger_marts.sources import tables
from ledger_marts.sources.tables import Table


@dataclass(frozen=True)
class Books:
    """A bank's ledger, defined by a table reader and an opening date.

    ``read`` is usually ``Warehouse.read`` or ``Extract.read``. A balance is the snapshot at
    ``opening_date`` plus subsequent postings; later snapshots are used only for reconciliation.
    """

    read: Callable[[Table], DataFrame]
    opening_date: date

    @property
    def postings(self) -> DataFrame:
        return self.read(tables.POSTINGS)

    @property
    def snapshots(self) -> DataFrame:
        return self.read(tables.SNAPSHOTS)

    @property
    def accounts(self) -> DataFrame:
        return self.read(tables.ACCOUNTS)

    @property
    def currencies(self) -> DataFrame:
        return self.read(tables.CURRENCIES)

    @property
    def chart(self) -> DataFrame:
        return self.read(tables.CHART)

    def since_opening(self, end: date) -> Period:
        """Return the period from the day after ``opening_date`` through ``end``."""
        return Period(self.opening_date + timedelta(1), end)

    def with_table(self, table: Table, df: DataFrame) -> "Books":
        """Return a copy that reads ``df`` in place of ``table``."""
        return replace(
            self,
            read=lambda requested: df if requested is table else self.read(requested),
        )
