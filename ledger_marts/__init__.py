"""A bank's ledger warehouse on Spark: CSV loads, daily marts, Form 101 and supporting jobs."""

from ledger_marts.functions.csv_text import CsvFormat
from ledger_marts.ledger.books import Books
from ledger_marts.period import Period
from ledger_marts.sources.extract import Extract
from ledger_marts.sources.feeds import Feed
from ledger_marts.sources.tables import Table
from ledger_marts.sources.warehouse import Warehouse, WarehouseError

__all__ = [
    "Books",
    "CsvFormat",
    "Extract",
    "Feed",
    "Period",
    "Table",
    "Warehouse",
    "WarehouseError",
]
