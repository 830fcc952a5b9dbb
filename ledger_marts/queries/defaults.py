"""Default reporting calendar for the predefined queries."""

from datetime import date

from pyspark.sql import SparkSession

from ledger_marts.ledger.books import Books
from ledger_marts.period import Period
from ledger_marts.sources.extract import Extract

OPENING_DATE = date(2023, 12, 31)
QUARTER = Period(date(2024, 1, 1), date(2024, 3, 31))
CLOSING_MONTH = Period(date(2024, 3, 1), QUARTER.end)
MID_MONTH = Period(CLOSING_MONTH.start, date(2024, 3, 15))
CLOSED_MONTHS_PERIOD = Period(QUARTER.start, CLOSING_MONTH.eve)
# Date range fully covered by the landed posting files.
DELIVERY_PERIOD = Period(date(2024, 3, 25), date(2024, 4, 7))


def open_books(spark: SparkSession, data_dir: str) -> Books:
    return Books(Extract(spark, data_dir).read, OPENING_DATE)
