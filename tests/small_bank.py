"""Synthetic ledger of four accounts over three days, with hand-calculated expected results."""

from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from ledger_marts import Books, Feed, Period
from ledger_marts.sources import feeds, tables
from tests.helpers import write_feed_file, create_df

OPENING_DATE = date(1997, 12, 31)
PERIOD = Period(date(1998, 1, 1), date(1998, 1, 3))
DELIVERED = Period(date(1998, 1, 1), date(1998, 1, 4))

CURRENCIES = [(1, "001", True), (2, "840", False)]
ACCOUNTS = [
    (1, "till", "40101", "A", 1),
    (2, "foreign till", "40101", "A", 2),
    (3, "busy customer", "40102", "L", 1),
    (4, "idle customer", "40102", "L", 1),
]
SNAPSHOTS = [
    ("1997-12-31", 1, "100.00"),
    ("1997-12-31", 3, "50.00"),
    ("1997-12-31", 4, "7.00"),
]
POSTINGS = [
    ("1998-01-01", 1, 3, "10.00"),
    ("1998-01-01", 1, 3, "10.00"),
    ("1998-01-03", 3, 2, "5.50"),
    ("1998-01-03", 1, 1, "1.00"),
    ("1998-01-04", 1, 3, "99.00"),
]

TURNOVER = [
    ("1998-01-01", 1, "20.00", "0.00"),
    ("1998-01-01", 3, "0.00", "20.00"),
    ("1998-01-03", 1, "1.00", "1.00"),
    ("1998-01-03", 2, "0.00", "5.50"),
    ("1998-01-03", 3, "5.50", "0.00"),
]
_BALANCES_BY_DAY = {
    1: ("120.00", "120.00", "120.00"),
    2: ("0.00", "0.00", "-5.50"),
    3: ("70.00", "70.00", "64.50"),
    4: ("7.00", "7.00", "7.00"),
}
BALANCES = [
    (str(day), account_id, balance)
    for account_id, balances in _BALANCES_BY_DAY.items()
    for day, balance in zip(PERIOD.days(), balances, strict=True)
]
FORM101 = [
    ("1998-01-01", "1998-01-03", *line.split())
    for line in (
        "40101 A  100.00 0.00 100.00  21.00 0.00 21.00   1.00 5.50  6.50  120.00 -5.50 114.50",
        "40102 L   57.00 0.00  57.00   5.50 0.00  5.50  20.00 0.00 20.00   71.50  0.00  71.50",
    )
]


def make_books(
    spark: SparkSession,
    postings: list[tuple] = POSTINGS,
    accounts: list[tuple] = ACCOUNTS,
) -> Books:
    rows_by_table = {
        tables.CURRENCIES: CURRENCIES,
        tables.ACCOUNTS: accounts,
        tables.SNAPSHOTS: SNAPSHOTS,
        tables.POSTINGS: postings,
    }
    return Books(
        lambda table: create_df(spark, table.columns, rows_by_table.get(table, [])),
        OPENING_DATE,
    )


def deliveries(output_dir: Path) -> dict[Feed, str]:
    """Write the sample ledger as CSV feed files and return the path for each feed."""
    rows_by_keyed_feed = {
        feeds.CURRENCY_FEED: CURRENCIES,
        feeds.ACCOUNT_FEED: ACCOUNTS,
        feeds.BALANCE_FEED: SNAPSHOTS,
    }
    records_by_feed = {
        feed: [(seq, "1998-01-05", *row) for seq, row in enumerate(rows)]
        for feed, rows in rows_by_keyed_feed.items()
    }
    records_by_feed[feeds.POSTING_FEED] = [(*row, "") for row in POSTINGS]
    return {
        feed: write_feed_file(
            output_dir, feed, *(",".join(map(str, row)) for row in rows)
        )
        for feed, rows in records_by_feed.items()
    }
