"""Read-only access to an extract: a directory with one ``<table name>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledger_marts.operators.upsert import latest_per_key
from ledger_marts.sources import feeds
from ledger_marts.sources.feeds import Feed
from ledger_marts.sources.tables import Table
from ledger_marts.sources.text_lines import LINES_SCHEMA

# The landing table that holds each feed's raw records before they are loaded.
LANDING_TABLES = {
    feeds.ACCOUNT_FEED: "account_csv",
    feeds.BALANCE_FEED: "balance_csv",
    feeds.CURRENCY_FEED: "currency_csv",
    feeds.RATE_FEED: "rate_csv",
    feeds.FORM101_FEED: "f101_csv",
}


@dataclass(frozen=True)
class Extract:
    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        return self._parquet(table.table_name, table.ddl)

    def records(self, feed: Feed) -> DataFrame:
        """Read a feed's landing table, with typed envelope columns and all others as strings."""
        column_defs = (
            f"{name} {feed.envelope.get(name, 'string')}" for name in feed.columns
        )
        return self._parquet(LANDING_TABLES[feed], ", ".join(column_defs))

    def good_records(self, feed: Feed) -> DataFrame:
        """Return the landed records that pass validation, cast to the feed's schema."""
        return feed.good(self.records(feed))

    def latest_records(self, feed: Feed) -> DataFrame:
        """Return the latest valid record for each key, which is the one a load would store."""
        return latest_per_key(self.good_records(feed), feed.table.keys, feed.order_by)

    def posting_lines(self) -> DataFrame:
        """Read the landed posting files as one row per physical line."""
        return self._parquet("posting_csv", LINES_SCHEMA)

    def _parquet(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
