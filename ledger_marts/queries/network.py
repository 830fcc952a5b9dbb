"""Graph queries over money flows between accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledger_marts.queries.defaults import open_books
from ledger_marts.reports import network


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked directly or transitively by mutual payments."""
    books = open_books(spark, data_dir)
    return network.group_related_parties(books.postings, books.accounts)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's PageRank in the money flow graph."""
    return network.compute_flow_pagerank(open_books(spark, data_dir).postings)


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer accounts that funds from unregistered accounts could have reached."""
    books = open_books(spark, data_dir)
    return network.trace_unregistered_funds(books.postings, books.accounts)


def circular_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment cycles among three customer accounts within a calendar month."""
    books = open_books(spark, data_dir)
    return network.find_payment_cycles(books.postings, books.accounts)
