"""Data quality checks on landed files, the stored ledger and the ETL log."""

from pyspark.sql import DataFrame, SparkSession

from ledger_marts.controls import deliveries, integrity, postings
from ledger_marts.controls.load_log import get_step_attempts, summarize_step_reliability
from ledger_marts.period import Period
from ledger_marts.queries.defaults import DELIVERY_PERIOD, QUARTER, open_books
from ledger_marts.sources.extract import LANDING_TABLES, Extract
from ledger_marts.sources.feeds import ACCOUNT_FEED, BALANCE_FEED, POSTING_FEED
from ledger_marts.sources.tables import ACCOUNTS, ETL_LOG, POSTINGS, SNAPSHOTS

SAMPLING_INTERVAL = 500_000


def scan_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed posting files into typed rows, with a reject reason for invalid lines."""
    return deliveries.parse_posting_lines(Extract(spark, data_dir).posting_lines())


def posting_file_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals and validate the header of each landed posting file."""
    return deliveries.summarize_posting_files(Extract(spark, data_dir).posting_lines())


def delivery_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records in each landed feed by reason, so they can be fixed upstream."""
    extract = Extract(spark, data_dir)
    validated_by_feed = {
        feed: feed.validate(extract.records(feed)) for feed in LANDING_TABLES
    }
    validated_by_feed[POSTING_FEED] = POSTING_FEED.parse_lines(extract.posting_lines())
    return deliveries.summarize_rejects(validated_by_feed)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the landed account and balance files by day."""
    extract = Extract(spark, data_dir)
    feeds = (ACCOUNT_FEED, BALANCE_FEED)
    return deliveries.profile_columns(
        {LANDING_TABLES[f]: extract.records(f) for f in feeds}
    )


def account_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how upserting the landed account records would affect each account."""
    extract = Extract(spark, data_dir)
    valid_df = extract.good_records(ACCOUNT_FEED)
    return deliveries.preview_account_upsert(extract.read(ACCOUNTS), valid_df)


def balance_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots delivered with conflicting balances for the same key."""
    extract = Extract(spark, data_dir)
    valid_df = extract.good_records(BALANCE_FEED)
    return deliveries.find_conflicting_snapshots(extract.read(SNAPSHOTS), valid_df)


def posting_redelivery_diff(
    spark: SparkSession, data_dir: str, period: Period = DELIVERY_PERIOD
) -> DataFrame:
    """Return the postings that loading the landed files would add or remove."""
    extract = Extract(spark, data_dir)
    return deliveries.diff_redelivered_postings(
        extract.read(POSTINGS), extract.posting_lines(), period
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a missing account, currency or ledger account."""
    return integrity.find_orphans(open_books(spark, data_dir))


def balance_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Reconcile reported and computed balances into matches, timing differences and breaks."""
    return integrity.reconcile_balances(open_books(spark, data_dir), period)


def daily_double_entry_control(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Compare daily debit and credit totals for the accounts included in the report."""
    books = open_books(spark, data_dir)
    return integrity.check_daily_double_entry(books.postings, books.accounts, period)


def duplicate_posting_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical payments entered within ten minutes of each other."""
    return postings.find_duplicate_payments(open_books(spark, data_dir).postings)


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its original posting, if any."""
    return postings.match_reversals(open_books(spark, data_dir).postings)


def posting_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each month's journal on each day after month end."""
    return postings.compute_entry_lag(open_books(spark, data_dir).postings)


def audit_sample(
    spark: SparkSession, data_dir: str, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Select a deterministic sample of postings using monetary unit sampling."""
    return postings.monetary_unit_sample(open_books(spark, data_dir).postings, interval)


def load_step_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged step attempt with its outcome, duration and whether it needs a restart."""
    return get_step_attempts(Extract(spark, data_dir).read(ETL_LOG))


def load_step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retries, failures and durations per step and month."""
    return summarize_step_reliability(load_step_attempts(spark, data_dir))
