"""Queries that train models on journal postings and return their predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledger_marts.models.anomalies import score_postings
from ledger_marts.models.categories import predict_categories, train_category_model
from ledger_marts.models.dormancy import predict_dormancy_risk
from ledger_marts.models.forecast import forecast_debits
from ledger_marts.models.segments import segment_accounts
from ledger_marts.period import Period
from ledger_marts.queries.defaults import CLOSING_MONTH, QUARTER, open_books

# Hold out the end of the quarter so that predictions can be compared with actuals.
FORECAST_TRAINING = Period(QUARTER.start, QUARTER.end - timedelta(14))
DORMANCY_AS_OF = QUARTER.end - timedelta(30)


def posting_category_model(
    spark: SparkSession, data_dir: str, start: date = CLOSING_MONTH.start
) -> DataFrame:
    """Train on postings before ``start`` and predict categories for those on or after it."""
    books = open_books(spark, data_dir)
    train_filter = f"posting_date < DATE '{start}'"
    model = train_category_model(books.postings.filter(train_filter), books.accounts)
    return predict_categories(
        model, books.postings.filter(f"NOT {train_filter}"), books.accounts
    )


def ledger_turnover_forecast(
    spark: SparkSession, data_dir: str, training_period: Period = FORECAST_TRAINING
) -> DataFrame:
    """Return a two-week forecast of daily debits per ledger account, alongside actuals."""
    books = open_books(spark, data_dir)
    return forecast_debits(books.postings, books.accounts, training_period)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by posting behaviour."""
    return segment_accounts(open_books(spark, data_dir).postings)


def dormancy_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = DORMANCY_AS_OF
) -> DataFrame:
    """Return each active account's risk of 30 days without postings, with the actual outcome."""
    books = open_books(spark, data_dir)
    return predict_dormancy_risk(books.postings, books.accounts, as_of)


def unusual_posting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting with its anomaly score and the reason for it."""
    books = open_books(spark, data_dir)
    return score_postings(books.postings, books.accounts)
