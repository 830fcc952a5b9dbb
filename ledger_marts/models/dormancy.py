"""Predict which active accounts are about to become dormant."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.ledger.turnover import explode_posting_legs
from ledger_marts.period import Period
from ledger_marts.sources.folders import materialize_with_metrics

# Aggregates over an account's legs in one period; ``age`` is days from the leg to the period end.
_ACTIVITY_FEATURES = {
    "legs": "ln(count(*))",
    "active_days": "ln(size(collect_set(age)))",
    "silence": "min(age)",
    "log_silence": "log1p(min(age))",
    "missed_days": "log1p(min(age) * size(collect_set(age)) / (max(age) - min(age) + 7))",
    "first_seen": "max(age)",
    "last_week": "log1p(count_if(age < 7))",
    "last_fortnight": "log1p(count_if(age < 14))",
    "debit_share": "count(debit) / count(*)",
}
_ACCOUNT_FEATURES = ("side <=> 'A'", "side <=> 'L'")


def _build_labelled_features(
    postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Build features for active accounts, labelled by dormancy in the next equal-length period."""
    activity_features = (
        explode_posting_legs(postings, period)
        .withColumn("age", F.expr(f"datediff(DATE '{period.end}', on_date)"))
        .groupBy("account_id")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in _ACTIVITY_FEATURES.items()))
    )
    next_period_legs = explode_posting_legs(
        postings, Period.after(period.end, len(period))
    )
    retained_accounts = next_period_legs.selectExpr(
        "account_id", "true AS stayed"
    ).distinct()
    features_sql = ", ".join(
        f"double({feature})" for feature in (*_ACTIVITY_FEATURES, *_ACCOUNT_FEATURES)
    )
    return (
        activity_features.join(accounts, "account_id", "left")
        .join(retained_accounts, "account_id", "left")
        .selectExpr(
            "account_id",
            "stayed IS NULL AS went_dormant",
            f"array({features_sql}) AS habits",
        )
    )


def predict_dormancy_risk(
    postings: DataFrame, accounts: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Predict the ``risk`` that an account has no activity in the ``days`` after ``as_of``.

    Scores accounts active in the ``days`` ending on ``as_of``. A logistic regression is trained on
    the previous period, whose labels are known by ``as_of``. ``went_dormant`` is the observed
    outcome and does not leak into the prediction.
    """
    scoring_df = _build_labelled_features(
        postings, accounts, Period.ending(as_of, days)
    )
    training_period = Period.ending(as_of - timedelta(days), days)
    training_df, metrics = materialize_with_metrics(
        _build_labelled_features(postings, accounts, training_period), size="count(*)"
    )
    if not metrics["size"]:
        return scoring_df.selectExpr("account_id", "went_dormant", "0.5D AS risk")
    features = array_to_vector("habits").alias("features")
    model = LogisticRegression(
        regParam=0.01, maxIter=30, tol=1e-4, family="binomial"
    ).fit(training_df.select(features, F.expr("double(went_dormant) AS label")))
    # Round the coefficients for reproducibility: later digits depend on task completion order.
    terms = (
        f"habits[{i}] * {weight:.5f}D" for i, weight in enumerate(model.coefficients)
    )
    log_odds = F.expr(" + ".join(terms)) + round(model.intercept, 5)
    return scoring_df.select(
        "account_id", "went_dormant", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )
