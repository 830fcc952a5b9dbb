"""Cluster accounts by posting activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.ledger.turnover import explode_posting_legs
from ledger_marts.operators.running import exact_median
from ledger_marts.sources.folders import materialize_with_metrics

# Log-transform counts and amounts because they span many orders of magnitude.
_FEATURE_EXPRS = (
    "log1p(legs)",
    "log1p(counterparties)",
    "log1p(median_amount)",
    "debit_share",
)


def compute_account_features(postings: DataFrame) -> DataFrame:
    """Compute leg and counterparty counts, median absolute amount and debit share per account."""
    legs = explode_posting_legs(postings)
    counts = legs.groupBy("account_id").agg(
        F.count("*").alias("legs"),
        F.count_distinct("counterparty_id").alias("counterparties"),
        F.expr("count(debit) / count(*) AS debit_share"),
    )
    medians = exact_median(legs, ["account_id"], F.abs("amount"))
    return counts.join(medians, "account_id").selectExpr(
        "account_id", "legs", "counterparties", "median AS median_amount", "debit_share"
    )


def segment_accounts(
    postings: DataFrame, num_segments: int = 6, seed: int = 101
) -> DataFrame:
    """Assign each account a ``segment`` using k-means on standardized features."""
    moment_exprs = (
        f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURE_EXPRS
    )
    account_features, metrics = materialize_with_metrics(
        compute_account_features(postings),
        accounts="count(*)",
        moments=f"array({', '.join(moment_exprs)})",
    )
    if not metrics["accounts"]:
        return account_features.withColumn("segment", F.lit(0))
    standardized = (
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(
            _FEATURE_EXPRS, metrics["moments"], strict=True
        )
    )
    vectorized = account_features.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(vectorized)
    return model.transform(vectorized).drop("features")
