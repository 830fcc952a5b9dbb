"""Histogram-based anomaly scoring for journal postings."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.ledger.accounts import with_ledger_pair
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.operators.sizing import HotKeys, fits_broadcast
from ledger_marts.sources.folders import materialize, materialize_with_metrics

_DAYS_LATE_SQL = "datediff(date(entered_at), posting_date)"
# Feature name -> (peer group expression, value expression).
ANOMALY_FEATURES = {
    "ledger": ("true", "debit_ledger"),
    "ledger_pair": ("debit_ledger", "credit_ledger"),
    "amount": ("debit_ledger", "int(sign(amount) * (1 + int(ln(1 + abs(amount)))))"),
    "hour": ("weekday(entered_at) >= 5", "hour(entered_at)"),
    "lateness": (
        "true",
        f"int(sign({_DAYS_LATE_SQL}) * ceil(log2(1 + abs({_DAYS_LATE_SQL}))))",
    ),
    "wording": ("true", "regexp_replace(lower(narrative), '[0-9]+', '0')"),
}
# Each peer group is smoothed with this many pseudo-observations from the global distribution.
PRIOR_POSTINGS = 20


def score_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a surprise per feature, their sum as ``score``, and the top feature as ``main_reason``.

    Surprise is the log ratio of the peer group's modal frequency to the frequency of the posting's
    value, so 0 is the least anomalous (Goldstein and Dengel, "Histogram-based Outlier Score",
    2012). Counts are leave-one-out and smoothed toward the global distribution, so a posting with
    no peers is not automatically scored as normal. Every score can be traced back to its inputs
    for auditing.
    """
    hash_exprs = (
        (
            f"xxhash64({group_sql}) AS {name}_among",
            f"xxhash64({value_sql}) AS {name}_value",
        )
        for name, (group_sql, value_sql) in ANOMALY_FEATURES.items()
    )
    featurized = materialize(with_ledger_pair(postings, accounts)).selectExpr(
        "*", *chain(*hash_exprs)
    )
    stack_args = ", ".join(
        f"'{name}', {name}_among, {name}_value" for name in ANOMALY_FEATURES
    )
    histograms = materialize(
        featurized.selectExpr(
            f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (trait, among, value)"
        )
        .groupBy("trait", "among", "value")
        .agg(F.count("*").alias("postings"))
    )
    global_counts, metrics = materialize_with_metrics(
        histograms.groupBy("trait", "value").agg(F.sum("postings").alias("anywhere")),
        journal=f"coalesce(sum(anywhere) / {len(ANOMALY_FEATURES)}, 1)",
        **{
            name: f"coalesce(max(IF(trait = '{name}', anywhere, 0)), 0)"
            for name in ANOMALY_FEATURES
        },
    )
    prior_weight = PRIOR_POSTINGS / metrics["journal"]
    smoothed = lookup_join(
        histograms, global_counts, ["trait", "value"], "inner"
    ).withColumn("weight", F.col("postings") - 1 + prior_weight * F.col("anywhere"))
    modes = materialize(
        smoothed.groupBy("trait", "among").agg(F.max("weight").alias("commonest"))
    )
    bin_stats = materialize(lookup_join(smoothed, modes, ["trait", "among"], "inner"))

    scored = featurized
    for name in ANOMALY_FEATURES:
        join_keys = [f"{name}_among", f"{name}_value"]
        surprise = F.log(
            F.greatest("commonest", F.lit(prior_weight * metrics[name]))
            / F.col("weight")
        )
        feature_bins = bin_stats.filter(F.col("trait") == name).select(
            "among", "value", "postings", surprise
        )
        bin_scores = feature_bins.toDF(*join_keys, "postings", f"{name}_surprise")
        if not fits_broadcast(bin_scores):
            # Materialize separately so the wording histogram doesn't inflate the size estimate.
            bin_scores = materialize(bin_scores)
        hot_keys = HotKeys(bin_scores, join_keys, size="postings")
        scored = lookup_join(
            scored, bin_scores.drop("postings"), join_keys, hot=hot_keys
        )
    surprise_cols = [f"{name}_surprise" for name in ANOMALY_FEATURES]
    reason_structs = ", ".join(
        f"struct({name}_surprise AS surprise, '{name}' AS trait)"
        for name in ANOMALY_FEATURES
    )
    return scored.selectExpr(
        *postings.columns, *surprise_cols, f"{' + '.join(surprise_cols)} AS score"
    ).withColumn(
        "main_reason", F.expr(f"IF(score > 0, greatest({reason_structs}).trait, NULL)")
    )
