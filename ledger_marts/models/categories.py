"""Train a classifier on manually categorized postings and apply it to unlabelled ones."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.ledger.accounts import with_ledger_pair

# Features used alongside the narrative tokens, as SQL over a posting and its ledger pair.
_FEATURE_EXPRS = {
    "debit": "debit_ledger",
    "credit": "credit_ledger",
    "pair": "concat(debit_ledger, '>', credit_ledger)",
    "size": "int(log2(1 + abs(amount)))",
    "even": "int(double(amount) % 1 = 0) + int(double(amount) % 10 = 0)",
}
# Limits model size: there is one weight per category and feature.
MAX_CATEGORIES = 1000


def _with_tokens(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"concat_ws('=', '{name}', string({sql}))"
        for name, sql in _FEATURE_EXPRS.items()
    )
    words_sql = r"regexp_extract_all(lower(coalesce(narrative, '')), r'\p{L}+', 0)"
    tokens = F.expr(f"array_union(array({features_sql}), {words_sql})")
    return with_ledger_pair(postings, accounts).withColumn("tokens", tokens)


def train_category_model(
    postings: DataFrame, accounts: DataFrame, num_features: int = 1 << 14
) -> PipelineModel | None:
    """Fit a naive Bayes model to the labelled postings, or return None if there are none.

    Fitting only aggregates counts, so it takes one pass and does not depend on row order.
    Feature hashing keeps the model size independent of the vocabulary.
    """
    labelled = postings.filter("category IS NOT NULL")
    categories = (
        labelled.select("category").distinct().limit(MAX_CATEGORIES + 1).collect()
    )
    if len(categories) > MAX_CATEGORIES:
        raise ValueError(
            f"there are over {MAX_CATEGORIES} categories; is the column free text?"
        )
    if not categories:
        return None
    label_indexer = StringIndexerModel.from_labels(
        sorted(name for (name,) in categories), "category", "label"
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(smoothing=0.05, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        label_indexer.transform(_with_tokens(labelled, accounts))
    )


def predict_categories(
    model: PipelineModel | None, postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add ``predicted_category`` to every posting, ignoring any existing category."""
    if model is None:
        return postings.withColumn("predicted_category", F.lit(None).cast("string"))
    predictions = model.transform(_with_tokens(postings, accounts))
    return predictions.select(*postings.columns, "predicted_category")
