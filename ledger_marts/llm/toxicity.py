"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Unlike word features, character n-grams
catch inflected and compound insults in any language. Each feature uses the square root of the
n-gram's length-normalized frequency, so incidental matches in a long text do not accumulate into a
false positive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledger_marts.llm.batches import sum_batch_vectors, iter_slices, apply_vectorized
from ledger_marts.llm.key_filter import split_by_bloom_filter
from ledger_marts.llm.words import sanitize_text
from ledger_marts.sources.folders import materialize, materialize_with_metrics

NGRAM_ORDERS = range(4, 8)
HASH_BITS = 20
MAX_TRAINING_ROWS = 30_000
# Minimum G-test statistic for an n-gram to be selected, corresponding to p = 0.001.
MIN_CHI_SQUARED = 10.83
MAX_FEATURES = 1 << 15
SMOOTHING = 2.0
L2_PENALTY = 10.0
# Rates are per 1,000 characters. Length is smoothed to avoid inflated rates for very short texts.
_RATE_CHARS, _ADDED_CHARS = 1000, 200
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeatures:
    """The selected n-gram hash ``buckets``, in ascending order, and their log-count ``ratios``."""

    buckets: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as COO (rows, columns, values), in row-major order."""
        keys = [np.empty(0, np.int64)]
        for rows, buckets in _hash_ngrams(texts):
            selected = np.flatnonzero(self._in_use[buckets])
            keys.append(rows[selected].astype(np.int64) << 32 | buckets[selected])
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = unique_keys >> 32
        columns = self.buckets.searchsorted(unique_keys & 0xFFFFFFFF)
        rates = (
            counts
            * _RATE_CHARS
            / (pc.utf8_length(texts).to_numpy()[rows] + _ADDED_CHARS)
        )
        return rows, columns, np.sqrt(rates) * self.ratios[columns]

    @cached_property
    def _in_use(self) -> np.ndarray:
        return np.bincount(self.buckets, minlength=(1 << HASH_BITS) + 1) > 0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model of at most ``MAX_FEATURES`` weights, shipped with the tasks."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, scoring each in full and independently.

        Null or empty text has no n-grams and scores the same as text with no known n-grams.
        Duplicate rows get identical results, no other column is read, and empty input yields empty
        output.
        """
        return apply_vectorized(self._score, sanitize_text(text), "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = self.features.of(texts)
        margins = self.intercept + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on up to ``max_rows`` labels, sampled by key hash and joined to their texts.

    Counting and fitting are distributed. Labels other than 0 and 1, null keys and labels without a
    document are ignored, as are all other columns of both tables. Examples are deduplicated by text
    and label, and null text is treated as empty. If a class is missing or no n-gram separates the
    classes, every text scores the smoothed toxic class prior, which is 1/3 for empty input.
    """
    sampled_labels = materialize(
        labels.select(
            F.col(key_col).alias("key"), F.col(label_col).cast("double").alias("label")
        )
        .filter("key IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .orderBy(F.hash("key"), "key", "label")
        .limit(max_rows)
        .withColumn("key", F.col("key").cast(docs.schema[key_col].dataType))
    )
    texts = docs.select(
        F.col(key_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    labelled = split_by_bloom_filter(texts, sampled_labels, "key")[0].join(
        sampled_labels, "key"
    )
    examples, metrics = materialize_with_metrics(
        labelled.select("text", "label").distinct(),
        total="count(*)",
        toxic="count_if(label = 1)",
    )
    features = _select_features(
        *sum_batch_vectors(
            examples, _count_document_frequencies, 2 << HASH_BITS
        ).reshape(2, -1)
    )
    if not len(features.buckets):
        odds = (metrics["toxic"] + 0.5) / (metrics["total"] - metrics["toxic"] + 1)
        return ToxicityModel(features, np.empty(0), float(np.log(odds)))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                vectors = _build_sparse_vectors(features, batch["text"][row_slice])
                yield pa.record_batch(
                    {"label": batch["label"][row_slice], "features": vectors}
                )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    estimator = LogisticRegression(
        regParam=L2_PENALTY / metrics["total"],
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    model = estimator.fit(materialize(examples.mapInArrow(vectorize, schema)))
    return ToxicityModel(features, model.coefficients.toArray(), model.intercept)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all n-grams for each order in ``NGRAM_ORDERS``.

    Case and whitespace type are normalized, and each text is padded with a space at both ends.
    N-grams that cross into the next text are assigned a sentinel bucket past the last valid one.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).clip(
        ord(" ")
    )
    lengths = [len(text) for text in padded]
    rows = np.repeat(np.arange(len(padded), dtype=np.int32), lengths)
    ends = np.cumsum(lengths)
    hashes = code_points * _HASH_MULTIPLIER
    for order in range(2, NGRAM_ORDERS.stop):
        hashes = hashes[:-1]
        hashes ^= hashes >> 15
        hashes += code_points[order - 1 :]
        hashes *= _HASH_MULTIPLIER
        if order in NGRAM_ORDERS:
            buckets = hashes >> 32 - HASH_BITS
            overrun = (ends[:, None] - np.arange(1, order)).ravel()
            buckets[overrun[(overrun >= 0) & (overrun < len(buckets))]] = 1 << HASH_BITS
            yield rows[: len(buckets)], buckets


def _count_document_frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield per-bucket document frequencies: non-toxic counts followed by toxic counts."""
    for row_slice in iter_slices(batch["text"]):
        ngrams = _hash_ngrams(batch["text"][row_slice])
        keys = np.sort(
            np.concatenate(
                [rows.astype(np.int64) << 32 | buckets for rows, buckets in ngrams]
            )
        )
        keys = keys[(np.diff(keys, prepend=-1) > 0) & (keys & 1 << HASH_BITS == 0)]
        classes = batch["label"][row_slice].to_numpy().astype(np.int64)[keys >> 32]
        yield np.bincount(
            classes << HASH_BITS | keys & 0xFFFFFFFF, minlength=2 << HASH_BITS
        )


def _select_features(
    nontoxic_counts: np.ndarray, toxic_counts: np.ndarray
) -> NgramFeatures:
    """Select the most discriminative buckets by G-test and compute their log-count ratios."""
    if not (nontoxic_counts.any() and toxic_counts.any()):
        return NgramFeatures(np.empty(0, np.int64), np.empty(0))
    toxic_share = toxic_counts.sum() / (toxic_counts.sum() + nontoxic_counts.sum())
    g_statistics = sum(
        2
        * counts
        * np.log(
            counts.clip(1) / ((nontoxic_counts + toxic_counts).clip(1) * class_share)
        )
        for counts, class_share in (
            (toxic_counts, toxic_share),
            (nontoxic_counts, 1 - toxic_share),
        )
    )
    top_buckets = np.argsort(-g_statistics, kind="stable")[:MAX_FEATURES]
    buckets = np.sort(top_buckets[g_statistics[top_buckets] >= MIN_CHI_SQUARED])
    # Smooth in proportion to class size so rare n-grams are not biased toward the minority class.
    ratios = (toxic_counts[buckets] / toxic_share + SMOOTHING) / (
        nontoxic_counts[buckets] / (1 - toxic_share) + SMOOTHING
    )
    return NgramFeatures(buckets, np.log(ratios))


def _build_sparse_vectors(features: NgramFeatures, texts: pa.Array) -> pa.StructArray:
    """Build feature vectors in the struct layout Spark uses to store a ``SparseVector``."""
    rows, columns, values = features.of(texts)
    offsets = rows.searchsorted(np.arange(len(texts) + 1))
    fields = {
        "type": np.zeros(len(texts), np.int8),
        "size": np.full(len(texts), len(features.buckets), np.int32),
        "indices": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.record_batch(fields).to_struct_array()
