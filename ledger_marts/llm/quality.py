"""Document-level and host-level quality filtering.

A host where most pages fail a rule is treated as a content farm: even its passing pages are rarely
good. Raw failure rates would reject small hosts by chance, so each rate is shrunk towards a beta
prior fitted across all hosts (empirical Bayes).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_marts.llm.batches import apply_vectorized
from ledger_marts.llm.words import Words, sanitize_text
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.sources.folders import materialize, materialize_with_metrics

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Lower and upper bounds on the prior's weight, as a pseudo-count of pages.
PRIOR_PAGES = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for individual documents and for per-host failure rates."""

    min_words: int = 20
    max_repeated_word_percent: int = 30
    max_symbols_per_100_words: int = 25
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5
    host_deviations: float = 2.0

    def broken(self, signals: Column) -> Column:
        """Return the names of the failed rules, given signals from :func:`compute_text_signals`."""
        num_words, (min_length, max_length) = signals.n_words, self.mean_word_length
        violations = {
            "too_short": num_words < self.min_words,
            "repetitive": 100 * signals.n_repeat_words
            > self.max_repeated_word_percent * num_words,
            "symbols": 100 * signals.n_symbols
            > self.max_symbols_per_100_words * num_words,
            "word_length": ~signals.word_chars.between(
                min_length * num_words, max_length * num_words
            ),
        }
        return F.array_compact(
            F.array(
                *(F.when(condition, name) for name, condition in violations.items())
            )
        )


def compute_text_signals(text_col: Column | str) -> Column:
    """Compute a struct of ``SIGNALS`` over the full text; all are 0 for null or empty text.

    The signals count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an
    earlier line, and words covered by any repeated n-gram of ``REPEAT_WINDOW`` words.
    """
    return apply_vectorized(
        _compute_signals_batch,
        sanitize_text(text_col),
        ", ".join(f"{name} bigint" for name in SIGNALS),
    )


def assess_quality(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: tuple[str, ...] = ("doc_id",),
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return one assessment per input row, with the ``carry`` columns in a ``document`` struct.

    The other output columns are the ``SIGNALS``, ``broken_rules``, the smoothed
    ``host_failure_rate``, ``host_rejected`` and ``kept``. A document is kept unless it fails a rule
    or its host is rejected. A host is rejected if its rate is more than ``host_deviations``
    posterior standard deviations above both the threshold and the corpus-wide rate; a rate exactly
    on that boundary passes.

    Null and empty texts fail as too short. Documents without a host have a null rate and are
    checked against the document rules only. Ids are not used, so they may be null, and duplicate
    rows each count. Input column names cannot collide with the output columns. Empty input
    produces empty output.
    """
    return _apply_quality_rules(
        materialize(_measure_documents(docs_df, carry, text_col, host_col)), rules
    )


def filter_by_quality(
    docs_df: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged.

    Signals are computed twice, for the host and document checks, to avoid materializing the text.
    """
    return (
        _apply_quality_rules(
            _measure_documents(docs_df, ("*",), text_col, host_col), rules
        )
        .filter("kept")
        .select("document.*")
    )


def _measure_documents(
    docs_df: DataFrame, carry: tuple[str, ...], text_col: str, host_col: str
) -> DataFrame:
    return docs_df.select(
        F.struct(*carry).alias("document"),
        F.col(host_col).cast("string").alias("host"),
        compute_text_signals(text_col).alias("signals"),
    )


def _apply_quality_rules(signals_df: DataFrame, rules: QualityRules) -> DataFrame:
    evaluated_df = signals_df.withColumn("broken_rules", rules.broken(F.col("signals")))
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return lookup_join(
        evaluated_df, _assess_hosts(evaluated_df, rules), ["host"]
    ).select(
        "document",
        "signals.*",
        "broken_rules",
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
        ((F.size("broken_rules") == 0) & ~is_rejected).alias("kept"),
    )


def _assess_hosts(evaluated_df: DataFrame, rules: QualityRules) -> DataFrame:
    host_counts_df = (
        evaluated_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("count_if(size(broken_rules) > 0) AS failures"),
        )
    )
    hosts_df, moments = materialize_with_metrics(
        host_counts_df,
        hosts="count(*)",
        pages="sum(pages)",
        failures="sum(failures)",
        squared_pages="sum(pow(pages, 2))",
        squared_rates="sum(pow(failures, 2) / pages)",
    )
    prior_mean, prior_weight = _estimate_beta_prior(**moments)
    posterior_mean = (F.col("failures") + prior_mean * prior_weight) / (
        F.col("pages") + prior_weight
    )
    posterior_std = F.sqrt(
        posterior_mean * (1 - posterior_mean) / (F.col("pages") + prior_weight + 1)
    )
    is_rejected = posterior_mean - rules.host_deviations * posterior_std > max(
        rules.max_host_failure_rate, prior_mean
    )
    return hosts_df.select(
        "host",
        posterior_mean.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def _estimate_beta_prior(
    hosts: int, pages: int, failures: int, squared_pages: float, squared_rates: float
) -> tuple[float, float]:
    """Estimate the prior's mean and weight (in pages) by the method of moments.

    Allows for unequal sample sizes. Variance among host rates beyond sampling noise is attributed
    to the prior (Kleinman, "Proportions with Extraneous Variance", 1973). The lower this
    overdispersion, the greater the prior's weight.
    """
    min_weight, max_weight = PRIOR_PAGES
    mean = failures / pages if hosts else 0.0
    if hosts < 2 or hosts == pages or mean in (0, 1):
        return mean, min_weight
    chi_squared = (squared_rates - pages * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (hosts - 1)) / (
        pages - squared_pages / pages - (hosts - 1)
    )
    weight = 1 / correlation - 1 if correlation > 0 else max_weight
    return mean, min(max(weight, min_weight), max_weight)


def _compute_signals_batch(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    symbol_counts = pc.count_substring_regex(words.distinct, f"[{SYMBOLS}]")
    signals = (
        words.counts,
        words.total(pc.utf8_length(words.distinct)),
        words.total(symbol_counts),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    )
    return pa.StructArray.from_arrays(
        [signal.astype(np.int64) for signal in signals], SIGNALS
    )


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit codes, assigning one code per distinct pair."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    doc_indices = lines_by_doc.value_parent_indices().to_numpy()[has_word]
    keys = np.sort(
        doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each document.

    Repeats are found exactly by prefix doubling: an n-gram can repeat only if both halves do.
    """
    doc_indices = words.owners()
    remaining_words = words.bounds[1:][doc_indices] - np.arange(len(doc_indices))
    ngram_codes = _encode_pairs(doc_indices, words.codes).copy()
    ngram_size = 1
    is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
    while ngram_size < REPEAT_WINDOW:
        shift = min(ngram_size, REPEAT_WINDOW - ngram_size)
        ngram_size += shift
        starts = np.flatnonzero(
            is_repeated[:-shift]
            & is_repeated[shift:]
            & (remaining_words[:-shift] >= ngram_size)
        )
        ngram_codes[starts] = extended_codes = _encode_pairs(
            ngram_codes[starts], ngram_codes[starts + shift]
        )
        is_repeated[:] = False
        is_repeated[starts] = np.bincount(extended_codes)[extended_codes] > 1
    is_covered = is_repeated.copy()
    for shift in range(1, REPEAT_WINDOW):
        is_covered[shift:] |= is_repeated[:-shift]
    return np.bincount(doc_indices[is_covered], minlength=len(words.counts))
