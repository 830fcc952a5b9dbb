"""Use a Bloom filter to avoid shuffling wide rows whose join keys cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words (one per row) in the filter. Ten million keys give a false positive
# rate of about 10%. Far more keys saturate the filter, which affects performance but not results.
BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose ``key`` may be in ``keys``, and the rest, via a blocked Bloom filter."""
    word_idx = F.expr(f"pmod(xxhash64({key}), {BLOOM_FILTER_WORDS})")
    bitmask_sql = " | ".join(f"shiftleft(1L, hash({key}, {seed}))" for seed in range(3))
    bloom_df = keys.groupBy(word_idx.alias("_word")).agg(
        F.expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    probed_df = df.join(F.broadcast(bloom_df), word_idx == F.col("_word"), "left")
    might_contain = F.expr(f"(~coalesce(_bits, 0L) & ({bitmask_sql})) = 0")
    return tuple(
        probed_df.filter(condition).drop("_word", "_bits")
        for condition in (might_contain, ~might_contain)
    )
