"""Text sanitization and tokenization helpers for Spark columns and Arrow/NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning an empty list for blank texts."""
    trimmed = pc.ascii_trim_whitespace(texts)
    # Splitting an empty string would produce a single empty token.
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


class Words:
    """The words in a batch of texts, flattened and dictionary-encoded as ``codes``.

    Text ``i`` has ``counts[i]`` words, at offsets ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array) -> None:
        word_lists = split_words(texts)
        encoded = word_lists.values.dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = word_lists.offsets.to_numpy()
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike dictionary codes, these are stable across tasks."""
        hashed = map(xxhash.xxh3_64_intdigest, as_bytes(self.distinct))
        return np.fromiter(hashed, np.uint64, len(self.distinct))[self.codes]

    def total(self, word_values: pa.Array) -> np.ndarray:
        """Sum ``word_values``, aligned with ``distinct``, over the words of each text."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(word_values.to_numpy()[self.codes])]
        )
        return np.diff(prefix_sums[self.bounds])
