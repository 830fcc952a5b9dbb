"""Sets of word shingles, represented as sorted 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledger_marts.llm.words import Words

# Combines word hashes into a shingle hash. Any large odd number works.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ascii_lowercase_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing ASCII letters only."""
    return Words(pc.ascii_lower(texts))


def build_shingle_sets(
    texts: pa.Array, width: int, frequency_table: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a blank text has none.

    ``frequency_table`` holds word frequency scores from 0 to 63, indexed by word hash modulo the
    table length. If provided, each hash's top byte stores the shingle's frequency score, so rare
    shingles sort first. The rarest word is weighted most heavily, since its document frequency is
    an upper bound on the shingle's.
    """
    words = ascii_lowercase_words(texts)
    hashes = words.hashes()
    remaining_words = np.repeat(words.bounds[1:], words.counts) - np.arange(
        len(hashes), dtype=np.int32
    )
    same_text_masks = [remaining_words[:-offset] > offset for offset in range(1, width)]
    shingles = hashes.copy()
    for offset, mask in enumerate(same_text_masks, 1):
        shingles *= _HASH_MULTIPLIER
        shingles[:-offset] += hashes[offset:] * mask
    if frequency_table is not None:
        scores = frequency_table[hashes % len(frequency_table)].astype(np.int32)
        min_scores = scores.copy()
        score_sums = scores.copy()
        for offset, mask in enumerate(same_text_masks, 1):
            np.minimum(
                min_scores[:-offset],
                scores[offset:],
                out=min_scores[:-offset],
                where=mask,
            )
            score_sums[:-offset] += scores[offset:] * mask
        shingles = (3 * min_scores + score_sums // width).astype(
            np.uint64
        ) << 56 | shingles >> 8
    return [
        _sorted_unique(shingles[start : max(end - width + 1, min(start + 1, end))])
        for start, end in pairwise(words.bounds.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
