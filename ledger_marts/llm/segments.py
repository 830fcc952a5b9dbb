"""Tokenize texts by encoding only their distinct segments, since most segments are duplicates."""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledger_marts.llm.words import as_bytes

ID_BYTES = 4
# Each worker caches segments of up to eight ids in a fixed-size hash table of about 50 MB.
REMEMBERED_SEGMENTS = 1 << 20
_ENTRY_DTYPE = np.dtype([("digest", "S16"), ("ids", f"S{8 * ID_BYTES + 1}")])
# Appended to the ids because NumPy treats trailing zero bytes as padding.
_END_MARKER = b"\1"


class SegmentEncoder:
    """Caching wrapper for a tokenizer whose ids for a segment do not depend on its context."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Iterable[int]]]) -> None:
        self._encode = encode
        self._known = np.zeros(REMEMBERED_SEGMENTS, _ENTRY_DTYPE)

    def __call__(self, segments: pa.ListArray) -> pa.BinaryArray:
        """Return the token ids of each segment list, packed as little-endian 32-bit integers."""
        dict_encoded = segments.values.dictionary_encode()
        distinct = as_bytes(dict_encoded.dictionary)
        digests = np.array(
            list(map(xxhash.xxh3_128_digest, distinct)), _ENTRY_DTYPE["digest"]
        )
        slots = digests.view(np.uint64)[::2] % len(self._known)
        entries = self._known.take(slots)
        packed = entries["ids"].astype(object)
        misses = np.flatnonzero(entries["digest"] != digests)
        miss_ids = self._encode([distinct[i].decode() for i in misses.tolist()])
        packed[misses] = packed_misses = [
            array("I", ids).tobytes() + _END_MARKER for ids in miss_ids
        ]

        cacheable = misses[
            np.fromiter(map(len, packed_misses), int) <= _ENTRY_DTYPE["ids"].itemsize
        ]
        entries["digest"][cacheable], entries["ids"][cacheable] = (
            digests[cacheable],
            packed[cacheable],
        )
        self._known[slots[cacheable]] = entries[cacheable]
        segment_ids = pc.binary_slice(pa.array(packed, pa.binary()), 0, -1).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(segments.offsets, segment_ids), b""
        )
