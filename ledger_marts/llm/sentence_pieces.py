"""SentencePiece encoding, using a streaming Viterbi search, and decoding.

The search reads one character at a time. It keeps only the paths that another piece could still
extend, whose number is bounded by the maximum piece length, and commits ids as soon as their
backpointers converge on one boundary.

In a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks, so
maximizing their sum does not give the BPE encoding. However, a sequence of pieces is the BPE
encoding of its text if and only if every adjacent pair is the BPE encoding of its own text. For
BPE, a transition therefore scores 0 for such a pair and negative infinity otherwise, which lets the
same search reproduce the model's ids.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledger_marts.llm.batches import apply_vectorized
from ledger_marts.llm.segments import ID_BYTES, SegmentEncoder
from ledger_marts.llm.vocabularies import read_vocabulary
from ledger_marts.llm.words import as_bytes, sanitize_text

# SentencePiece's space symbol, and the unknown-character penalty relative to the lowest score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """Column functions for a unigram or BPE model without user-defined pieces.

    Each text is encoded independently, without truncation or a shuffle. Null and empty texts have
    no ids. No BOS or EOS ids are added. Ties between paths are broken by the longest last piece.
    Duplicate rows get identical results, no other column is read, and empty input yields empty
    output.
    """

    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str = "piece_bpe_32k.model") -> "PieceModel":
        return cls(read_vocabulary(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, using byte fallback for unknown characters if available."""
        return apply_vectorized(self._encode, sanitize_text(text), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text.

        A null array decodes to an empty string, and a null or out-of-range id to the unknown piece.
        """
        return apply_vectorized(
            self._decode, F.coalesce(ids, F.array()).cast("array<bigint>"), "string"
        )

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return the ``ids`` and a ``lossless`` flag for whether they round-trip to the input.

        The flag is false if normalization changes the text or the text contains ``SPACE_MARK``.
        """
        return apply_vectorized(
            self._verify, sanitize_text(text), "ids array<int>, lossless boolean"
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        return _load_codec(self.content).encode(texts)

    def _decode(self, ids: pa.Array) -> pa.Array:
        return _load_codec(self.content).decode(ids)

    def _verify(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        lossless = pc.equal(self._decode(ids), texts)
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])


class Lattice:
    """Streaming Viterbi search over a vocabulary of pieces and their ``scores``."""

    def __init__(self, scores: dict[str, float], merges: bool) -> None:
        self._scores, self._merges = scores, merges
        self._longest = max(map(len, scores))
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._neighbours = lru_cache(1 << 18)(self._survive_merging)
        # A trie of characters; the empty key marks the end of a piece.
        self._trie: dict = {}
        for piece in scores:
            node = self._trie
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = piece

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of the best path as soon as later input can no longer change it."""
        trie = self._trie
        is_valid_pair = self._neighbours
        is_bpe = self._merges
        # A path is [end offset, backpointer, last piece, score].
        committed = best = [0, None, "", 0.0]
        active, next_check = [], 0
        for end, character in enumerate(characters, 1):
            active.append((best, trie))
            next_active, best = [], None
            for path, node in active:
                child = node.get(character)
                piece = character if node is trie else child and child.get("")
                if child and (len(child) > 1 or "" not in child):
                    next_active.append((path, child))
                if not piece:
                    continue
                if is_bpe:
                    if best is None and is_valid_pair(path[2], piece):
                        best = [end, path, piece, 0.0]
                else:
                    score = path[3] + self._scores.get(piece, self._unknown)
                    if best is None or score > best[3]:
                        best = [end, path, piece, score]
            active = next_active
            if end < next_check or (active and active[0][0] is committed):
                continue
            common_ancestor = best
            for path, _ in active:
                while path is not common_ancestor:
                    if path[0] > common_ancestor[0]:
                        path = path[1]
                    else:
                        common_ancestor = common_ancestor[1]
            if common_ancestor is not committed:
                yield from _commit(common_ancestor)
                committed = common_ancestor
            # Paths may not converge within a run of one repeated character; back off the check to
            # keep the search linear.
            next_check = end + (end - committed[0]) // self._longest
        yield from _commit(best)

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right`` yields these same pieces."""
        parts = list(left + right)
        while pair_scores := [
            self._scores.get(a + b, -inf) for a, b in pairwise(parts)
        ]:
            if (best_score := max(pair_scores)) == -inf:
                break
            index = pair_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


def _commit(path: list) -> list[str]:
    """Return the path's uncommitted pieces in order and clear its backpointer."""
    pieces, node = [], path
    while node[1]:
        pieces.append(node[2])
        node = node[1]
    path[1] = None
    return pieces[::-1]


class _SentencePieceCodec:
    """Per-worker codec. The library parses the model and normalizes; ``Lattice`` segments."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        self._prefix = " " * model.normalize("a").startswith(SPACE_MARK)
        self._ids = {}
        self._byte_ids = {}
        piece_bytes = []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[piece_bytes[-1][0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                piece_bytes.append(model.decode([piece_id]).encode())
            else:
                piece_bytes.append(piece.encode())
                if not model.is_unused(piece_id):
                    self._ids[piece] = piece_id
        self._spellings = pa.array(piece_bytes, pa.binary())
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._lattice = Lattice(scores, merges=not _is_unigram(model))
        self._segments = SegmentEncoder(lambda segments: map(self._search, segments))
        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._bridged = np.zeros((256, 256), bool)
        self._bridged[:, 0x80:0xC0] = True
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._bridged[pair] = True
        unscored = [piece for piece, score in scores.items() if score == 0]
        if unscored and self.encode(pa.array(unscored)).to_pylist() != model.encode(
            unscored
        ):
            raise ValueError(
                "the model has user-defined pieces, which its own search keeps whole"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at byte boundaries that no piece spans, and encode the segments.

        All paths converge at these boundaries, so each distinct segment is searched only once.
        """
        normalized = map(self._model.normalize, texts.to_pylist())
        encoded = [text.replace(SPACE_MARK, " ").encode() for text in normalized]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        offsets = np.cumsum([0, *map(len, encoded)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._bridged.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
        segments_per_text = pa.ListArray.from_arrays(
            boundaries.searchsorted(offsets), segments
        )
        packed = as_bytes(self._segments(segments_per_text))
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ID_BYTES
        if not self._byte_ids:
            # Collapse consecutive unknown characters into a single unknown piece.
            keep_mask = np.ones(len(ids) + 1, bool)
            keep_mask[1:-1] = (ids[1:] != self._model.unk_id()) | (
                ids[:-1] != self._model.unk_id()
            )
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = np.cumsum(keep_mask)[offsets] - 1
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unk_id()
        )
        offsets = id_lists.offsets.to_numpy()
        pieces = pa.ListArray.from_arrays(
            offsets - offsets[0], self._spellings.take(ids)
        )
        texts = (
            data.decode(errors="replace")
            for data in as_bytes(pc.binary_join(pieces, b""))
        )
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )

    def _search(self, segment: str) -> list[int]:
        ids = []
        for piece in self._lattice.stream(segment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += map(self._byte_ids.get, piece.encode())
            else:
                ids.append(self._model.unk_id())
        return ids


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library does not expose the type."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


@lru_cache(maxsize=1)
def _load_codec(model_proto: bytes) -> _SentencePieceCodec:
    return _SentencePieceCodec(model_proto)
