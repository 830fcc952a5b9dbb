"""T-occurrence search over the inverted index of one tile of token sets.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008). Adjacent shingles of near-duplicates usually have identical posting lists, so the lists are
deduplicated and weighted by the number of query tokens that map to them.
"""

import math
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a vectorized probe relative to a heap operation. Determines the long/short list split.
PROBE_COST = 0.002


class InvertedIndex:
    """Map each token to the indices of the sets containing it. Sets must be sorted and non-empty."""

    def __init__(self, token_sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in token_sets])
        tokens = np.concatenate(token_sets)
        order = np.argsort(tokens, kind="stable")
        tokens, set_ids = (
            tokens[order],
            np.repeat(np.arange(len(token_sets)), self.sizes)[order],
        )
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        ends = np.append(starts[1:], len(tokens))
        set_hashes = np.random.default_rng(0).integers(
            1 << 64, size=len(token_sets), dtype=np.uint64
        )
        _, unique_idx, self._list_of_token = np.unique(
            np.add.reduceat(set_hashes[set_ids], starts),
            return_index=True,
            return_inverse=True,
        )
        posting_lists = [
            set_ids[start:end]
            for start, end in zip(starts[unique_idx], ends[unique_idx], strict=True)
        ]
        self._tokens = tokens[starts]
        self._lengths = (ends - starts)[unique_idx]
        self._lists = [postings.tolist() for postings in posting_lists]
        # Pack all posting lists into one sorted array for vectorized binary search.
        self._entries = np.repeat(
            np.arange(len(unique_idx)) << 32, self._lengths
        ) | np.concatenate(posting_lists)

    def search(
        self, query: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and overlaps of sets with at least ``min_overlap`` query tokens.

        Only indices below ``id_limit`` are considered. The long posting lists have a total weight
        below ``min_overlap``, so every match must appear in a short list. Only the short lists are
        merged, and the long lists are then probed for the resulting candidates.
        """
        token_idx = self._tokens.searchsorted(query).clip(max=len(self._tokens) - 1)
        matched_idx = token_idx[self._tokens[token_idx] == query]
        if len(matched_idx) < min_overlap or not id_limit:
            return np.empty(0, int), np.empty(0, int)
        list_ids, weights = np.unique(
            self._list_of_token[matched_idx], return_counts=True
        )
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[longest_first]
        probe_budget = min_overlap / (
            PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        num_long = weights.cumsum().searchsorted(
            min(probe_budget, min_overlap - 1), "right"
        )

        short_lists = [self._lists[list_id] for list_id in list_ids[num_long:]]
        min_short_overlap = int(min_overlap - weights[:num_long].sum())
        merged = merge_skip(
            short_lists, weights[num_long:].tolist(), min_short_overlap, id_limit
        )
        candidates, overlaps = np.array(merged, int).reshape(-1, 2).T
        large_enough = self.sizes[candidates] >= min_overlap
        candidates = candidates[large_enough]
        overlaps = overlaps[large_enough]

        probes = list_ids[:num_long, None] << 32 | candidates
        probe_hits = (
            self._entries.take(self._entries.searchsorted(probes), mode="clip")
            == probes
        )
        overlaps += weights[:num_long] @ probe_hits
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]


def merge_skip(
    posting_lists: list[list[int]], weights: list[int], min_weight: int, id_limit: int
) -> list[tuple[int, int]]:
    """Merge sorted lists into (id, total weight) for ids below ``id_limit`` reaching ``min_weight``."""
    heap = [(postings[0], list_id, 0) for list_id, postings in enumerate(posting_lists)]
    heapify(heap)
    matches = []
    while heap and (set_id := heap[0][0]) < id_limit:
        popped, weight = [], 0
        while heap and heap[0][0] == set_id:
            popped.append(heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= min_weight:
            matches.append((set_id, weight))
            next_id = set_id + 1
        else:
            # Skip to the head of the list that would reach min_weight; no smaller id can qualify.
            while heap and weight + weights[heap[0][1]] < min_weight:
                popped.append(heappop(heap))
                weight += weights[popped[-1][1]]
            if not heap:
                break
            next_id = heap[0][0]
        for _, list_id, offset in popped:
            postings = posting_lists[list_id]
            if (offset := bisect_left(postings, next_id, offset)) < len(postings):
                heappush(heap, (postings[offset], list_id, offset))
    return matches
