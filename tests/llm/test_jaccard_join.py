from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_marts.llm import jaccard_join
from ledger_marts.llm.divide_skip import InvertedIndex
from ledger_marts.llm.jaccard_join import (
    SimilarityConfig,
    find_jaccard_components,
    find_jaccard_pairs,
    deduplicate_by_jaccard,
)
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    reference_connected_components,
    prose,
    with_clashing_columns,
    split_words,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    pairs = (
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def make_near_duplicate_corpus() -> list[tuple[int, str | None]]:
    """Build a shuffled corpus of near-duplicate, shared-prefix, truncated and very short texts."""
    rng = Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "x  ",
        "É x",
        "é x",
        "x y",
        "y x",
        "x y x y x y x",
        "y x y x y x y",
    ]
    for base_seed, (num_copies, num_words) in enumerate(
        [(120, 130), (30, 60), (12, 400), (2, 30_000)]
    ):
        copies = [prose(base_seed, num_words)]
        for seed in range(num_copies):
            copies.append(
                replace_random_words(rng.choice(copies), seed, rng.randint(0, 3))
            )
        texts += copies
    texts += [
        f"{prose(50, 90)} {prose(seed, rng.randint(1, 20))}" for seed in range(100, 150)
    ]
    texts += [
        prose(60, num_words)
        for num_words in (11, 12, 20, 22, 24, 44, 54, 91, 102, 182, 202)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", (8, 8))


@pytest.mark.parametrize("similarity", [SimilarityConfig(3, 0.9), SimilarityConfig()])
def test_components_match_brute_force(spark, small_tiles, similarity):
    rows = make_near_duplicate_corpus()
    shingle_sets = {doc_id: shingles(text, similarity.width) for doc_id, text in rows}
    component_ids = reference_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, similarity.threshold)
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]
    assert (
        sorted(
            collect_rows(
                find_jaccard_components(create_documents_df(spark, rows), similarity)
            )
        )
        == expected
    )


def test_pairs_include_all_matches_between_distinct_shingle_sets(
    spark, small_tiles, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = make_near_duplicate_corpus()
    first_id_by_set = {}
    shingle_sets = {
        doc_id: shingle_set
        for doc_id, text in rows
        if (shingle_set := shingles(text, 3))
    }
    canonical_ids = {
        doc_id: first_id_by_set.setdefault(shingle_set, doc_id)
        for doc_id, shingle_set in shingle_sets.items()
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in first_id_by_set.items()}, 0.9
    )
    assert 0.9 in expected.values()
    expected |= {
        (canonical_id, doc_id): 1.0
        for doc_id, canonical_id in canonical_ids.items()
        if canonical_id != doc_id
    }
    actual = collect_rows(
        find_jaccard_pairs(create_documents_df(spark, rows), SimilarityConfig(3, 0.9))
    )
    assert sorted(actual) == sorted((*pair, score) for pair, score in expected.items())


def test_dedup_keeps_one_row_per_component_with_edge_cases(spark):
    text = prose(1, 200)
    expected = [
        (1, text),
        (None, text),
        (None, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "a b"),
    ]
    duplicates = [(1, text), (3, ""), (6, "A  b"), *((i, text) for i in range(10, 400))]
    duplicates += [(i, replace_random_words(text, i, 1)) for i in range(400, 1000)]
    docs_df = with_clashing_columns(create_documents_df(spark, duplicates + expected))
    deduped_df = deduplicate_by_jaccard(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in collect_rows(deduped_df)) == Counter(expected)


def test_star_shaped_component_skips_cross_tile_comparison(
    spark, small_tiles, monkeypatch
):
    original = prose(1, 200)
    rows = [(i, replace_random_words(original, i, 3)) for i in range(300)] + [
        (300, original)
    ]
    monkeypatch.delattr(jaccard_join, "_span")
    components_df = find_jaccard_components(
        create_documents_df(spark, rows), SimilarityConfig(3, 0.9)
    )
    assert {component for _, _, component in collect_rows(components_df)} == {0}


def test_empty_input_returns_no_components(spark):
    assert find_jaccard_components(create_documents_df(spark, [])).collect() == []


TOKEN_SETS = st.sets(st.integers(0, 25), min_size=1)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(TOKEN_SETS, min_size=1, max_size=30),
    TOKEN_SETS,
    st.integers(1, 12),
    st.integers(0, 30),
)
def test_divide_skip_finds_all_sets_with_min_overlap(
    sets, query, min_overlap, end_index
):
    arrays = [np.array(sorted(tokens), np.uint64) for tokens in [*sets, query]]
    matches, overlaps = InvertedIndex(arrays[:-1]).search(
        arrays[-1], min_overlap, end_index
    )
    expected = {
        i: len(s & query)
        for i, s in enumerate(sets[:end_index])
        if len(s & query) >= min_overlap
    }
    assert dict(zip(matches, overlaps, strict=True)) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_prefix_filter_keeps_similar_pairs_when_unshared_shingles_sort_first(threshold):
    similarity = SimilarityConfig(threshold=threshold)
    for large_size in range(1, 250):
        for small_size in range(similarity.least_overlap(large_size), large_size + 1):
            overlap = next(
                n
                for n in range(small_size + 1)
                if n >= similarity.least_overlap(large_size + small_size - n)
            )
            prefix_overlap = min(
                similarity.listed(size) - (size - overlap)
                for size in (large_size, small_size)
            )
            assert prefix_overlap >= max(
                map(similarity.least_meetings, (large_size, small_size))
            )
