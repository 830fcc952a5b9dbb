import zlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row, SparkSession
from tokenizers import Tokenizer

from ledger_marts.llm.packing import assemble_sequences, pack_documents
from ledger_marts.llm.packing_plan import (
    enumerate_exact_fits,
    fit_repeat_counts,
    plan_sequences,
)
from ledger_marts.llm.queries import packed_pieces, read_table
from ledger_marts.llm.token_ids import token_ids
from ledger_marts.llm.vocabularies import read_vocabulary
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    evaluate_expression,
    prose,
    with_clashing_columns,
    write_documents,
)


def reference_token_ids(
    texts: list[str | None], path: str = "word_bpe_49k.json"
) -> list[bytes]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(path))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def assert_gapless(pieces: list[Row], window: int) -> int:
    """Validate the packing layout and return the number of sequences.

    Sequence IDs and piece offsets must be contiguous from 0, and each sequence must fit the window.
    """
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for expected_id, (sequence_id, group) in enumerate(
        groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ):
        offset = 0
        for piece in group:
            assert piece.offset == offset
            offset += piece.length
        assert sequence_id == expected_id and offset <= window
    return sorted_pieces[-1].sequence_id + 1


@pytest.mark.parametrize("path", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, path):
    rng = Random(5)
    fragments = [
        " ",
        "\n",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "It",
        "e",
        "\u0301",
        "12",
        "!",
        "Σ",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=20)) for _ in range(300)),
    ]
    characters = [*map(chr, range(0x600)), *" .,!" * 99]
    texts += ["".join(rng.choices(characters, k=200)) for _ in range(200)]
    assert evaluate_expression(
        spark, texts, token_ids("text", path)
    ) == reference_token_ids(texts, path)


def assert_complete_and_densely_packed(spark: SparkSession, corpus: str) -> None:
    texts = dict(
        collect_rows(read_table(spark, corpus, "documents").select("doc_id", "text"))
    )
    ids_by_doc = dict(
        zip(texts, reference_token_ids(list(texts.values())), strict=True)
    )
    pieces = sorted(packed_pieces(spark, corpus).collect())
    token_counts = Counter()
    for piece in pieces:
        token_bytes = ids_by_doc[piece.doc_id]
        assert piece.start == token_counts[
            piece.doc_id
        ] and 4 * piece.doc_tokens == len(token_bytes)
        token_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start : 4 * token_counts[piece.doc_id]]
        )
    assert token_counts == {
        doc_id: len(data) // 4 for doc_id, data in ids_by_doc.items()
    }
    assert token_counts.total() > 0.99 * 2048 * assert_gapless(pieces, 2048)


def test_packs_corpus_completely_and_densely(spark, corpus):
    assert_complete_and_densely_packed(spark, corpus)


def test_splits_documents_to_avoid_excess_padding(spark, tmp_path):
    rows = [(i, f"{prose(i, 2)} {'a ' * 1100}") for i in range(300)]
    assert_complete_and_densely_packed(spark, write_documents(tmp_path, rows))


def test_packs_all_rows_with_edge_cases_and_skewed_lengths(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b"),
        (7, prose(1, 20_000)),
        (8, "a " * 15),
    ]
    rows += [(9, "a b c d")] * 500
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    packed_df = pack_documents(docs_df, token_ids("text"), window=16, max_padding=1)
    pieces = packed_df.collect()
    num_sequences = assert_gapless(pieces, 16)
    tokenized = zip(rows, reference_token_ids([text for _, text in rows]), strict=True)
    expected = [
        (row[0], i // 4, ids[i : i + 64])
        for row, ids in tokenized
        for i in range(0, len(ids), 64)
    ]
    assert Counter((p.doc_id, p.start, bytes(p.ids)) for p in pieces) == Counter(
        expected
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, window=16, pad_id=7).collect()
    }
    assert len(sequences) == num_sequences
    assert all(
        sequences[p.sequence_id].ids[4 * p.offset :].startswith(p.ids) for p in pieces
    )
    for row in sequences.values():
        assert row.ids[4 * sum(row.lengths) :] == b"\7\0\0\0" * (16 - sum(row.lengths))


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(create_documents_df(spark, []), token_ids("text")).collect()
        == []
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.sampled_from([1, 2, 7, 30, 300]), st.data())
def test_plan_assigns_every_piece_exactly_once(window, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**11), max_size=9)
    )
    assigned_counts = Counter()
    for runs, repeats in plan_sequences(histogram, window):
        assert (
            repeats > 0
            and 0 < sum(length * num_pieces for length, num_pieces in runs) <= window
        )
        for length, num_pieces in runs:
            assigned_counts[length] += num_pieces * repeats
    assert assigned_counts == histogram


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_are_a_least_squares_optimum(seed):
    histogram = np.random.default_rng(seed).integers(0, 1000, 41) * (
        np.arange(41) % (seed + 2) > 0
    )
    combinations = enumerate_exact_fits(40)
    packing_matrix = np.array(
        [np.bincount(row, minlength=41)[1:] for row in combinations]
    )
    repeats = fit_repeat_counts(combinations, histogram)
    neg_gradient = packing_matrix @ (histogram[1:] - repeats @ packing_matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-4
    )
