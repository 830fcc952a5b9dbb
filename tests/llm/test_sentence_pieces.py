import struct
from itertools import count, islice
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from ledger_marts.llm.queries import read_table, sentence_piece_ids
from ledger_marts.llm.sentence_pieces import Lattice, PieceModel
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_expression,
    prose,
    write_documents,
)

# These scores sum exactly in float32, so rounding cannot break ties between paths.
SCORES = {
    "▁": -2,
    "a": -2,
    "b": -2.5,
    "c": -4,
    "aa": -3,
    "ab": -4.5,
    "▁a": -3,
    "bab": -5,
    "abcx": -1,
}


def unigram_model() -> PieceModel:
    """Build a unigram model from hand-encoded protobuf: pieces, model type, identity normalizer."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = encode_piece("<unk>", 0, piece_type=2) + b"".join(
        encode_piece(*entry) for entry in SCORES.items()
    )
    return PieceModel(
        pieces
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    )


def make_random_texts(alphabet: str) -> list[str]:
    rng = Random(4)
    return ["".join(rng.choices(alphabet, k=length % 70)) for length in range(400)]


@pytest.mark.parametrize(
    ("load", "texts"),
    [
        (
            PieceModel.from_file,
            [
                *make_random_texts(" -=ab.\nelntи語"),
                " " * 301,
                "a" * 50_000,
                prose(1, 200_000),
            ],
        ),
        (unigram_model, [*make_random_texts("aaabbc x?"), "a" * 50_001, "?", "??"]),
    ],
)
def test_token_ids_match_sentencepiece_library(spark, load, texts):
    model, texts = load(), [*EDGE_CASE_TEXTS, *texts, texts[9]]
    reference = SentencePieceProcessor(model_proto=model.content)
    assert evaluate_expression(spark, texts, model.encode("text")) == [
        reference.encode(t or "") for t in texts
    ]


def test_encode_decode_round_trip(spark):
    model = PieceModel.from_file()
    texts = [*EDGE_CASE_TEXTS, *make_random_texts(" a\t😀\n<s>")]
    assert evaluate_expression(spark, texts, model.decode(model.encode("text"))) == [
        t or "" for t in texts
    ]


def test_decode_handles_null_special_and_invalid_ids(spark):
    ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(1, 261, 2)), (array(261, NULL, -1, 99999, 200))"
    )
    decoded_df = ids_df.select(PieceModel.from_file().decode("col1"))
    assert sorted(collect_rows(decoded_df)) == [
        ("",),
        ("",),
        ("t",),
        ("t" + " \u2047 " * 3 + "\ufffd",),
    ]


def test_stream_emits_pieces_with_bounded_lookahead():
    char_counter = count()
    infinite_stream = ("abab a"[next(char_counter) % 6] for _ in count())
    pieces = list(islice(Lattice(SCORES, merges=False).stream(infinite_stream), 1000))
    assert next(char_counter) - len("".join(pieces)) <= 2 * max(map(len, SCORES))


def test_corpus_encoding_is_lossless(spark, corpus):
    reference = SentencePieceProcessor(model_proto=PieceModel.from_file().content)
    docs = collect_rows(read_table(spark, corpus, "documents").select("doc_id", "text"))
    expected = [
        (doc_id, ids := reference.encode(text), len(ids), True) for doc_id, text in docs
    ]
    assert sorted(collect_rows(sentence_piece_ids(spark, corpus))) == sorted(expected)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert sentence_piece_ids(spark, write_documents(tmp_path, [])).collect() == []
