"""Encode text with a ``tokenizers`` vocabulary into the binary token id format used for packing."""

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledger_marts.llm.batches import apply_vectorized
from ledger_marts.llm.segments import ID_BYTES, SegmentEncoder
from ledger_marts.llm.vocabularies import read_vocabulary
from ledger_marts.llm.words import split_words, sanitize_text

# Latin, Greek and Cyrillic letters, and the most common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = f" It's  12,\tThe\r\nend.\x0b\x0cof it; Süß! ΟΔΟΣ? word: {_LETTERS} "


def token_ids(
    text: Column | str, path: str = "word_bpe_49k.json", end_id: int = 1
) -> Column:
    """Return all token ids of a text plus ``end_id``, packed as little-endian 32-bit integers.

    Null or empty text yields only ``end_id``. No other special tokens are added.
    """
    ids = apply_vectorized(
        partial(_encode, read_vocabulary(path)), sanitize_text(text), "binary"
    )
    return F.concat(ids, F.lit(end_id.to_bytes(ID_BYTES, "little")))


def _encode(vocabulary: bytes, texts: pa.Array) -> pa.Array:
    return _load_encoder(vocabulary)(texts)


@lru_cache(maxsize=1)
def _load_encoder(vocabulary: bytes) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder over distinct words if the tokenizer drops whitespace, else whole texts."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Iterator[list[int]]:
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    if tokenizer.normalizer and tokenizer.pre_tokenizer:
        encode_word = _build_word_encoder(tokenizer, lambda word: next(encode([word])))
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(f"a{token.content}a" for token in added_tokens)
        if next(encode([probe])) == [
            token_id for word in probe.split() for token_id in encode_word(word)
        ]:
            word_encoder = SegmentEncoder(partial(map, encode_word))
            return lambda texts: word_encoder(split_words(texts))
    text_encoder = SegmentEncoder(encode)
    return lambda texts: text_encoder(
        pa.ListArray.from_arrays(range(len(texts) + 1), texts)
    )


def _build_word_encoder(
    tokenizer: Tokenizer, encode: Callable[[str], list[int]]
) -> Callable[[str], list[int]]:
    """Build a word encoder with a fast path that passes alphabetic words directly to the model.

    This skips most of the tokenizer pipeline. The tokenizer is probed to find which letters do not
    split a word and how each is normalized.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    pieces_by_letter = {letter: pre_tokenize(f"a{letter}a") for letter in _LETTERS}
    letter_map = {
        letter: pieces[0][1:-1]
        for letter, pieces in pieces_by_letter.items()
        if len(pieces) == 1
    }
    word_pattern = re.compile(f"([a{''.join(letter_map)}]+)([{_PUNCTUATION}]?)")
    translation_table = str.maketrans(letter_map)
    tokenize = tokenizer.model.tokenize
    suffix_ids = {suffix: encode(suffix) for suffix in ("", *_PUNCTUATION)}

    def encode_word(word: str) -> list[int]:
        if not (match := word_pattern.fullmatch(word)):
            return encode(word)
        return [
            token.id for token in tokenize(match[1].translate(translation_table))
        ] + suffix_ids[match[2]]

    return encode_word
