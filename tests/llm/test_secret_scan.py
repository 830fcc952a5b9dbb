"""Tests for secret scanning. All credentials in this module are fake."""

import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from base64 import b64encode, encodebytes, urlsafe_b64encode
from random import Random
from urllib.parse import quote

import zstandard
from pyspark.sql import functions as F

from ledger_marts.llm import secret_scan
from ledger_marts.llm.queries import secret_findings
from ledger_marts.llm.secret_scan import find_secret_spans
from ledger_marts.llm.spans import redact
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    evaluate_expression,
    prose,
    write_documents,
)

SECRET = "password=made-up-value"
REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def base64(data: bytes | str) -> str:
    return b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def reference_report(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = (sum(span[1] == rank for span in spans) for rank in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest(),
    )


def test_report_matches_reference_regexes(spark, tmp_path):
    rng = Random(3)
    fragments = [
        "Token",
        "API_KEY",
        "to\u212aen",
        "secret=",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "%41",
        "abc",
    ]
    fragments += ["AKIA", "MADEUP000000", "0123456789abcdef"] * 2
    texts = [*EDGE_CASE_TEXTS, f"{prose(1, 200_000)} {SECRET}"]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    rows = [*enumerate(texts), (9, texts[9])]
    expected = sorted(reference_report(*row) for row in rows)
    report_df = secret_findings(spark, write_documents(tmp_path, rows))
    assert sorted(row[:5] for row in collect_rows(report_df)) == expected
    assert all(
        sum(row[col_index] for row in expected) > 50 for col_index in range(1, 4)
    )


def test_decodes_nested_encodings_and_maps_spans_to_source_offsets(spark):
    nested_base64 = SECRET
    for _ in range(12):
        nested_base64 = base64(nested_base64)
    fullwidth = "".join(chr(ord(character) + 0xFEE0) for character in SECRET)
    cases = {
        quote(SECRET): ["url"],
        quote(quote(quote(SECRET))): ["url"] * 3,
        "".join(f"\\u{ord(character):04x}" for character in SECRET): ["unicode"],
        SECRET.replace("=", "&#61;").replace("ss", "s\u200bs"): ["unicode"],
        fullwidth: ["unicode"],
        quote(fullwidth): ["url", "unicode", "unicode"],
        nested_base64: ["base64"] * 12,
        base64(gzip.compress(quote(SECRET).encode())): ["base64", "gzip", "url"],
        urlsafe_b64encode(zlib.compress(SECRET.encode()))
        .decode()
        .rstrip("="): ["base64", "zlib"],
        base64(zstandard.compress(bz2.compress(SECRET.encode()))): [
            "base64",
            "zstd",
            "bzip2",
        ],
        encodebytes(lzma.compress(f"{SECRET} ".encode() * 9))
        .decode()
        .strip(): ["base64", "xz"],
    }
    actual = evaluate_expression(
        spark, [f"é😀 {encoded} end" for encoded in cases], find_secret_spans("text")
    )
    for (encoded, layers), spans in zip(cases.items(), actual, strict=True):
        full_spans = [
            span
            for span in spans
            if (span["start"], span["end"]) == (3, 3 + len(encoded))
        ]
        assert [span["kind"] for span in full_spans] == ["assign"], encoded
        # zstd may store its payload uncompressed, so the secret can be found without that layer.
        assert full_spans[0]["layers"] in (
            layers,
            [layer for layer in layers if layer != "zstd"],
        )


def test_redacts_only_secret_span_in_encoded_text(spark):
    prefix = base64("x " * 15)
    suffix = base64(" y" * 15)
    text = f"see /a/{prefix}{base64('token=made-up-value!!')}{suffix}."
    docs_df = create_documents_df(spark, [(1, text)]).withColumn(
        "spans", find_secret_spans("text")
    )
    masked = docs_df.select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert masked == f"see /a/{prefix}[ASSIGN]{suffix}."


def test_reports_decompression_bomb_and_ignores_harmless_encodings(spark):
    gzip_bomb = base64(gzip.compress(bytes(200_000)))
    harmless = f"100%25 {base64(prose(1, 50))} \\ud800 &#0; {base64(Random(1).randbytes(3000))}"
    actual = evaluate_expression(
        spark,
        [gzip_bomb, harmless, "\u200b"],
        find_secret_spans("text", max_layer_bytes=50_000),
    )
    oversized_span = {
        "kind": "oversized",
        "start": 0,
        "end": len(gzip_bomb),
        "layers": ["base64", "gzip"],
    }
    assert actual == [[oversized_span], [], []]


def test_cyclic_decoding_terminates(monkeypatch):
    monkeypatch.setattr(secret_scan, "_url_character", {"%41": "%42", "%42": "%41"}.get)
    assert secret_scan._scan_text(f"%41 {SECRET}", 1000) == [
        ("assign", 4, 4 + len(SECRET), [])
    ]


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert secret_findings(spark, write_documents(tmp_path, [])).collect() == []
