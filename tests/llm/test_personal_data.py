"""Tests for PII detection and masking. Addresses and numbers are fake or well-known test values."""

import hashlib
import re
from random import Random

from ledger_marts.llm.personal_data import mask_personal_data, find_personal_data_spans
from ledger_marts.llm.queries import personal_data_findings
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_expression,
    physical_plan,
    write_documents,
)


def digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(text)))
    )
    return 16 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def reference_report(doc_id: int, text: str | None) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    ]
    serialized = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_report_matches_reference_regexes_without_python_udfs(spark, tmp_path):
    rng = Random(2)
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.org",
        ".",
        "-",
        " ",
        "+",
        "+1 ",
        "(",
        ")",
        "😀",
        "é",
        "\n",
        "_",
        "0",
    ]
    fragments += [
        "255",
        "256",
        "10.0.1",
        ".007",
        ".1",
        "4111 1111 1111 1111",
        "5555",
        "4444",
        "9" * 12,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.2.3." + "9" * 30,
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(600)]
    rows = [*enumerate(texts), (9, texts[9])]
    report_df = personal_data_findings(spark, write_documents(tmp_path, rows))
    expected = sorted(reference_report(*row) for row in rows)
    assert sorted(row[:6] for row in collect_rows(report_df)) == expected
    assert all(sum(row[col_index] for row in expected) > 5 for col_index in range(1, 5))
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(report_df))


def test_validates_checksums_and_adjusts_score_by_context(spark):
    cases = {
        "4111111111111111": [("card", 0.7)],
        "My Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.55)],
        "card 4111111111111112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "GB82 WEST 1234 5698 7654 32 BIC": [("iban", 0.7)],
        "IBAN GB83WEST12345698765432": [],
        "378282246310005": [],
        "3782 822463 10005 (Amex)": [("short_card", 0.6)],
        "discard 378282246310005": [],
        "SSN 078-05-1120, not 000-05-1120": [("ssn", 0.6)],
        "078-05-1120": [],
        "Téléphone: (202) 555-0143": [("local_phone", 0.6)],
        "call +1 (202) 555-0143": [("phone", 0.95)],
    }
    actual = evaluate_expression(spark, list(cases), find_personal_data_spans("text"))
    assert [[(s["kind"], s["score"]) for s in spans] for spans in actual] == list(
        cases.values()
    )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 a@b.org\ufeff é 10.0.0.1": "😀 [EMAIL]\ufeff é [IP]",
        "root@10.0.0.1 and +49 30 1234 5678.": "[EMAIL] and [PHONE].",
        "é a@b.org," * 20_000: "é [EMAIL]," * 20_000,
        "1" * 300_000 + " @ " + "a." * 150_000: "1" * 300_000 + " @ " + "a." * 150_000,
        "a@b" + ".c" * 100_000: "[EMAIL]",
    }
    assert evaluate_expression(spark, list(cases), mask_personal_data("text")) == list(
        cases.values()
    )


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert personal_data_findings(spark, write_documents(tmp_path, [])).count() == 0
