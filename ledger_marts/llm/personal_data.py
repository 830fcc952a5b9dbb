"""Detect and mask personal data (PII) using only Spark built-in functions, without a shuffle.

A regex finds candidate spans, a validator checks them, and context words adjust their scores. The
patterns are possessive and anchored, so very long runs of digits or letters take linear time and
cannot overflow the stack in Java's regex matcher.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_marts.llm.spans import prefix_scan, bind_once, redact
from ledger_marts.llm.words import sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.15

# Country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
    33: "RU",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    Each match of ``pattern`` that passes the ``confirms`` validator gets the base ``score``. A
    nearby ``supporting`` word adds ``SUPPORT``, and a nearby ``doubting`` word subtracts ``DOUBT``.
    ``clue`` is a cheap prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str
    clue: str = "[0-9]"


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate, "[^0-9]", "")


def passes_luhn(candidate: Column) -> Column:
    """Return whether the candidate's digits pass the Luhn (mod 10) checksum."""

    def weight_digit(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (i % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(candidate, F.lit("[0-9]"), 0)), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(candidate: Column) -> Column:
    """Return whether the candidate passes the ISO 7064 mod-97 checksum.

    The first four characters move to the end and A-Z map to 10-35. The remainder must be 1.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(candidate, F.lit(5)), F.left(candidate, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda candidate: F.length(_extract_digits(candidate)).between(
        min_digits, max_digits
    )


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda candidate: _digit_count_validator(min_digits, max_digits)(
        candidate
    ) & passes_luhn(candidate)


def _is_ipv4_address(candidate: Column) -> Column:
    octets = F.split(candidate, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_valid_ssn(candidate: Column) -> Column:
    return ~candidate.rlike("^(000|666|9)|-00-|-0000$")


def _iban_pattern() -> str:
    alternatives = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?<![0-9A-Za-z])(?:{'|'.join(alternatives)})(?![0-9A-Za-z])"


_CARD_WORDS = "card cards credit debit visa mastercard amex payment karte carte tarjeta"
_PHONE_WORDS = "phone telephone tel call mobile cell fax telefon téléphone teléfono"
_REFERENCE_CODE_WORDS = "order invoice tracking serial isbn sku part ticket"

# Reported regardless of context: these score at least MIN_SCORE even after the DOUBT penalty.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.7,
        "email e-mail mail mailto contact write kontakt courriel correo",
        "example sample placeholder",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        0.65,
        "ip ipv4 address host client server login",
        "version release build section chapter",
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9]){15,}+",
        _card_validator(16, 19),
        0.7,
        _CARD_WORDS,
        _REFERENCE_CODE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _digit_count_validator(8, 15),
        0.65,
        _PHONE_WORDS,
        _REFERENCE_CODE_WORDS,
    ),
)
# A valid checksum is enough for an IBAN. The others also require a supporting context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        _iban_pattern(),
        passes_mod_97,
        0.7,
        "iban account bank konto",
        "example",
    ),
    Recognizer(
        "short_card",
        "[0-9](?:[ -]?[0-9]){12,}+",
        _card_validator(13, 15),
        0.3,
        _CARD_WORDS,
        _REFERENCE_CODE_WORDS,
    ),
    Recognizer(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _is_valid_ssn,
        0.3,
        "ssn social security taxpayer",
        _REFERENCE_CODE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(]|[0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9])(?:[ .-]?[0-9]){5,}+",
        _digit_count_validator(7, 12),
        0.3,
        _PHONE_WORDS,
        _REFERENCE_CODE_WORDS,
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def find_personal_data_spans(
    text_col: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the spans (``kind``, ``start``, ``end``, ``score``) scoring at least ``min_score``.

    Spans are ordered by recognizer, then by start. Spans of one kind are the leftmost
    non-overlapping matches, and substrings of a match that fails validation are not retried. Spans
    of different kinds may overlap or coincide. Context ends at the next candidate of the same kind.
    Each text is searched independently and in full; null or empty texts have no spans. Duplicate
    rows get identical results, no other column is read, and empty input produces empty output.
    """

    def find_spans(text: Column) -> Column:
        prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))

        def run_recognizers(prefilter_hits: Column) -> Column:
            span_arrays = (
                F.when(
                    prefilter_hits[prefilters.index(r.clue)],
                    _validate_candidates(text, r),
                )
                for r in recognizers
            )
            return F.flatten(F.array_compact(F.array(*span_arrays)))

        return bind_once(
            F.array(*(text.rlike(prefilter) for prefilter in prefilters)),
            run_recognizers,
        )

    spans = bind_once(sanitize_text(text_col), find_spans)
    return F.filter(spans, lambda span: span.score >= min_score).cast(_SPANS_TYPE)


def mask_personal_data(
    text_col: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace spans from :func:`find_personal_data_spans` with placeholders such as ``[CARD]``.

    Null text stays null.
    """
    text_with_spans = F.struct(
        F.make_valid_utf8(text_col).alias("text"),
        find_personal_data_spans(text_col, recognizers, min_score).alias("spans"),
    )
    return bind_once(text_with_spans, lambda row: redact(row.text, row.spans))


def _validate_candidates(text_col: Column, recognizer: Recognizer) -> Column:
    """Return a span for each valid candidate and null for each invalid one.

    Offsets are cumulative sums of the lengths of the candidates and the gaps between them.
    """

    def locate_spans(segments: Column) -> Column:
        def build_spans(end_offsets: Column) -> Column:
            def build_span(candidate: Column, i: Column) -> Column:
                span = F.struct(
                    F.lit(recognizer.kind).alias("kind"),
                    (end_offsets[i] - F.length(candidate)).alias("start"),
                    end_offsets[i].alias("end"),
                    _score(segments.gaps[i], segments.gaps[i + 1], recognizer).alias(
                        "score"
                    ),
                )
                return F.when(recognizer.confirms(candidate), span)

            return F.transform(segments.candidates, build_span)

        offset_deltas = F.transform(
            segments.candidates,
            lambda candidate, i: F.length(segments.gaps[i]) + F.length(candidate),
        )
        return bind_once(prefix_scan(offset_deltas, operator.add), build_spans)

    def locate_spans_if_matched(candidates: Column) -> Column:
        gaps = F.split(text_col, recognizer.pattern, -1)
        segments = F.struct(candidates.alias("candidates"), gaps.alias("gaps"))
        return F.when(F.size(candidates) > 0, bind_once(segments, locate_spans))

    return bind_once(
        F.regexp_extract_all(text_col, F.lit(recognizer.pattern), 0),
        locate_spans_if_matched,
    )


def _score(text_before: Column, text_after: Column, recognizer: Recognizer) -> Column:
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(text_before, context_chars), F.left(text_after, context_chars)
    )

    def has_context_word(words: str) -> Column:
        word_pattern = words.replace(" ", "|")
        return context.rlike(rf"(?iu)(?<!\p{{L}})({word_pattern})(?!\p{{L}})").cast(
            "int"
        )

    adjustment = SUPPORT * has_context_word(
        recognizer.supporting
    ) - DOUBT * has_context_word(recognizer.doubting)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)
