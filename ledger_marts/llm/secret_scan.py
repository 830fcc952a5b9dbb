"""Detect credentials in text, including under nested URL, Unicode, base64 and compression layers.

Each text is searched breadth-first: a layer is scanned, and anything decodable in it is queued as a
new layer, until the queue is empty. Every layer maps its offsets back to its parent, so findings
are reported at their position in the original text.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column

from ledger_marts.llm.batches import apply_vectorized
from ledger_marts.llm.words import sanitize_text

# Maps each kind to its regex and the minimum length of its last group (or of the match, if none).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 16),
    "hex": ("[0-9a-f]{32,}", 32),
    "private_key": ("-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*", 0),
}
# Kind reported for a region that expands beyond the size limits, such as a decompression bomb.
OVERSIZED = "oversized"
MAX_LAYER_BYTES = 32 << 20

_BASE64 = "[A-Za-z0-9+/_-]"
# The shortest secret takes 19 characters in base64. Full lines may be wrapped, as in MIME.
_BASE64_RUN = re.compile(
    rf"{_BASE64}{{19,}}(?:(?<={_BASE64}{{60}})\r?\n{_BASE64}+)*={{0,2}}"
)
_URL_ESCAPE = re.compile("%[0-9a-fA-F]{2}")
_UNICODE_ESCAPE = re.compile(
    r"""[\\%]u[0-9a-fA-F]{4}|\\U000[0-9a-fA-F]{5}|\\x[0-9a-fA-F]{2}|\\[\\/"']"""
    "|&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&(?:amp|quot|apos);"
    "|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff\u00ad]"
    # Full-width and zero-width characters as raw UTF-8 bytes, as produced by URL decoding.
    r"|\xef[\xbc\xbd][\x80-\xbf]|\xe2\x80[\x8b-\x8d]"
)
_COMPRESSION_HEADER = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\Ax[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_MATCHERS = {
    kind: (re.compile(regex, re.ASCII), min_length)
    for kind, (regex, min_length) in PATTERNS.items()
}
_PREFILTER_PATTERN = "|".join(
    [
        *(regex for regex, _ in PATTERNS.values()),
        f"{_BASE64}{{19}}",
        _URL_ESCAPE.pattern,
        _UNICODE_ESCAPE.pattern,
        _COMPRESSION_HEADER.pattern,
    ]
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "layers": pa.list_(pa.string()),
        }
    )
)

_Span = tuple[int, int]
_SpanMapper = Callable[[int, int], _Span]


def find_secret_spans(
    text: Column | str, max_layer_bytes: int = MAX_LAYER_BYTES
) -> Column:
    """Return each secret's ``kind``, ``start``, ``end`` and enclosing encoding ``layers``.

    Spans are sorted by start, then by ``PATTERNS`` order. Within a layer, each kind yields its
    leftmost non-overlapping matches. A span found in several layers is reported once, for the
    outermost. For compressed data, the span covers the whole encoded region. Pass the result to
    ``spans.redact`` to mask the secrets.

    Nesting depth is unlimited. To guard against decompression bombs, each archive is capped at
    ``max_layer_bytes`` of output, and all layers of a text at four times that plus 64 times the
    text length. A region exceeding either limit is reported as ``OVERSIZED``, not silently skipped.
    Each text is scanned in full and independently, without a shuffle; null or empty text has no
    spans. Duplicate rows get identical results, no other column is read, and empty input yields
    empty output.
    """
    return_type = (
        "array<struct<kind: string, start: int, end: int, layers: array<string>>>"
    )
    return apply_vectorized(
        partial(_scan_batch, limit=max_layer_bytes), sanitize_text(text), return_type
    )


@dataclass(frozen=True, eq=False)
class _Layer:
    """A layer of decoded content.

    ``text`` holds decoded text, binary data as Latin-1, or None if oversized. ``trace`` maps a span
    to its offsets in ``parent``.
    """

    text: str | None
    encoding: str = ""
    parent: "_Layer | None" = None
    trace: _SpanMapper | None = None

    def locate(self, start: int, end: int) -> tuple[_Span, list[str]]:
        """Return a span's offsets in the original text and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.trace(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


def _scan_batch(texts: pa.Array, limit: int) -> pa.Array:
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    findings = [
        _scan_text(texts[i].as_py(), limit) if hit else []
        for i, hit in enumerate(is_candidate)
    ]
    return pa.array(findings, _FINDINGS_TYPE)


def _scan_text(text: str, limit: int) -> list[tuple[str, int, int, list[str]]]:
    findings: dict[tuple[str, int, int], list[str]] = {}
    seen: set[tuple[_Span, bytes]] = set()
    size_budget = 4 * limit + 64 * len(text)
    queue = deque([_Layer(text)])
    while queue:
        layer = queue.popleft()
        for kind, (pattern, min_length) in _MATCHERS.items():
            for match in pattern.finditer(layer.text):
                if len(match[pattern.groups]) >= min_length:
                    span, encodings = layer.locate(*match.span())
                    findings.setdefault((kind, *span), encodings)
        for child in _decode_layers(layer, limit):
            region, encodings = child.locate(0, len(child.text or ""))
            # A repeated (region, text) pair means a cycle or the same decodings in another order.
            state = region, xxhash.xxh3_128_digest((child.text or "").encode())
            if state in seen:
                continue
            seen.add(state)
            if child.text is None or len(child.text) > size_budget:
                findings.setdefault((OVERSIZED, *region), encodings)
            else:
                size_budget -= len(child.text)
                queue.append(child)
    kinds = [*PATTERNS, OVERSIZED]
    sorted_keys = sorted(
        findings, key=lambda key: (key[1], kinds.index(key[0]), key[2])
    )
    return [(*key, findings[key]) for key in sorted_keys]


def _decode_layers(layer: _Layer, limit: int) -> Iterator[_Layer]:
    yield from _unescape(layer, "url", _URL_ESCAPE, _url_character)
    yield from _unescape(layer, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape)
    for match in _BASE64_RUN.finditer(layer.text):
        yield from _decode_base64(layer, match)
    data = memoryview(layer.text.encode("latin-1", "replace"))
    for header in _COMPRESSION_HEADER.finditer(layer.text):
        if decompressed := _decompress(
            header.lastgroup, data[header.start() :], limit + 1
        ):
            text = _decode_bytes(decompressed) if len(decompressed) <= limit else None
            map_span = partial(_map_to_whole_region, (header.start(), len(data)))
            yield _Layer(text, header.lastgroup, layer, map_span)


def _unescape(
    layer: _Layer, encoding: str, escape: re.Pattern, decode: Callable[[str], str]
) -> Iterator[_Layer]:
    """Yield the whole layer with escapes decoded, since a secret may be only partially escaped."""
    parts, decoded_offsets, source_offsets, length, cursor = [], [], [], 0, 0
    for match in escape.finditer(layer.text):
        literal = layer.text[cursor : match.start()]
        decoded = decode(match[0])
        parts += literal, decoded
        decoded_offsets += length, length + len(literal)
        source_offsets += cursor, match.start()
        length = length + len(literal) + len(decoded)
        cursor = match.end()
    decoded_offsets.append(length)
    source_offsets.append(cursor)

    def map_position(position: int) -> _Span:
        part_index = bisect_right(decoded_offsets, position) - 1
        if part_index % 2:
            return source_offsets[part_index], source_offsets[part_index + 1]
        offset = source_offsets[part_index] + position - decoded_offsets[part_index]
        return offset, offset + 1

    def map_span(start: int, end: int) -> _Span:
        return map_position(start)[0], map_position(end - 1)[1]

    if parts and (text := "".join(parts) + layer.text[cursor:]):
        yield _Layer(text, encoding, layer, map_span)


def _url_character(escape: str) -> str:
    return chr(int(escape[1:], 16))


def _decode_unicode_escape(escape: str) -> str:
    """Decode escapes, normalize full-width forms and drop invisible characters that split words."""
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return escape[1]
    if escape[0] == "&":
        return html.unescape(escape)
    if not escape.isascii():
        return escape.encode("latin-1").decode()
    code_point = int(escape[2:], 16)
    return "\ufffd" if 0xD800 <= code_point <= 0xDFFF else chr(code_point)


def _decode_base64(layer: _Layer, match: re.Match) -> Iterator[_Layer]:
    """Decode a match at all four alignments, since it may be prefixed by a path or a word."""
    digits = "".join(match[0].rstrip("=").split()).replace("-", "+").replace("_", "/")
    is_wrapped = "\n" in match[0]
    for offset in range(4):
        aligned = digits[offset : len(digits) - ((len(digits) - offset) % 4 == 1)]
        data = binascii.a2b_base64(aligned + "==")
        text = _decode_bytes(data)
        if is_wrapped or len(text) != len(data):
            map_span = partial(_map_to_whole_region, match.span())
        else:
            map_span = partial(_map_base64_span, match.start() + offset, match.end())
        yield _Layer(text, "base64", layer, map_span)


def _map_base64_span(first: int, last: int, start: int, end: int) -> _Span:
    return first + start // 3 * 4, min(first + (end + 2) // 3 * 4, last)


def _map_to_whole_region(region: _Span, start: int, end: int) -> _Span:
    return region


def _decompress(codec: str, compressed: memoryview, max_bytes: int) -> bytes:
    """Decompress up to ``max_bytes``; return empty bytes if the header was a false positive."""
    try:
        if codec == "zstd":
            return (
                zstandard.ZstdDecompressor().stream_reader(compressed).read(max_bytes)
            )
        if codec == "xz":
            return lzma.LZMADecompressor().decompress(compressed, max_bytes)
        if codec == "bzip2":
            return bz2.BZ2Decompressor().decompress(compressed, max_bytes)
        return zlib.decompressobj(32 + zlib.MAX_WBITS).decompress(compressed, max_bytes)
    except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        return b""


def _decode_bytes(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1")
