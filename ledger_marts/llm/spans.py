"""Native Spark expressions over arrays of spans: structs with ``kind``, ``start`` and ``end``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate it for every reference inside a lambda.
    """
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with doubling strides, as appending would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    return F.aggregate(exponents, values, scan_step)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a marker such as ``[EMAIL]``; null text stays null.

    Overlapping spans are merged and use the marker of the earliest span, with ties broken by the
    longest. Both arguments should be plain columns, since they are referenced more than once.
    """
    sorted_spans = F.array_sort(
        F.transform(
            spans, lambda s: F.struct(s.start, (-s.end).alias("longer"), s.end, s.kind)
        )
    )

    def redact_row(row: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(row.fixed_width, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def join_segments(max_ends: Column) -> Column:
            def render_segment(span: Column, i: Column) -> Column:
                marker = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
                prefix = slice_text(max_ends[i], span.start)
                return F.when(span.start >= max_ends[i], F.concat(prefix, marker))

            suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
            return F.concat(
                F.array_join(F.transform(row.spans, render_segment), ""), suffix
            )

        return bind_once(
            prefix_scan(F.array_prepend(row.spans["end"], 0), F.greatest), join_segments
        )

    # UTF-32 is fixed-width, so indexing takes constant time; UTF-8 would need a linear scan.
    row = F.struct(
        F.encode(text, "UTF-32").alias("fixed_width"), sorted_spans.alias("spans")
    )
    return F.when(F.size(spans) > 0, bind_once(row, redact_row)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))
