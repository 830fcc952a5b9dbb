"""Reassemble multiline CSV records, whose quoted values contain line breaks.

A parser that tracks quote state must read each file in a single task, and one unclosed quote makes
it consume the rest of the file. Here lines are read in parallel and merged only when the result is
a well-formed record. All other lines are treated as separate records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.functions.csv_text import (
    CsvFormat,
    closes_quoted_field,
    opens_quoted_field,
)
from ledger_marts.operators.conform import with_columns_no_pushdown
from ledger_marts.sources.folders import materialize

# Quotes further apart than this count as two unmatched quotes, and both lines are rejected.
MAX_RECORD_LINES = 1000
# True for the first and last line of any multiline record.
HAS_ODD_QUOTE_COUNT = (
    """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
)

_LINE_KEYS = ["file_path", "line_no"]


def merge_multiline_records(
    lines_df: DataFrame,
    csv: CsvFormat,
    parse: Callable[[DataFrame], DataFrame],
    staging_dir: str,
) -> DataFrame:
    """Replace the numbered, individually parsed lines of each multiline record with one row.

    ``parse`` derives the fields and ``reject_reason`` from ``line_text``. Lines whose raw text was
    dropped are never merged. If a line could both close one record and open the next, the valid
    record takes precedence, with ties going to the earlier one. Only these overlapping candidates
    share a window partition per file.
    """
    partition_key = F.expr("IF(_contested, NULL, _first)")
    overlap_window = Window.partitionBy("file_path", partition_key).orderBy("_first")
    overlaps_previous = F.lag("_last").over(overlap_window).eqNullSafe(F.col("_first"))
    overlaps_next = F.lead("_first").over(overlap_window).eqNullSafe(F.col("_last"))
    is_valid = F.isnull("reject_reason")
    overlaps_valid_record = (
        overlaps_previous & F.lag(is_valid).over(overlap_window)
    ) | (overlaps_next & F.lead(is_valid).over(overlap_window))
    # Pushing this filter below the field projections makes planning exponential in the field count.
    well_formed_flag = {
        "_well_formed": F.expr("reject_reason IS DISTINCT FROM 'shape'")
    }
    merged_df = materialize(
        with_columns_no_pushdown(
            parse(_find_multiline_candidates(lines_df, csv)), well_formed_flag
        )
        .filter("_well_formed")
        .withColumn("_outdone", ~is_valid & overlaps_valid_record)
        .filter("NOT _outdone")
        .withColumns(
            {
                "_place": F.row_number().over(overlap_window),
                "_follows": overlaps_previous,
            }
        )
        .withColumn(
            "_chain", F.max(F.expr("IF(_follows, NULL, _place)")).over(overlap_window)
        )
        .filter("(_place - _chain) % 2 = 0")
        .withColumnRenamed("_first", "line_no"),
        staging_dir,
    )
    merged_line_keys_df = merged_df.selectExpr(
        "file_path", "explode(sequence(line_no, _last)) AS line_no"
    )
    unmerged_df = lines_df.join(merged_line_keys_df, _LINE_KEYS, "left_anti").drop(
        "crlf"
    )
    return unmerged_df.union(merged_df.select(*unmerged_df.columns))


def _find_multiline_candidates(lines_df: DataFrame, csv: CsvFormat) -> DataFrame:
    """Build candidate records that span from one line with an odd quote count to the next.

    Only the line numbers of those boundary lines are sorted per file, and only the lines within
    each span are aggregated.
    """
    file_window = Window.partitionBy("file_path").orderBy("_first")
    spans_df = (
        lines_df.filter(HAS_ODD_QUOTE_COUNT)
        .select(
            "file_path",
            F.col("line_no").alias("_first"),
            opens_quoted_field("line_text", csv).alias("opens"),
            F.when(closes_quoted_field("line_text", csv), F.col("line_no")).alias(
                "closing"
            ),
        )
        .withColumn("_last", F.lead("closing").over(file_window))
        .withColumn(
            "_contested", F.isnotnull("closing") | F.lead("opens").over(file_window)
        )
        .filter(f"opens AND _last - _first < {MAX_RECORD_LINES}")
        .selectExpr(
            "* EXCEPT (opens, closing)", "explode(sequence(_first, _last)) AS line_no"
        )
    )
    text_sql = (
        r"IF(crlf AND line_no < _last, concat(line_text, '\r'), line_text) AS text"
    )
    sorted_lines_sql = f"sort_array(collect_list(struct(line_no, {text_sql})))"
    return (
        lines_df.join(spans_df, _LINE_KEYS)
        .groupBy("file_path", "file_name", "_first", "_last", "_contested")
        .agg(F.expr(f"{sorted_lines_sql}.text AS parts"))
        .filter("forall(parts, part -> part IS NOT NULL)")
        .selectExpr("* EXCEPT (parts)", r"array_join(parts, '\n') AS line_text")
    )
