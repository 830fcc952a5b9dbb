"""Remove boilerplate lines repeated across a site's pages: menus, footers, licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_marts.llm.spans import bind_once
from ledger_marts.llm.words import WHITE_SPACE
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.sources.folders import materialize

MAX_RATIO = 0.02
MIN_PAGES = 3


def find_boilerplate_lines(
    docs_df: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return boilerplate ``line`` hashes per ``host``, with their ``pages`` count and ``ratio``.

    A line is boilerplate if it appears on more than ``max_ratio`` of the host's pages and on at
    least ``min_pages``, which prevents small sites from losing every line. Only hashes are
    shuffled, after map-side aggregation, so large hosts and very common lines do not cause skew.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError(f"max_ratio must be above 0 and at most 1: {max_ratio}")
    # Add one null sentinel per page to compute the host's page count in the same pass.
    line_hashes = F.transform(_split_lines(F.coalesce(text, F.lit(""))), _line_hash)
    distinct_hashes = F.array_union(line_hashes, F.array(F.lit(None).cast("bigint")))
    line_counts_df = materialize(
        docs_df.filter(F.col(host).isNotNull())
        .select(
            F.col(host).cast("string").alias("host"),
            F.explode(distinct_hashes).alias("line"),
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_totals_df = line_counts_df.filter("line IS NULL").selectExpr(
        "host", "pages AS host_pages"
    )
    return (
        lookup_join(
            line_counts_df.filter("line IS NOT NULL"), host_totals_df, ["host"], "inner"
        )
        .selectExpr("host", "line", "pages", "pages / host_pages AS ratio")
        .filter(F.col("ratio") > max_ratio)
    )


def strip_boilerplate(
    docs_df: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Remove the lines identified by :func:`find_boilerplate_lines` from each document.

    Returns the original row as a ``document`` struct, the cleaned ``text``, the original line count
    (``n_lines``) and the number removed (``n_dropped``). Lines are split on line feeds and trimmed
    for comparison; retained lines are unchanged. Blank lines and lines exactly at ``max_ratio`` are
    kept. A page containing only boilerplate becomes empty.

    Null text stays null and has no lines; both null and empty texts count as pages. Pages with a
    null host are unchanged. Ids are not used, so duplicate rows count as separate pages. Texts are
    never truncated, other columns cannot cause name collisions, and empty input produces an empty
    result.

    A host has fewer boilerplate lines than its mean lines per page divided by ``max_ratio``, so
    they fit in one row. No text is shuffled as long as those rows can be broadcast.
    """
    boilerplate_df = find_boilerplate_lines(docs_df, max_ratio, min_pages, text, host)
    sorted_hashes = F.sort_array(F.collect_list("line")).alias("boilerplate")
    host_boilerplate_df = materialize(boilerplate_df.groupBy("host").agg(sorted_hashes))
    pages_df = docs_df.select(
        F.struct("*").alias("document"), F.col(host).cast("string").alias("host")
    )

    def should_keep(line: Column) -> Column:
        return ~F.coalesce(
            _sorted_array_contains(F.col("boilerplate"), _line_hash(line)), F.lit(False)
        )

    return (
        lookup_join(pages_df, host_boilerplate_df, ["host"])
        .withColumn("lines", _split_lines(F.col("document")[text]))
        .withColumn("kept", F.filter("lines", should_keep))
        .select(
            "document",
            F.array_join("kept", "\n").alias("text"),
            F.expr("bigint(coalesce(array_size(lines), 0)) AS n_lines"),
            F.expr(
                "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_dropped"
            ),
        )
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check membership by binary search.

    A linear scan would be quadratic for a site with a few copies of a long page.
    """

    def binary_search(target: Column) -> Column:
        def advance(idx: Column, exponent: Column) -> Column:
            next_idx = idx + F.pow(F.lit(2), exponent).cast("int")
            return F.when(F.get(sorted_array, next_idx) <= target, next_idx).otherwise(
                idx
            )

        exponents = F.sequence(F.log2(F.array_size(sorted_array)).cast("int"), F.lit(0))
        return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)) == target

    return bind_once(value, binary_search)
