"""Read text files as numbered physical lines while still splitting large files across tasks."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledger_marts.sources.folders import materialize, new_scratch_path

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def scan_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the lines of the files under ``path`` without numbering them.

    Lines are split on line feeds only. A trailing carriage return is stripped and flagged in
    ``crlf``. A directory with no files raises ``FileNotFoundError``, so that a missing delivery is
    not mistaken for an empty one.
    """
    lines_df = _load_lines(spark.read, path, encoding)
    if not len(lines_df._jdf.inputFiles()):
        raise FileNotFoundError(f"{path} holds no files")
    return lines_df


def stream_lines(
    spark: SparkSession, folder: str, encoding: str = "UTF-8", **options: str
) -> DataFrame:
    """Stream lines from files arriving in ``folder``, in the same format as :func:`scan_lines`."""
    return _load_lines(spark.readStream.options(**options), folder, encoding)


def read_lines(
    spark: SparkSession,
    path: str,
    staging_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read the files under ``path`` as numbered lines matching ``LINES_SCHEMA``."""
    numbered_df = number_lines(scan_lines(spark, path, encoding), staging_dir)
    return numbered_df.select("file_name", "line_no", "line_text")


def _load_lines(
    reader: DataFrameReader | DataStreamReader, path: str, encoding: str
) -> DataFrame:
    raw_df = reader.option("encoding", encoding).text(path, lineSep="\n")
    if encoding != "UTF-8":
        raw_df = raw_df.withColumn(
            "value", F.decode(F.col("value").cast("binary"), encoding)
        )
    return raw_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS _block",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        r"endswith(value, '\r') AS crlf",
    )


def number_lines(lines_df: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Materialize one row per scanned line and add ``file_name`` and a 1-based ``line_no``.

    Each file block is read in order, so a line's number is its position in the block plus the line
    count of the preceding blocks. Positions are materialized first because two scans may split
    files differently. Only one row per block is sorted.
    """
    staging_dir = staging_dir or new_scratch_path(lines_df.sparkSession, "lines")
    row_id = F.monotonically_increasing_id()
    indexed_df = materialize(
        lines_df.withColumn("_place", row_id), f"{staging_dir}/lines"
    )
    block_stats_df = indexed_df.groupBy("file_path", "_block").agg(
        F.count("*").alias("lines"), F.max("_place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("_block")
    )
    encoded_name = "replace(substring_index(file_path, '/', -1), '+', '%2B')"
    offsets_df = block_stats_df.select(
        "file_path",
        "_block",
        F.expr(f"url_decode({encoded_name}) AS file_name"),
        (last_line_no - F.col("last_place")).alias("_shift"),
    )
    # Materialize the offsets so Spark knows their size and can broadcast them if small enough.
    joined_df = indexed_df.join(
        materialize(offsets_df, f"{staging_dir}/shifts"), ["file_path", "_block"]
    )
    return joined_df.selectExpr(
        "* EXCEPT (_block, _place, _shift)", "_place + _shift AS line_no"
    )
