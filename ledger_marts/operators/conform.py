"""Parse string columns into declared types and tag invalid records with a reject reason."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_marts.functions.csv_text import CsvFormat, parse_value


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown, so filters reuse their values.

    With a plain projection, Spark would inline each expression into every filter that references it.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def conform_to_schema(
    raw_df: DataFrame,
    column_types: Mapping[str, str],
    csv_format: CsvFormat,
    formats: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    checks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the columns in ``column_types`` that are still strings and populate ``reject_reason``.

    An existing reason takes precedence, followed by the name of the first invalid field, then the
    name of the first failed check in ``checks``. The reason is null for valid records.
    """
    formats, source_types = formats or {}, dict(raw_df.dtypes)
    cols_to_parse = [
        name
        for name, dtype in column_types.items()
        if source_types[name] == "string" and (dtype != "string" or name in formats)
    ]
    reason_exprs = [
        "reject_reason" if "reject_reason" in source_types else "CAST(NULL AS string)"
    ]
    for name in cols_to_parse:
        must_parse_sql = f"`{name}` IS NOT NULL" if name in optional else "true"
        reason_exprs.append(
            f"IF(`_typed_{name}` IS NULL AND {must_parse_sql}, '{name}', NULL)"
        )
    parsed_cols = {
        f"_typed_{name}": parse_value(
            name, column_types[name], csv_format, formats.get(name)
        )
        for name in cols_to_parse
    }
    conformed = (
        with_columns_no_pushdown(raw_df, parsed_cols) if parsed_cols else raw_df
    ).selectExpr(
        *(
            f"`_typed_{name}` AS `{name}`" if name in cols_to_parse else f"`{name}`"
            for name in source_types
            if name != "reject_reason"
        ),
        f"coalesce({', '.join(reason_exprs)}) AS reject_reason",
    )
    for reason, condition in (checks or {}).items():
        conformed = reject_unless(conformed, F.expr(condition), reason)
    return conformed


def reject_unless(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reject_reason`` where ``condition`` is false, preserving any existing reason."""
    failure_reason = F.when(~condition, reason)
    return df.withColumn("reject_reason", F.coalesce("reject_reason", failure_reason))


def assert_rows(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Add a lazy assertion that fails the job with ``message`` if a row violates ``condition``.

    The assertion is applied as a filter so that column pruning cannot remove it.
    """
    return df.filter(F.assert_true(condition, message).isNull())
