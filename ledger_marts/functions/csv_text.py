"""CSV dialects and strict parsing of CSV text into typed values.

Spark's casts are lenient: they round ``1.005`` and accept ``4.1E+09`` as a number. Ledger values
must be exact, so text is cast only after it matches the pattern for its type.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPE_PATTERNS = {
    "int": "-?[0-9]{1,10}",
    "bigint": "-?[0-9]{1,19}",
    "double": "-?[0-9]+([.][0-9]+)?([Ee][-+]?[0-9]+)?|-?Infinity|NaN",
    "boolean": "(?i)true|false",
    "timestamp_ntz": "[0-9]{4}(-[0-9]{2}){2}[ T][0-9]{2}(:[0-9]{2}){2}([.][0-9]{1,6})?",
}
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect options. Files have a header and follow RFC 4180 quoting.

    ``date_format`` must contain ``yyyy``, ``MM`` and ``dd``. ``line_separator`` applies to exports
    only; input records may end in LF or CRLF. Code page encodings require
    ``spark.sql.legacy.javaCharsets`` to be enabled in the session.
    """

    delimiter: str = ","
    encoding: str = "UTF-8"
    date_format: str = "yyyy-MM-dd"
    decimal_mark: str = "."
    line_separator: str = "\n"

    def __post_init__(self) -> None:
        if sorted(re.findall("yyyy|MM|dd|[^-./ ]", self.date_format)) != [
            "MM",
            "dd",
            "yyyy",
        ]:
            raise ValueError(
                f"date format must arrange yyyy, MM and dd: {self.date_format!r}"
            )
        if self.decimal_mark not in (".", ","):
            raise ValueError(
                f"decimal mark must be a point or a comma: {self.decimal_mark!r}"
            )


def _decimal_digits(data_type: str) -> tuple[int, int] | None:
    """Return a decimal type's integer and fractional digit counts, or None for other types."""
    match = re.fullmatch(r"decimal\((\d+), ?(\d+)\)", data_type)
    return (int(match[1]) - int(match[2]), int(match[2])) if match else None


def _get_type_pattern(data_type: str, csv: CsvFormat) -> str:
    if digits := _decimal_digits(data_type):
        integer_digits, scale = digits
        fraction = f"([{csv.decimal_mark}][0-9]{{1,{scale}}})?" if scale else ""
        return f"-?[0-9]{{1,{max(integer_digits, 1)}}}{fraction}"
    if data_type == "date":
        pattern = csv.date_format.replace(".", "[.]").replace(
            "yyyy", "(?!0000)[0-9]{4}"
        )
        return re.sub("MM|dd", "[0-9]{2}", pattern)
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(f"CSV text cannot be read as {data_type}")
    return _TYPE_PATTERNS[data_type]


def parse_value(
    column: str, data_type: str, csv: CsvFormat, pattern: str | None = None
) -> Column:
    """Parse a string column as ``data_type``, returning null for malformed values.

    ``pattern`` is a regular expression that must match the entire value after trimming spaces; it
    defaults to the type's standard pattern. Strings without a pattern are returned unchanged.
    """
    if data_type == "string" and pattern is None:
        return F.col(column)
    trimmed = normalized = f"trim(`{column}`)"
    if data_type == "date" and csv.date_format != "yyyy-MM-dd":
        parts = (
            f"substring({trimmed}, {csv.date_format.index(part) + 1}, {len(part)})"
            for part in ("yyyy", "MM", "dd")
        )
        normalized = f"concat_ws('-', {', '.join(parts)})"
    elif _decimal_digits(data_type) and csv.decimal_mark != ".":
        normalized = f"replace({trimmed}, '{csv.decimal_mark}', '.')"
    is_valid = F.expr(trimmed).rlike(
        rf"\A(?:{pattern or _get_type_pattern(data_type, csv)})\z"
    )
    return F.when(is_valid, F.expr(f"try_cast({normalized} AS {data_type})"))


def format_value(column: str, data_type: str, csv: CsvFormat) -> Column:
    """Format a column as text that round-trips through :func:`parse_value`."""
    if data_type == "date":
        return F.date_format(F.col(column).cast("timestamp_ntz"), csv.date_format)
    # Unlike cast outside ANSI mode, try_cast never formats a decimal in scientific notation.
    text = F.col(column).try_cast("string")
    if _decimal_digits(data_type) and csv.decimal_mark != ".":
        return F.translate(text, ".", csv.decimal_mark)
    return text


def _field_pattern(csv: CsvFormat) -> str:
    return f'(?:"{_QUOTED_TEXT_PATTERN}"|[^"{re.escape(csv.delimiter)}]*+)'


def opens_quoted_field(line: str, csv: CsvFormat) -> Column:
    """Check whether a line could start a record and end inside a quoted field."""
    return F.col(line).rlike(
        rf'\A(?:{_field_pattern(csv)}{re.escape(csv.delimiter)})*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def closes_quoted_field(line: str, csv: CsvFormat) -> Column:
    """Check whether a line could start inside a quoted field and complete the record."""
    return F.col(line).rlike(
        rf'\A{_QUOTED_TEXT_PATTERN}"(?:{re.escape(csv.delimiter)}{_field_pattern(csv)})*+\z'
    )


def split_record(record: str, num_fields: int, csv: CsvFormat) -> Column:
    """Split a record into raw fields; return null if the field count or quoting is invalid.

    Fields keep their quotes. Spark's CSV parser is avoided because it silently repairs stray and
    unclosed quotes and treats some control characters specially.
    """
    field = _field_pattern(csv)
    delimiter = re.escape(csv.delimiter)
    record_pattern = rf"\A{field}(?:{delimiter}{field}){{{num_fields - 1}}}\z"
    delimited = F.concat(record, F.lit(csv.delimiter))
    quoted = F.regexp_extract_all(delimited, F.lit(f"({field}){delimiter}"), 1)
    fields = F.when(F.col(record).contains('"'), quoted).otherwise(
        F.split(record, delimiter, -1)
    )
    return F.when(F.col(record).rlike(record_pattern), fields)


def unquote(field: str) -> str:
    """Return a SQL expression that unquotes a field. Only an unquoted empty field becomes null."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped}, nullif({field}, ''))"""
