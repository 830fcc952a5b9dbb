"""Tests for reading and writing CSV. The malformed inputs are synthetic."""

import time
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledger_marts import CsvFormat, Table
from ledger_marts.functions.csv_text import parse_value
from ledger_marts.sources.csv_files import export_csv, export_path, import_csv
from ledger_marts.sources.feeds import (
    ACCOUNT_FEED,
    BALANCE_FEED,
    CURRENCY_FEED,
    FORM101_FEED,
    POSTING_FEED,
)
from ledger_marts.sources.text_lines import read_lines
from tests.awkward import TEXTS
from tests.helpers import (
    collect_row_counts,
    assert_rows,
    write_feed_file,
    create_df,
    write_files,
)

SAMPLE_TABLE = Table(
    "ds.sample",
    {
        "text": "string",
        "id": "bigint",
        "amount": "decimal(18,2)",
        "tiny": "decimal(12,10)",
        "day": "date",
        "at": "timestamp_ntz",
        "flag": "boolean",
        "ratio": "double",
    },
)
BOUNDARY_ROWS = [
    (
        "00123",
        -(2**63),
        "9999999999999999.99",
        "1E-10",
        "0001-01-01",
        "2024-03-31 02:30:00.000001",
    ),
    (
        "\x00\x1a \ufeff",
        2**63 - 1,
        "-0.01",
        "0",
        "9999-12-31",
        "1969-12-31 23:59:59",
        True,
        1e-9,
    ),
]
CONTROL_CHAR_TEXTS = ["a,\0b", '"\0"\0', "\0", "a\uffffb"]
PAYMENT_TABLE = Table("ds.payment", {"day": "date", "amount": "decimal(18,2)"})


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "bigint",
            {" 007 ": 7, "-1": -1},
            ["", "4.1E+09", "1.0", "+1", "1\n", "\t1", "\u0661", "9" * 19],
        ),
        (
            "decimal(18,2)",
            {"-1234.5": Decimal("-1234.50"), "9" * 16: Decimal("9" * 16)},
            ["1.005", "1,5", ".5", "1.", "1e3", "9" * 17],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01", "2024-02-29T00"],
        ),
        ("boolean", {"TRUE": True, " fAlse": False}, ["yes", "1", "t", "falſe"]),
    ],
)
def test_parse_value_requires_exact_format(spark, kind, good, bad):
    input_df = create_df(spark, {"text": "string"}, [(text,) for text in [*good, *bad]])
    parsed_rows = input_df.select(
        "text", parse_value("text", kind, CsvFormat())
    ).collect()
    assert dict(parsed_rows) == good | dict.fromkeys(bad)


@pytest.mark.parametrize("options", [{"date_format": "d.M.yy"}, {"decimal_mark": ";"}])
def test_rejects_unsupported_formats(options):
    with pytest.raises(ValueError):
        CsvFormat(**options)


@pytest.mark.parametrize(
    "csv",
    [
        CsvFormat(),
        CsvFormat(line_separator="\n"),
        CsvFormat(";", date_format="dd.MM.yyyy", decimal_mark=","),
        CsvFormat("\t", encoding="UTF-16LE", date_format="yyyyMMdd"),
    ],
)
def test_round_trip_is_lossless(spark, tmp_path, csv):
    df = create_df(
        spark,
        SAMPLE_TABLE.columns,
        [(text,) for text in [*TEXTS, *CONTROL_CHAR_TEXTS]] * 2 + BOUNDARY_ROWS,
    )
    export_csv(df, str(tmp_path), csv)
    assert collect_row_counts(
        import_csv(spark, str(tmp_path), SAMPLE_TABLE, csv)
    ) == collect_row_counts(df)


def test_single_column_round_trip_preserves_nulls(spark, tmp_path):
    table = Table("ds.note", {"text": "string"})
    rows = [(None,), ("",), (" ",), ("a",), (None,)]
    assert export_csv(create_df(spark, table.columns, rows), str(tmp_path)) == 5
    assert_rows(import_csv(spark, str(tmp_path), table), rows)


def test_crlf_export_rejects_line_feeds_and_preserves_other_values(spark, tmp_path):
    csv = CsvFormat(line_separator="\r\n")
    df = create_df(spark, SAMPLE_TABLE.columns, list(zip(TEXTS)))
    with pytest.raises(Exception, match="a line feed in text"):
        export_csv(df, str(tmp_path), csv)
    single_line_df = df.filter(r"contains(text, '\n') IS NOT TRUE")
    export_csv(single_line_df, str(tmp_path), csv)
    assert collect_row_counts(
        import_csv(spark, str(tmp_path), SAMPLE_TABLE, csv)
    ) == collect_row_counts(single_line_df)


def test_export_replaces_previous_output_only_on_success(spark, tmp_path):
    (tmp_path / "letter.txt").write_text("stays")
    export_csv(
        create_df(spark, PAYMENT_TABLE.columns, [("2024-01-01", "1.00")] * 9),
        str(tmp_path),
    )
    export_csv(
        create_df(spark, PAYMENT_TABLE.columns, [(None, "20000000.00")]), str(tmp_path)
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        export_csv(
            spark.range(8).selectExpr("id", "1 / (id - 7) AS amount"), str(tmp_path)
        )
    (csv_file,) = tmp_path.glob("[!.]*/*.csv")
    assert csv_file.read_text() == "day,amount\n,20000000.00\n"

    assert export_csv(create_df(spark, PAYMENT_TABLE.columns, []), str(tmp_path)) == 0
    assert import_csv(spark, export_path(str(tmp_path)), PAYMENT_TABLE).isEmpty()
    assert (tmp_path / "letter.txt").read_text() == "stays"


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    existing_dir = Path(write_files(Path(export_path(str(tmp_path))), theirs="stays"))
    with pytest.raises(FileExistsError, match="theirs.csv"):
        export_csv(create_df(spark, PAYMENT_TABLE.columns, []), str(tmp_path))
    assert (existing_dir / "theirs.csv").read_text() == "stays"


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("amount,day\n1.00,2024-01-01\n", "header does not conform"),
        ("day,amount\n2024-01-01\n", "bad shape"),
        ("day,amount\n2024-01-01,1.00,extra\n", "bad shape"),
        ("day,amount\n2024-02-31,1.00\n", "bad day"),
        ('day,amount\n2024-01-01,"1,5"\n', "bad amount"),
    ],
)
def test_import_rejects_malformed_files(spark, tmp_path, text, message):
    df = import_csv(spark, write_files(tmp_path, damaged=text), PAYMENT_TABLE)
    with pytest.raises(Exception, match=message):
        df.count()


def test_feed_reports_first_matching_reject_reason(spark, tmp_path):
    lines = [
        "seq,file_date,currency_id,currency_code,is_local",
        "1,2024-01-01, 7 ,036,TRUE",
        "2,2024-01-01,x,36,yes",
        "3,2024-01-01,7,36,yes",
        "4,2024-01-01,7,036,",
        "5,2024-01-01,7,036",
    ]
    records_df = CURRENCY_FEED.read(
        spark, write_files(tmp_path, windows="\r\n".join(lines))
    )
    expected_reasons = [None, "currency_id", "currency_code", "is_local", "shape"]
    assert_rows(
        records_df.select("seq", "reject_reason"), enumerate(expected_reasons, start=1)
    )


@pytest.fixture(params=["1000", "128m"], ids=["split", "whole"])
def any_size(request, setting):
    setting("spark.sql.files.maxPartitionBytes", request.param)


def test_mixed_line_endings_and_unclosed_quote_drop_no_records(
    spark, tmp_path, any_size
):
    valid_lines = (
        f"{i},2024-01-01,2024-01-01,{i},1.00" + "\r" * (i % 2) for i in range(1000)
    )
    path = write_feed_file(
        tmp_path, BALANCE_FEED, '0,2024-01-01,"2024-01-01,1,1.00', *valid_lines
    )
    records_df = BALANCE_FEED.read(spark, path).select(
        "line_no", "account_id", "reject_reason"
    )
    assert_rows(
        records_df, [(2, None, "shape"), *((i + 3, i, None) for i in range(1000))]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_account_names_are_preserved_among_malformed_records(
    spark, tmp_path, any_size, line_end
):
    embedded_record = (
        "x\n7,2024-01-01,7,inside,40101,A,1\n" + ACCOUNT_FEED.header + "\n\ny"
    )
    names = [
        *TEXTS[1:],
        *CONTROL_CHAR_TEXTS,
        "\n",
        "\r",
        '"\n"',
        ",,,\n,,,",
        embedded_record,
        *["plain"] * 1000,
    ]
    malformed_lines = [
        '1,2024-01-01,1,"unclosed,40101,A,1',
        '1,2024-01-01,1,5" disk,"40101,A,1',
        'x"',
    ]
    lines = [ACCOUNT_FEED.header]
    for i, name in enumerate(names):
        field = name if name == "plain" else '"' + name.replace('"', '""') + '"'
        lines += [malformed_lines[i % 3]] * (i < 33) + [
            f"{i},2024-01-01,{i},{field},40101,A,1"
        ]
    records_df = ACCOUNT_FEED.read(
        spark, write_files(tmp_path, accounts=line_end.join(lines))
    )
    expected = [(i, name, None) for i, name in enumerate(names)] + [
        (None, None, "shape")
    ] * 33
    assert_rows(
        records_df.select("account_id", "account_name", "reject_reason"), expected
    )


def test_large_multiline_file_is_split_into_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    lines = (f'{i},2024-01-01,{i},"two\nlines",40101,A,1' for i in range(200))
    records_df = ACCOUNT_FEED.read(
        spark, write_feed_file(tmp_path, ACCOUNT_FEED, *lines), f"{tmp_path}/staged"
    )
    assert_rows(
        records_df.select("account_id", "account_name"),
        [(i, "two\nlines") for i in range(200)],
    )
    assert len(list(tmp_path.glob("staged/lines/*.parquet"))) > 5


def test_invalid_multiline_field_does_not_consume_valid_records(spark, tmp_path):
    lines = ['1,2024-01-01,2024-01-01,"1\n",1', '2,2024-01-01,2024-01-01,"2,1']
    lines += ["3,2024-01-01,2024-01-01,3,1", '4,2024-01-01,2024-01-01,4",1']
    records_df = BALANCE_FEED.read(
        spark, write_feed_file(tmp_path, BALANCE_FEED, *lines)
    )
    expected_reasons = ["account_id", "shape", None, "shape"]
    assert_rows(
        records_df.select("seq", "reject_reason"), enumerate(expected_reasons, start=1)
    )


def test_wide_feed_with_multiline_record_is_planned_quickly(spark, tmp_path):
    line = '1,2023-02-01,2023-01-01,2023-01-31,"01101\n",A' + ",1" * 12
    start_time = time.monotonic()
    records_df = FORM101_FEED.read(spark, write_feed_file(tmp_path, FORM101_FEED, line))
    assert_rows(records_df.select("reject_reason"), [("ledger_account",)])
    assert time.monotonic() - start_time < 120


def test_narratives_preserve_control_characters(spark, tmp_path):
    lines = (
        '2024-01-01,1,2,3,"' + text.replace('"', '""') + '"'
        for text in CONTROL_CHAR_TEXTS
    )
    records_df = POSTING_FEED.read(
        spark, write_feed_file(tmp_path, POSTING_FEED, *lines)
    )
    assert_rows(records_df.select("narrative"), zip(CONTROL_CHAR_TEXTS))


@pytest.mark.parametrize("feed", [BALANCE_FEED, ACCOUNT_FEED])
def test_feed_read_fails_on_header_mismatch(spark, tmp_path, feed):
    quoted_header = ",".join(f'"{name.upper()}"' for name in feed.columns)
    assert (
        feed.read(
            spark, write_files(tmp_path, quoted=f"\ufeff{quoted_header}\n")
        ).count()
        == 0
    )
    with pytest.raises(Exception, match="swapped.csv does not start with"):
        feed.read(
            spark, write_files(tmp_path, swapped=",".join(reversed(feed.columns)))
        ).count()


def test_read_lines_fails_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "700")
    lines_by_file = {
        "a b+c": [f"строка {i}" * (i % 4) for i in range(1, 400)],
        "short": ["x\ry", "", "z"],
    }
    input_dir = write_files(
        tmp_path, **{name: "\r\n".join(lines) for name, lines in lines_by_file.items()}
    )
    assert (
        spark.read.text(input_dir).select(F.spark_partition_id()).distinct().count() > 5
    )
    assert_rows(
        read_lines(spark, input_dir),
        [
            (f"{name}.csv", *line)
            for name in lines_by_file
            for line in enumerate(lines_by_file[name], start=1)
        ],
    )
