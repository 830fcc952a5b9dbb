"""End-to-end tests for the CLI."""

import pytest

from ledger_marts import Warehouse, WarehouseError
from ledger_marts.cli import main
from ledger_marts.sources import tables
from ledger_marts.sources.csv_files import import_csv
from tests import small_bank
from tests.helpers import assert_rows


def test_close_is_idempotent_and_supports_incremental_runs(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    feed_paths = small_bank.deliveries(tmp_path)
    common_args = ["--warehouse", warehouse_dir, "--opening-date", "1997-12-31"]
    feed_args = [
        arg for feed, path in feed_paths.items() for arg in (f"--{feed.name}", path)
    ]
    date_args = [
        "--delivered",
        "1998-01-01",
        "1998-01-04",
        "--period",
        "1998-01-01",
        "1998-01-03",
    ]
    for _ in range(2):
        main(
            [
                "close",
                *common_args,
                *feed_args,
                *date_args,
                "--folder",
                str(tmp_path / "out"),
            ]
        )
    assert "186.00" in capsys.readouterr().out

    warehouse = Warehouse(spark, warehouse_dir)
    assert_rows(warehouse.read(tables.ACCOUNTS), small_bank.ACCOUNTS)
    assert_rows(warehouse.read(tables.TURNOVER_MART), small_bank.TURNOVER)
    assert_rows(warehouse.read(tables.BALANCE_MART), small_bank.BALANCES)
    assert_rows(warehouse.read(tables.FORM101_IMPORTED), small_bank.FORM101)
    status_counts_df = warehouse.read(tables.ETL_LOG).groupBy("status").count()
    assert_rows(status_counts_df, [("STARTED", 18), ("SUCCEEDED", 18)])

    main(["nightly", *common_args, "--day", "1998-01-04"])
    balance_df = warehouse.read(tables.BALANCE_MART).filter(
        "account_id = 1 AND on_date = '1998-01-04'"
    )
    assert_rows(balance_df, [("1998-01-04", 1, "219.00")])

    wrong_opening_date_args = [
        "marts",
        "--warehouse",
        warehouse_dir,
        "--opening-date",
        "1997-12-30",
    ]
    first_day_range = ["1998-01-01", "1998-01-01"]
    with pytest.raises(WarehouseError, match="no snapshot of the opening date"):
        main([*wrong_opening_date_args, "--period", *first_day_range])
    main([*wrong_opening_date_args, "--period", *first_day_range, "--from-zero"])
    main(
        [
            "export",
            "--warehouse",
            warehouse_dir,
            "--folder",
            str(tmp_path / "out"),
            "--only",
            *first_day_range,
        ]
    )
    exported_df = import_csv(spark, str(tmp_path / "out"), tables.FORM101)
    assert_rows(
        exported_df.select("period_end", "closing_total"), [("1998-01-01", "20.00")] * 2
    )


def test_query_command_writes_parquet_output(spark, awkward_extract, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "daily_double_entry_control",
            "--extract",
            awkward_extract,
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 91
