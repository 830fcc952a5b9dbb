"""Tests for the physical plan properties required for performance at scale."""

import re
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts import Extract, Table
from ledger_marts.ledger.turnover import compute_daily_turnover
from ledger_marts.queries.catalogue import QUERIES
from ledger_marts.queries.defaults import QUARTER, open_books
from ledger_marts.sources.tables import POSTINGS
from tests import small_bank


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "2000")


@pytest.mark.parametrize(
    "name",
    [
        "account_period_summary",
        "approx_active_accounts",
        "average_daily_balance",
        "balance_reconciliation",
        "compound_interest_accrual",
        "daily_ledger_sheet",
        "duplicate_posting_suspects",
        "form101_in_thousands",
        "form101_late_restatement",
        "ledger_journal",
        "turnover_by_historic_ledger",
        "turnover_cube",
        "turnover_in_account_currency",
    ],
)
def test_final_plans_scan_postings_once_and_run_parallel_in_jvm(
    spark, bank_extract, name
):
    plan = physical_plan(QUERIES[name](spark, bank_extract))
    assert plan.count("ft_posting_f.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|narrative", plan)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("account_statement", 2),
        ("account_segments", 2),
        ("unusual_posting_scores", 2),
        ("ledger_correspondence", 2),
        ("duplicate_posting_suspects", 2),
        ("turnover_cube", 1),
    ],
)
def test_posting_scans_across_all_jobs_stay_within_limit(
    spark, bank_extract, setting, monkeypatch, name, scans
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Extract.read

    @F.arrow_udf("boolean")
    def count_rows(dates: pa.Array) -> pa.Array:
        rows_read.add(len(dates))
        return dates.is_valid()

    def read_with_row_count(extract: Extract, table: Table) -> DataFrame:
        df = original_read(extract, table)
        return (
            df.filter(count_rows.asNondeterministic()("posting_date"))
            if table is POSTINGS
            else df
        )

    posting_count = open_books(spark, bank_extract).postings.count()
    monkeypatch.setattr(Extract, "read", read_with_row_count)
    QUERIES[name](spark, bank_extract).write.format("noop").mode("overwrite").save()
    assert posting_count <= rows_read.value <= scans * posting_count


def test_turnover_pushes_down_date_filter_and_preaggregates_before_single_shuffle(
    spark, bank_extract
):
    plan = physical_plan(
        compute_daily_turnover(open_books(spark, bank_extract).postings, QUARTER)
    )
    assert "GreaterThanOrEqual(posting_date,2024-01-01)" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")


def test_top_accounts_applies_window_group_limit_before_shuffle(spark, bank_extract):
    plan = physical_plan(QUERIES["form101_top_accounts"](spark, bank_extract))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_filter_on_parsed_lines_does_not_repeat_parsing(spark, bank_extract):
    plan = physical_plan(QUERIES["posting_redelivery_diff"](spark, bank_extract))
    assert plan.count("regexp_extract_all") == 1


def test_read_days_prunes_partitions(spark, warehouse):
    warehouse.append(POSTINGS, small_bank.make_books(spark).postings)
    plan = physical_plan(warehouse.read_days(POSTINGS, [date(1998, 1, 3)]))
    assert "(1 paths)" in plan and "posting_date=1998-01-03" in plan
