"""Tests that rounded and approximate results stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledger_marts.ledger.form101 import build_form101
from ledger_marts.queries import form101, turnover
from ledger_marts.reports.activity import estimate_busiest_accounts
from ledger_marts.reports.filing import prepare_filing
from ledger_marts.reports.form101 import round_to_thousands
from ledger_marts.sources.tables import CHART, FILING_RULES, FORM101, FORM101_AMOUNTS
from tests import small_bank
from tests.helpers import assert_rows, create_df, collect_rows, select


@pytest.fixture(params=["bank_extract", "awkward_extract"])
def extract(request) -> str:
    return request.getfixturevalue(request.param)


def assert_adds_up(side: str, amounts: tuple) -> None:
    opening, debit, credit, closing = measures = [
        amounts[i : i + 3] for i in range(0, 12, 3)
    ]
    assert all(local + foreign == total for local, foreign, total in measures)
    sign = 1 if side == "A" else -1
    assert all(
        closing[i] == opening[i] + sign * (debit[i] - credit[i]) for i in range(3)
    )


def assert_rounded(rounded_rows: list[tuple], exact_rows: list[tuple]) -> None:
    exact_by_key = {row[:4]: row[4:] for row in exact_rows}
    assert Counter(row[:4] for row in rounded_rows) == Counter(exact_by_key.keys())
    for row in rounded_rows:
        assert all(
            abs(r * 1000 - e) < 1000
            for r, e in zip(row[4:], exact_by_key[row[:4]], strict=True)
        )
        assert_adds_up(row[3], row[4:])


def test_form101_in_thousands_reconciles(spark, extract):
    rounded_rows = collect_rows(form101.form101_in_thousands(spark, extract))
    assert_rounded(rounded_rows, select(extract, "SELECT * FROM form101"))


def test_rounding_handles_ties_and_exact_thousands(spark):
    random_choice, rows = random.Random(5).choice, []
    edge_amounts = [
        Decimal(text)
        for text in ("0", "500", "-500", "999.99", "-0.01", "3000", "1400.25")
    ]
    for ledger_account in range(500):
        side = random_choice("AL")
        opening, debit, credit = (
            [random_choice(edge_amounts), random_choice(edge_amounts)] for _ in range(3)
        )
        closing = [
            opening[i] + (debit[i] - credit[i]) * (1 if side == "A" else -1)
            for i in (0, 1)
        ]
        amounts = [
            amount
            for pair in (opening, debit, credit, closing)
            for amount in (*pair, sum(pair))
        ]
        rows.append((None, None, str(ledger_account), side, *amounts))
    assert_rounded(
        collect_rows(round_to_thousands(create_df(spark, FORM101.columns, rows))), rows
    )


def test_filing_is_complete_and_reconciles_by_row_and_column(spark, extract):
    filing_rows = form101.form101_regulatory_filing(spark, extract).collect()
    account_rows = [row for row in filing_rows if row.line_type == "account"]
    report_rows = [tuple(row[name] for name in FORM101.columns) for row in account_rows]
    assert_rounded(report_rows, select(extract, "SELECT * FROM form101"))
    for total in (row for row in filing_rows if row.line_type != "account"):
        detail_rows = [
            row
            for row in account_rows
            if (row.period_start, row.side) == (total.period_start, total.side)
            and (total.line_type == "balance_total" or row.chapter == total.chapter)
        ]
        assert all(row.line_no < total.line_no for row in detail_rows)
        assert all(
            total[name] == sum(row[name] for row in detail_rows)
            for name in FORM101_AMOUNTS
        )


def test_filing_is_accepted_only_without_findings(spark):
    chart_df = create_df(
        spark, CHART.columns, [("4", None), ("40101", "4"), ("40102", "4")]
    )

    def get_findings(
        books,
        rules=(("40101", "K1", "A", False, "1500.00", "1500.00"), ("40102", "K2")),
    ):
        report_df = build_form101(books, small_bank.PERIOD)
        filing_df = prepare_filing(
            report_df, chart_df, create_df(spark, FILING_RULES.columns, rules)
        )
        return filing_df.select("ledger_account", "findings", "accepted").distinct()

    accounts = [(8, "", "40101", "A", 1), (9, "", "40102", "L", 1)]
    valid_books = small_bank.make_books(
        spark, [("1998-01-01", 8, 9, "1500.00")], accounts
    )
    assert_rows(
        get_findings(valid_books),
        [(code, None, True) for code in ("40101", "40102", None)],
    )

    foreign_currency_books = small_bank.make_books(
        spark,
        [("1998-01-01", 8, 9, "1500.00")],
        [(8, "", "40101", "A", 2), accounts[1]],
    )
    assert_rows(
        get_findings(
            foreign_currency_books,
            [
                ("40101", "K1", "L", False, "1500.01"),
                ("40102", None, None, None, None, "0"),
            ],
        ),
        [
            ("40101", "wrong_side,foreign_not_allowed,below_minimum", False),
            ("40102", "no_chapter,above_maximum", False),
            (None, None, False),
        ],
    )

    invalid_books = small_bank.make_books(
        spark, [("1998-01-01", 7, 8, "5.00")], [(8, "", "99999", "A", 1)]
    )
    assert_rows(
        get_findings(invalid_books),
        [
            ("99999", "not_in_chart,negative_balance", False),
            (None, None, False),
            (None, "turnover_unbalanced,closing_unbalanced", False),
        ],
    )


def test_quantiles_are_within_rank_error_bound(spark, extract):
    amounts_by_group = defaultdict(list)
    for month, ledger_account, amount in select(
        extract,
        """SELECT CAST(date_trunc('month', posting_date) AS DATE), ledger_account, amount
           FROM counted LEFT JOIN md_account_d ON account_id = debit_account_id WHERE amount > 0""",
    ):
        amounts_by_group[month, ledger_account].append(float(amount))
    estimates = collect_rows(turnover.approx_amount_quantiles(spark, extract))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(v) for key, v in amounts_by_group.items()
    }
    for month, ledger_account, size, *quantiles in estimates:
        amounts = sorted(amounts_by_group[month, ledger_account])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * size)
            max_rank = math.ceil((probability + 0.005) * size + 1)
            assert (
                amounts[max(min_rank, 1) - 1]
                <= value
                <= amounts[min(max_rank, size) - 1]
            )


def test_busiest_accounts_include_heavy_hitters_and_exclude_low_activity(
    spark, extract
):
    exact_counts = select(
        extract,
        """SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month, account_id, count(*),
                  sum(count(*)) OVER (PARTITION BY month) FROM legs GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(turnover.approx_busiest_accounts(spark, extract))
    }
    for month, account_id, leg_count, monthly_total in exact_counts:
        if (month, account_id) in estimates:
            estimate, reported_total = estimates.pop((month, account_id))
            assert reported_total == monthly_total and leg_count * 1000 >= monthly_total
            assert abs(estimate - leg_count) <= max(1, 0.0005 * monthly_total)
        else:
            assert leg_count * 500 < monthly_total
    assert not estimates


def test_sketch_error_bound_holds_when_cardinality_exceeds_capacity(spark):
    postings_df = spark.range(300_000, numPartitions=8).selectExpr(
        "DATE '2024-01-01' AS posting_date",
        "bigint(sqrt(id)) AS debit_account_id",
        "1000 + id % 90000 AS credit_account_id",
        "1.00 AS amount",
        "NULL AS entered_at",
    )
    exact_counts = Counter(math.isqrt(i) for i in range(300_000))
    estimates = dict(
        collect_rows(
            estimate_busiest_accounts(postings_df, share=0.0015).select(
                "account_id", "legs"
            )
        )
    )
    assert {
        account_id for account_id, leg_count in exact_counts.items() if leg_count >= 900
    } <= set(estimates)
    errors = [
        estimate - exact_counts[account_id]
        for account_id, estimate in estimates.items()
    ]
    assert min(errors) >= 0 and 0 < max(errors) <= 900 / 5
