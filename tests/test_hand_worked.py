"""Tests for reports and controls on small synthetic inputs with hand-calculated results."""

from datetime import date
from decimal import Decimal

from ledger_marts.controls.deliveries import summarize_posting_files, summarize_rejects
from ledger_marts.controls.integrity import reconcile_balances
from ledger_marts.controls.load_log import get_step_attempts, summarize_step_reliability
from ledger_marts.controls.postings import (
    compute_entry_lag,
    match_reversals,
    monetary_unit_sample,
)
from ledger_marts.ledger.accounts import build_attribute_history
from ledger_marts.reports.balances import accrue_interest, age_assets
from ledger_marts.reports.network import trace_unregistered_funds
from ledger_marts.reports.revaluation import revalue
from ledger_marts.sources import tables
from ledger_marts.sources.feeds import ACCOUNT_FEED, POSTING_FEED
from tests import small_bank
from tests.helpers import assert_rows, create_df


def make_timestamp(hh_mm: str, day: int = 1) -> str:
    return f"1998-01-{day:02d} {hh_mm}:00"


def test_interest_compounds_on_rounded_cents(spark):
    # Account 3 accrues on 70.00, 77.00 and 64.50 + 14.70. Account 4 accrues 0.70, 0.77 and 0.847.
    accrued_df = accrue_interest(
        small_bank.make_books(spark), small_bank.PERIOD, Decimal("0.1")
    )
    assert_rows(
        accrued_df,
        [(3, "1998-01-01", "22.62", "87.12"), (4, "1998-01-01", "2.32", "9.32")],
    )


def test_asset_aging_applies_repayments_fifo(spark):
    loan_postings = [
        ("1998-01-10", 1, 3, "30.00"),
        ("1998-02-20", 1, 3, "20.00"),
        ("1998-03-01", 1, 3, "5.00"),
    ]
    books = small_bank.make_books(
        spark, [*loan_postings, ("1998-03-30", 3, 1, "110.00")]
    )
    assert_rows(
        age_assets(books, date(1998, 3, 31)),
        [(1, "45.00", "5.00", "20.00", "20.00", "0.00")],
    )


def test_reconciliation_classifies_matches_timing_differences_and_breaks(spark):
    postings = [
        ("1998-01-01", 1, 3, "10.00", make_timestamp("09:00")),
        ("1998-01-02", 1, 3, "4.00", make_timestamp("09:00", 3)),
    ]
    reported_balances = [
        ("1998-01-01", 1, "110.00"),
        ("1998-01-02", 3, "60.00"),
        ("1998-01-03", 1, "110.00"),
    ]
    snapshots_df = create_df(
        spark, tables.SNAPSHOTS.columns, small_bank.SNAPSHOTS + reported_balances
    )
    books = small_bank.make_books(spark, postings).with_table(
        tables.SNAPSHOTS, snapshots_df
    )
    assert_rows(
        reconcile_balances(books, small_bank.PERIOD),
        [
            (*reported_balances[0], "110.00", "0.00", "0.00", "match"),
            (*reported_balances[1], "64.00", "-4.00", "4.00", "timing"),
            (*reported_balances[2], "114.00", "-4.00", "0.00", "break"),
        ],
    )


def test_reversal_matches_latest_open_posting(spark):
    amounts_by_time = {
        "09:00": "5.00",
        "10:00": "5.00",
        "11:00": "-5.00",
        "12:00": "-5.00",
        "13:00": "-5.00",
    }
    postings = [
        ("1998-01-01", 1, 3, amount, make_timestamp(hh_mm))
        for hh_mm, amount in amounts_by_time.items()
    ]
    matched_df = match_reversals(small_bank.make_books(spark, postings).postings)
    assert_rows(
        matched_df.select("entered_at", "original_entered_at"),
        [
            (make_timestamp("11:00"), make_timestamp("10:00")),
            (make_timestamp("12:00"), make_timestamp("09:00")),
            (make_timestamp("13:00"), None),
        ],
    )


def test_funds_are_traced_only_forward_in_time(spark):
    accounts = [(account_id, "", "40102", "L", 1) for account_id in (1, 2, 3, 4)]
    transfers = [
        (99, 1, "10:00"),
        (1, 2, "11:00"),
        (99, 2, "15:00"),
        (2, 3, "12:00"),
        (1, 4, "10:00"),
    ]
    postings = [
        ("1998-01-01", payer, payee, "1.00", make_timestamp(hh_mm))
        for payer, payee, hh_mm in transfers
    ]
    books = small_bank.make_books(spark, postings, accounts)
    assert_rows(
        trace_unregistered_funds(books.postings, books.accounts, max_hops=3),
        [
            (1, 1, make_timestamp("10:00")),
            (2, 1, make_timestamp("11:00")),
            (3, 3, make_timestamp("12:00")),
        ],
    )


def test_monetary_unit_sample_selects_at_fixed_interval(spark):
    amounts = ["60.00", "39.99", "0.01", "-250.00", "49.00"]
    postings = [
        ("1998-01-01", 1, 3, amount, make_timestamp(f"1{i}:00"))
        for i, amount in enumerate(amounts)
    ]
    sample_df = monetary_unit_sample(
        small_bank.make_books(spark, postings).postings, 100
    )
    expected = [("0.01", "100.00", 1), ("-250.00", "350.00", 2)]
    assert_rows(sample_df.select("amount", "cumulative", "hits"), expected)


def test_entry_lag_tracks_completeness_after_month_end(spark):
    entries = [
        ("7.00", "01-05"),
        ("1.00", "01-31"),
        ("-2.00", "02-01"),
        ("4.00", "02-10"),
    ]
    postings = [
        ("1998-01-05", 1, 3, amount, f"1998-{day} 09:00:00") for amount, day in entries
    ]
    assert_rows(
        compute_entry_lag(small_bank.make_books(spark, postings).postings).drop(
            "period_start"
        ),
        [
            (0, 2, "8.00", 0.5, "6.00"),
            (1, 1, "2.00", 0.75, "4.00"),
            (10, 1, "4.00", 1.0, "0.00"),
        ],
    )


def test_attribute_history_ignores_unchanged_and_out_of_order_records(spark):
    original = small_bank.ACCOUNTS[0]
    updated = (1, "till", "40109", "A", 1)
    changes = [
        (1, "1998-01-02", *original),
        (3, "1998-01-05", *updated),
        (2, "1998-01-07", *original),
    ]
    accounts_df = create_df(spark, tables.ACCOUNTS.columns, [original])
    assert_rows(
        build_attribute_history(
            accounts_df,
            create_df(spark, ACCOUNT_FEED.columns, changes),
            date(1998, 1, 1),
        ),
        [(*original, "1998-01-01", "1998-01-04"), (*updated, "1998-01-05", None)],
    )


def test_step_attempts_and_reliability_summary(spark):
    events = [
        ("a", "STARTED", "09:00"),
        ("a", "FAILED", "09:01"),
        ("a", "STARTED", "09:05"),
    ]
    events += [
        ("a", "SUCCEEDED", "09:07"),
        ("b", "STARTED", "10:00"),
        ("c", "FAILED", "11:00"),
    ]
    log_rows = [
        (run_id, "load", None, status, make_timestamp(hh_mm))
        for run_id, status, hh_mm in events
    ]
    attempts_df = get_step_attempts(
        create_df(spark, tables.ETL_LOG.columns, log_rows * 2)
    )
    assert_rows(
        attempts_df.select(
            "run_id", "attempt", "outcome", "duration_ms", "needs_restart"
        ),
        [
            ("a", 1, "FAILED", 60_000, False),
            ("a", 2, "SUCCEEDED", 120_000, False),
            ("b", 1, "UNFINISHED", None, True),
        ],
    )
    assert_rows(
        summarize_step_reliability(attempts_df),
        [("1998-01-01", "load", 3, 1, 1, 1, 1, 120_000, 120_000)],
    )


def test_posting_file_and_reject_summaries(spark):
    valid_lines = ["1998-01-01,1,2,3.00,", "1998-01-04,1,2,-1.00,"]
    lines_by_file = {
        "a": [POSTING_FEED.header, *valid_lines, "1998-01-01,1,2,n/a,"],
        "b": ["a;b"],
    }
    rows = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]
    lines_df = create_df(
        spark, {"file_name": "string", "line_no": "bigint", "line_text": "string"}, rows
    )
    assert_rows(
        summarize_posting_files(lines_df),
        [
            ("a", True, 2, 1, "1998-01-01", "1998-01-04", "2.00"),
            ("b", False, 0, 1, None, None, "0.00"),
        ],
    )
    assert_rows(
        summarize_rejects({POSTING_FEED: POSTING_FEED.parse_lines(lines_df)}),
        [("ds.ft_posting_f", "amount", 1, 0.25), ("ds.ft_posting_f", "shape", 1, 0.25)],
    )


def test_fx_rate_increase_yields_asset_gain_and_liability_loss(spark):
    accounts = [
        (1, "", "a", "A", 2),
        (2, "", "l", "L", 2),
        (3, "", "tiny", "A", 3),
        (4, "", "a", "A", 1),
    ]
    opening_balances = [
        ("1997-12-31", 1, "100.00"),
        ("1997-12-31", 2, "10.00"),
        ("1997-12-31", 3, "0.01"),
    ]
    legs = [
        ("1998-01-02", 1, "D", "21.00", "10.00"),
        ("1998-01-02", 1, "D", None, "9.00"),
    ]
    # 0.01 * 0.499999 is just under half a cent; double rounding would wrongly give 0.01.
    rates = [
        (2, "1997-12-30", "2"),
        (2, "1998-01-03", "2.5"),
        (3, "1998-01-01", "0.499999"),
    ]
    books = (
        small_bank.make_books(spark, accounts=accounts)
        .with_table(
            tables.CURRENCY_SNAPSHOTS,
            create_df(spark, tables.CURRENCY_SNAPSHOTS.columns, opening_balances),
        )
        .with_table(
            tables.CURRENCY_LEGS, create_df(spark, tables.CURRENCY_LEGS.columns, legs)
        )
    )
    assert_rows(
        revalue(
            books, create_df(spark, tables.RATES.columns, rates), small_bank.PERIOD
        ).drop("period_start"),
        [
            ("a", "A", 2, "2.500000", "110.00", "200.00", "21.00", "275.00", "54.00"),
            ("l", "L", 2, "2.500000", "10.00", "20.00", "0.00", "25.00", "-5.00"),
            ("tiny", "A", 3, "0.499999", "0.01", None, "0.00", "0.00", None),
        ],
    )
