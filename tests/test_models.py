"""Tests for the models, with predictions evaluated on held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledger_marts.models.anomalies import score_postings
from ledger_marts.models.categories import predict_categories, train_category_model
from ledger_marts.models.dormancy import predict_dormancy_risk
from ledger_marts.models.forecast import forecast_debits
from ledger_marts.queries import models
from ledger_marts.queries.defaults import open_books
from ledger_marts.sources.tables import ACCOUNTS, POSTINGS
from tests import small_bank
from tests.helpers import collect_row_counts, create_df, collect_rows, select


def test_category_model_is_accurate_on_held_out_postings(spark, bank_extract):
    rows = collect_rows(models.posting_category_model(spark, bank_extract))
    holdout_rows = select(
        bank_extract, "FROM ft_posting_f WHERE posting_date >= DATE '2024-03-01'"
    )
    assert Counter(row[:-1] for row in rows) == Counter(holdout_rows)
    assert np.mean([row[-2] == row[-1] for row in rows if row[-2] is not None]) >= 0.85


def test_category_prediction_has_no_label_leakage(spark, awkward_extract):
    books = open_books(spark, awkward_extract)
    model = train_category_model(books.postings, books.accounts)
    labelled_df, masked_df = (
        predict_categories(model, postings_df, books.accounts).drop("category")
        for postings_df in (
            books.postings,
            books.postings.withColumn("category", F.lit("other")),
        )
    )
    assert collect_row_counts(labelled_df) == collect_row_counts(masked_df)
    assert {row[-1] for row in collect_rows(masked_df)} <= {"", "fee", "loan"}


def test_forecast_outperforms_ledger_account_mean_baseline(spark, bank_extract):
    debits_sql = """FROM counted JOIN md_account_d ON account_id = debit_account_id
                WHERE ledger_account IS NOT NULL"""
    training_filter = "posting_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-17'"
    mean_sql = f"SELECT ledger_account, sum(amount) / 77 {debits_sql} AND {training_filter} GROUP BY ALL"
    daily_sql = (
        f"SELECT ledger_account, posting_date, sum(amount) {debits_sql} GROUP BY ALL"
    )
    means = dict(select(bank_extract, mean_sql))
    actual_debits = {row[:2]: row[2] for row in select(bank_extract, daily_sql)}
    rows = collect_rows(models.ledger_turnover_forecast(spark, bank_extract))
    assert Counter(row[0] for row in rows) == dict.fromkeys(means, 14)
    assert all(row[2] == actual_debits.get(row[:2], 0) and row[3] >= 0 for row in rows)
    total_abs_error = sum(
        abs(float(debit) - forecast) for _, _, debit, forecast in rows
    )
    assert total_abs_error <= 0.9 * sum(
        abs(float(debit) - means[ledger]) for ledger, _, debit, _ in rows
    )


def test_forecast_ignores_postings_outside_training_period(spark, awkward_extract):
    books = open_books(spark, awkward_extract)
    training_period = models.FORECAST_TRAINING
    full_history_df, training_only_df = (
        forecast_debits(postings_df, books.accounts, training_period).drop(
            "actual_debit"
        )
        for postings_df in (
            books.postings,
            books.postings.filter(training_period.covers("posting_date")),
        )
    )
    assert collect_row_counts(full_history_df) == collect_row_counts(training_only_df)


@pytest.mark.parametrize("extract", ["bank_extract", "awkward_extract"])
def test_segments_have_low_within_cluster_variance(spark, request, extract):
    extract_dir = request.getfixturevalue(extract)
    actual = np.array(sorted(collect_rows(models.account_segments(spark, extract_dir))))
    expected_features = select(
        extract_dir,
        """SELECT account_id, count(*), count(DISTINCT counterparty_id),
                  median(CAST(abs(amount) AS DOUBLE)), avg(IF(leg = 'D', 1, 0))
           FROM legs GROUP BY 1""",
    )
    np.testing.assert_allclose(actual[:, :5], sorted(expected_features), rtol=1e-12)
    features = np.column_stack([np.log1p(actual[:, 1:4]), actual[:, 4]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids, assignments = np.unique(actual[:, 5], return_inverse=True)
    centroids = np.array(
        [features[assignments == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(6))
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_dormancy_risk_meets_auc_threshold_without_temporal_leakage(
    spark, bank_extract
):
    rows = collect_rows(models.dormancy_risk_model(spark, bank_extract))
    expected_labels = select(
        bank_extract,
        """SELECT account_id, NOT bool_or(on_date BETWEEN DATE '2024-03-02' AND DATE '2024-03-31')
           FROM turnover GROUP BY 1
           HAVING bool_or(on_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-01')""",
    )
    assert sorted(row[:2] for row in rows) == sorted(expected_labels)
    dormant_scores, active_scores = (
        np.array([r[2] for r in rows if r[1] == label]) for label in (True, False)
    )
    assert (np.sign(dormant_scores[:, None] - active_scores).mean() + 1) / 2 >= 0.8

    books = open_books(spark, bank_extract)
    as_of = models.DORMANCY_AS_OF
    history_df = books.postings.filter(F.col("posting_date") <= as_of)
    as_of_risk_df = predict_dormancy_risk(history_df, books.accounts, as_of).drop(
        "went_dormant"
    )
    assert dict(collect_rows(as_of_risk_df)) == {row[0]: row[2] for row in rows}


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    # Synthetic data: normal postings plus one anomaly per feature.
    baseline = ("2024-01-10", 1, 3, "10.00", "2024-01-10 11:00:00")
    normal_rows = [(*baseline, f"Invoice {number}") for number in range(200)]
    anomalies = [
        ("2024-01-10", 1, 2, "10.00", baseline[4], "invoice 1", "ledger_pair"),
        ("2024-01-10", 1, 3, "9000000.00", baseline[4], "invoice 1", "amount"),
        (*baseline[:4], "2024-01-10 03:00:00", "invoice 1", "hour"),
        (*baseline[:4], "2024-03-13 11:00:00", "invoice 1", "lateness"),
        (*baseline, "do not ask", "wording"),
    ]
    postings_df = create_df(spark, POSTINGS.columns, [*normal_rows, *anomalies])
    scored_rows = score_postings(
        postings_df, small_bank.make_books(spark).accounts
    ).collect()
    assert all(row.main_reason == row.category for row in scored_rows)
    assert all((row.score > 5) == (row.category is not None) for row in scored_rows)


def test_large_posting_between_unused_ledger_accounts_ranks_first(spark):
    accounts = [
        *small_bank.ACCOUNTS,
        (8, "", "70001", "A", 1),
        (9, "", "70002", "L", 1),
    ]
    normal_rows = [("2024-01-10", 1, 3, "10.00", "2024-01-10 11:00:00")] * 200
    books = small_bank.make_books(
        spark,
        [*normal_rows, ("2024-01-10", 8, 9, "9000000000.00", normal_rows[0][4])],
        accounts,
    )
    (anomaly,) = (
        score_postings(books.postings, books.accounts).filter("score > 0").collect()
    )
    assert anomaly.debit_account_id == 8
    assert (
        min(
            anomaly.ledger_surprise,
            anomaly.ledger_pair_surprise,
            anomaly.amount_surprise,
        )
        > 5
    )


def test_injected_anomalies_rank_near_top_of_realistic_journal(spark, bank_extract):
    # Synthetic data: two new accounts and three postings that should be flagged for audit.
    books = open_books(spark, bank_extract)
    pair_counts_df = books.postings.groupBy(
        "debit_account_id", "credit_account_id"
    ).count()
    debit_id, credit_id, _ = pair_counts_df.sort(
        F.desc("count"), *pair_counts_df.columns
    ).first()
    new_accounts_df = create_df(
        spark, ACCOUNTS.columns, [(-8, "", "99998", "A", 1), (-9, "", "99999", "L", 1)]
    )
    anomalies = [
        ("2024-01-10", -8, -9, "9000000000.00", "2024-01-10 11:00:00", None, "planted"),
        (
            "2024-01-10",
            debit_id,
            -9,
            "70000000.00",
            "2024-01-10 11:00:00",
            "do not ask",
            "planted",
        ),
        (
            "2024-01-10",
            debit_id,
            credit_id,
            "-5000000.00",
            "2024-06-04 03:00:00",
            "as agreed",
            "planted",
        ),
    ]
    journal_df = books.postings.union(create_df(spark, POSTINGS.columns, anomalies))
    scored_df = score_postings(journal_df, books.accounts.union(new_accounts_df))
    top_scored_df = scored_df.sort(F.desc("score")).limit(journal_df.count() // 500)
    assert top_scored_df.filter("category = 'planted'").count() == len(anomalies)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_every_posting_is_scored(spark, awkward_extract, setting, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    scored_df = models.unusual_posting_scores(spark, awkward_extract).filter(
        "score >= 0"
    )
    postings_df = open_books(spark, awkward_extract).postings
    assert collect_row_counts(
        scored_df.select(*POSTINGS.columns)
    ) == collect_row_counts(postings_df)


@pytest.mark.parametrize(
    "query",
    [
        models.posting_category_model,
        models.ledger_turnover_forecast,
        models.account_segments,
        models.dormancy_risk_model,
        models.unusual_posting_scores,
    ],
)
def test_empty_journal_returns_empty_result(spark, empty_extract, query):
    assert not query(spark, empty_extract).collect()
