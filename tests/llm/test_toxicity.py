"""Tests for the toxicity classifier. Made-up words stand in for toxic terms."""

import os
import zlib

import pyarrow.parquet as pq
import pytest

from ledger_marts.llm.queries import read_table, toxicity_scores
from ledger_marts.llm.toxicity import train_toxicity
from tests.helpers import arrow_table, create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    evaluate_expression,
    prose,
    with_clashing_columns,
    write_documents,
)

LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}
DOCS = [(i, prose(i, 30) + " you zzyxwit" * (i % 4 == 0)) for i in range(200)]
TRUE_LABELS = [(i, int(i % 4 == 0)) for i in range(200)]


def test_held_out_precision_and_recall_meet_thresholds(spark):
    corpus_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = toxicity_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    agg_exprs = "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    true_positives, predicted_positives, actual_positives = (
        scored_df.filter("held_out").selectExpr(*agg_exprs).first()
    )
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.85
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {i for i, _ in DOCS if zlib.crc32(str(i).encode()) % 5 == 0}
    labels = [(i, toxic if i in held_out_ids else 0) for i, toxic in TRUE_LABELS]
    pq.write_table(arrow_table(LABEL_COLUMNS, labels), tmp_path / "labels.parquet")
    scored_rows = collect_rows(toxicity_scores(spark, write_documents(tmp_path, DOCS)))
    assert {row[0] for row in scored_rows if row[1]} == held_out_ids
    assert len({row[2:] for row in scored_rows}) == 1 and len(scored_rows) == len(DOCS)


def test_training_and_scoring_handle_edge_cases(spark):
    docs_df = create_documents_df(
        spark, [*DOCS, *DOCS[:9], (None, "x"), (300, None), (301, ""), (302, "y")]
    )
    labels_df = create_df(
        spark,
        LABEL_COLUMNS,
        [*TRUE_LABELS, *TRUE_LABELS[:9], (None, 1), (300, 0), (301, 0), (302, None)],
    )
    model = train_toxicity(
        with_clashing_columns(docs_df), with_clashing_columns(labels_df), max_rows=150
    )
    long_text = prose(999, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{prose(998, 30)}\nYOU ZZYXWITS",
        long_text + " you zzyxwit" * 9000,
    ]
    scores = evaluate_expression(spark, texts, model.score("text"))
    assert scores[0] == scores[1] and 0 < max(scores[:-2]) < 0.5 < min(scores[-2:]) <= 1


def test_empty_training_data_yields_constant_model(spark):
    model = train_toxicity(
        create_documents_df(spark, []), create_df(spark, LABEL_COLUMNS, [])
    )
    assert evaluate_expression(
        spark, [None, "text"], model.score("text")
    ) == pytest.approx([1 / 3] * 2)
    assert evaluate_expression(spark, [], model.score("text")) == []
