"""Tests for the corpus pipeline. The email address in the test documents is fake."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from ledger_marts.sources.folders import materialize
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    prose,
    with_clashing_columns,
    write_documents,
)
from tests.llm.test_packing import assert_gapless, reference_token_ids


def test_pipeline_applies_stages_in_order(spark, tmp_path):
    boilerplate = prose(100, 60)
    article = prose(101, 120)
    expected = {i: prose(i, 40) for i in range(10)} | {
        10: article,
        11: f"{prose(102, 30)} [EMAIL]",
    }
    expected[12] = prose(103, 20_000)
    rows = [
        (i, f"{boilerplate}\n{text.replace('[EMAIL]', 'a@example.org')}", "a")
        for i, text in expected.items()
    ]
    # Document 20 is a near-duplicate of document 10 only after the boilerplate is removed.
    rows += [
        (20, replace_random_words(article, 1, 1), "b"),
        (21, "too short", "b"),
        (22, None, None),
        rows[0],
    ]

    pieces = sorted(run(spark, write_documents(tmp_path, rows)).collect())
    ids_by_doc = {}
    for piece in pieces:
        ids_by_doc[piece.doc_id] = ids_by_doc.get(piece.doc_id, b"") + piece.ids
    assert ids_by_doc == dict(
        zip(expected, reference_token_ids(list(expected.values())), strict=True)
    )
    assert_gapless(pieces, 2048)


LONG_TEXT = prose(1, 30_000)
EDGE_CASE_ROWS = [(i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
VALID_ROWS = [(None, prose(2, 30), None), (10, LONG_TEXT, "a"), (10, LONG_TEXT, "a")]
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": VALID_ROWS,
    "line_dedup": EDGE_CASE_ROWS + VALID_ROWS,
    "jaccard_join": EDGE_CASE_ROWS + VALID_ROWS[:2],
    "personal_data": EDGE_CASE_ROWS + VALID_ROWS,
}


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS + VALID_ROWS).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    docs_df = with_clashing_columns(docs_df)
    result_df = materialize(stage(spark, docs_df, ""))
    if name in EXPECTED_ROWS_BY_STAGE:
        assert result_df.dtypes == docs_df.dtypes
        assert Counter(row[:3] for row in collect_rows(result_df)) == Counter(
            EXPECTED_ROWS_BY_STAGE[name]
        )
    else:
        assert result_df.filter("start = 0").count() == docs_df.count()
    assert stage(spark, docs_df.limit(0), "").collect() == []
