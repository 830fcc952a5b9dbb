from collections import Counter

import pytest

from ledger_marts.llm.line_dedup import strip_boilerplate
from tests.helpers import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    physical_plan,
    prose,
    with_clashing_columns,
)

LONG_TEXT = "\n".join(prose(i, 6) for i in range(20_000))
# (input, expected) text for each page of host "a". A line on exactly half of the pages is kept.
PAGES = [
    ("Menu\none\n\nhalf", "one\n\nhalf"),
    ("  Menu\r\ntwo\r\n\nhalf", "two\r\n\nhalf"),
    ("half\nown\nown\nown\nown\nown\n\nMenu", "half\nown\nown\nown\nown\nown\n"),
    (f"{LONG_TEXT}\n\nhalf\nMenu", f"{LONG_TEXT}\n\nhalf"),
    ("Menu", ""),
    ("Menu", ""),
    ("", ""),
    (None, None),
]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_removes_only_lines_repeated_across_host_pages(spark, setting, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    unchanged_rows = [(7, "Menu", "small")] * 2 + [(None, "Menu", None)] * 5
    docs_df = create_documents_df(
        spark, [(1, text, "a") for text, _ in PAGES] + unchanged_rows
    )
    stripped_df = strip_boilerplate(with_clashing_columns(docs_df), max_ratio=0.5)
    actual = collect_rows(
        stripped_df.select("document.doc_id", "text", "document.source", "n_dropped")
    )
    expected = [(1, cleaned, "a", int(cleaned != text)) for text, cleaned in PAGES]
    assert Counter(actual) == Counter(expected + [(*row, 0) for row in unchanged_rows])


def test_removes_only_shared_lines_from_long_pages(spark):
    docs_df = create_documents_df(
        spark, [(i, f"{LONG_TEXT}\nown {i}", "a") for i in range(3)]
    )
    actual = collect_rows(strip_boilerplate(docs_df).select("text"))
    assert sorted(actual) == [(f"own {i}",) for i in range(3)]


def test_texts_are_not_shuffled(spark):
    plan = physical_plan(
        strip_boilerplate(create_documents_df(spark, [(1, "a\nb", "a")] * 5))
    )
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(create_documents_df(spark, [])).count() == 0
