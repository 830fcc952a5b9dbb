from collections import Counter
from random import Random

from ledger_marts.llm.quality import (
    assess_quality,
    filter_by_quality,
    compute_text_signals,
)
from ledger_marts.llm.queries import quality_verdicts
from ledger_marts.llm.specification import get_query_sql
from tests.helpers import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    evaluate_expression,
    physical_plan,
    prose,
    with_clashing_columns,
    split_words,
    write_documents,
)


def plain_signals(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_signals_match_reference_implementation(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "é# "], [9, 3, 3, 1], k=n))
        for n in range(80)
    ]
    ngram = prose(0, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        ngram,
        ngram,
        f"{ngram} x {ngram}",
        "a\n \n \na\r\na",
    ]
    texts.append(f"{ngram}\n{prose(1, 200_000)}\n{ngram}")
    assert evaluate_expression(spark, texts, compute_text_signals("text")) == list(
        map(plain_signals, texts)
    )


def make_host_pages(**page_counts: tuple[int, int]) -> list[tuple]:
    """Build document rows from (valid, too short) page counts for each host."""
    page_specs = [
        (host, num_words)
        for host, (num_valid, num_short) in page_counts.items()
        for num_words in [30] * num_valid + [5] * num_short
    ]
    return [
        (i, prose(i, num_words), host) for i, (host, num_words) in enumerate(page_specs)
    ]


def test_rejects_content_farm_but_not_host_with_small_sample(spark, tmp_path):
    rows = make_host_pages(
        a=(90, 10), b=(95, 5), c=(85, 15), d=(90, 10), farm=(8, 72), unlucky=(1, 3)
    )
    rows += [
        (1000, prose(1000, 30), None),
        (1001, None, None),
        (1002, "x| " * 5 + prose(2, 15), "a"),
    ]
    folder = write_documents(tmp_path, rows)
    assert_matches_sql(
        quality_verdicts(spark, folder), folder, get_query_sql("quality_verdicts")
    )

    results = assess_quality(
        create_documents_df(spark, rows), carry=("source",)
    ).collect()
    assert {row.document.source for row in results if row.host_rejected} == {"farm"}
    rates = {row.document.source: row.host_failure_rate for row in results}
    assert (
        rates["a"] < rates["unlucky"] < 0.65
        and rates["farm"] > 0.85
        and rates[None] is None
    )
    pass_counts = Counter(row.document.source for row in results if row.kept)
    assert pass_counts == {"a": 91, "b": 95, "c": 85, "d": 90, "unlucky": 1, None: 1}


def test_filter_handles_edge_cases_and_preserves_schema_without_broadcast(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    valid_rows = [
        (None, prose(1, 20), "a"),
        (1, prose(2, 40), "a"),
        (1, prose(2, 40), "a"),
    ]
    invalid_rows = [
        (2, prose(3, 19), "a"),
        (3, "&& ".join(prose(4, 40).split()), None),
        (None, None, None),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, valid_rows + invalid_rows)
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row[:4] for row in collect_rows(filtered_df)) == Counter(
        (*row, "document") for row in valid_rows
    )


def test_filter_plan_evaluates_udf_once_without_shuffling_text(spark):
    plan = physical_plan(
        filter_by_quality(create_documents_df(spark, make_host_pages(a=(3, 1))))
    )
    assert (
        plan.count("ArrowEvalPython") == 1 and "Exchange hashpartitioning" not in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_documents_df(spark, [])).count() == 0
