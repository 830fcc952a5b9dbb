"""Tests for the generic operators against brute-force results on skewed synthetic data with duplicates."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledger_marts.operators import graph
from ledger_marts.operators.compare import count_differences
from ledger_marts.operators.hierarchy import find_ancestors
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.operators.running import exact_median, with_running_aggregates
from ledger_marts.operators.sizing import HotKeys, estimate_num_partitions
from ledger_marts.operators.upsert import upsert
from tests.helpers import collect_row_counts, assert_rows, create_df, collect_rows

NAMED_COLUMNS = {"id": "bigint", "name": "string"}
VERSIONED_COLUMNS = {**NAMED_COLUMNS, "seq": "bigint"}
PAIR_COLUMNS = {"key": "bigint", "value": "bigint"}
EDGE_COLUMNS = {"src": "bigint", "dst": "bigint", "weight": "bigint"}


@pytest.fixture
def nothing_is_small(setting):
    """Disable automatic broadcast joins to force the plans used for large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def skewed_pairs() -> list[tuple]:
    randrange = random.Random(1).randrange
    uniform_pairs = [(randrange(2, 300), randrange(-9, 9)) for _ in range(700)]
    pairs = (
        uniform_pairs + [(0, randrange(-99, 99)) for _ in range(300)] + [(1, 5)] * 2000
    )
    random.Random(2).shuffle(pairs)
    return pairs


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_upsert_inserts_updates_and_preserves_unmatched_rows(spark):
    target_df = create_df(spark, NAMED_COLUMNS, [(1, "kept"), (2, "old"), (3, "old")])
    batch = [(2, "newest", 9), (2, "older", 1), (2, "as old", 1), (3, None, 2)]
    batch += [(4, "new", 3)] * 2
    result_df = upsert(
        target_df, create_df(spark, VERSIONED_COLUMNS, batch), ["id"], "seq"
    )
    assert_rows(result_df, [(1, "kept"), (2, "newest"), (3, None), (4, "new")])


@pytest.mark.parametrize(("stored", "batch"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_upsert_handles_empty_target_or_batch(spark, stored, batch):
    assert_rows(
        upsert(
            create_df(spark, NAMED_COLUMNS, stored),
            create_df(spark, NAMED_COLUMNS, batch),
            ["id"],
        ),
        [(1, "a")],
    )


@pytest.mark.parametrize(
    ("batch", "order_by", "message"),
    [
        ([(None, "a", 1)], "seq", "null in key"),
        ([(1, "a", 1), (1, None, 1)], "seq", "rows tie"),
        ([(1, "a", 1), (1, "b", 2)], None, "rows tie"),
    ],
)
def test_upsert_rejects_null_keys_and_conflicting_rows(spark, batch, order_by, message):
    with pytest.raises(PySparkException, match=message):
        upsert(
            create_df(spark, NAMED_COLUMNS, []),
            create_df(spark, VERSIONED_COLUMNS, batch),
            ["id"],
            order_by,
        ).collect()


def test_count_differences_handles_duplicates_and_nulls(spark):
    left_df = create_df(spark, NAMED_COLUMNS, [(1, None), (1, None), (2, "same")])
    right_df = create_df(spark, NAMED_COLUMNS, [(1, None), (2, "same"), (3, "")])
    assert_rows(count_differences(left_df, right_df), [(1, None, 2, 1), (3, "", 0, 1)])


def test_detects_only_hot_keys(spark):
    df = create_df(spark, PAIR_COLUMNS, skewed_pairs())
    assert_rows(
        df.filter(HotKeys(df, ["key"]).matches).select("key").distinct(), [(0,), (1,)]
    )
    assert not HotKeys(df.filter("key > 1"), ["key"]).exist
    assert not HotKeys(df.filter("false"), ["key"]).exist


def test_hot_key_threshold_depends_on_rows_per_task_not_overall_share(spark, setting):
    setting("spark.sql.shuffle.partitions", "5000")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "true")
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "IF(id % 2000 = 0, -1, id) AS key"
    )
    for hot_keys in (
        HotKeys(df, ["key"]),
        HotKeys(df.groupBy("key").count(), ["key"], "count"),
    ):
        assert_rows(
            df.filter(hot_keys.matches).select("key", hot_keys.pieces >= 3),
            [(-1, True)] * 100,
        )


def test_partition_estimate_scales_with_input_beyond_shuffle_partitions(spark):
    assert estimate_num_partitions(spark.range(10)) == 4
    assert estimate_num_partitions(spark.range(1 << 34)) == 1024


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, nothing_is_small, how):
    facts_df = create_df(spark, PAIR_COLUMNS, skewed_pairs() + [(None, 1)] * 500)
    lookup_df = create_df(
        spark,
        {"key": "bigint", "name": "string"},
        [(k, f"n{k}") for k in range(1, 200)],
    )
    assert collect_row_counts(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_row_counts(facts_df.join(lookup_df, "key", how))


def test_salted_lookup_distributes_hot_key_across_partitions(spark, nothing_is_small):
    facts_df = create_df(spark, PAIR_COLUMNS, [(1, value) for value in range(2000)])
    joined_df = lookup_join(
        facts_df, create_df(spark, {"key": "bigint"}, [(1,)]), ["key"], "inner"
    )
    assert largest_task_share(joined_df) <= 0.5


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_reference(spark, keys):
    pairs = skewed_pairs() + [(None, 3), (None, -4)] * 200
    expected = []
    state = defaultdict(lambda: (0, None))
    for key, value in sorted(
        pairs, key=lambda pair: (pair[1], pair[0] is not None, pair[0])
    ):
        total, peak = state[key if keys else None]
        if value % 2:
            peak = abs(value) if peak is None else max(peak, abs(value))
        state[key if keys else None] = total + value, peak
        expected.append((key, value, total + value, peak))
    result_df = with_running_aggregates(
        create_df(spark, PAIR_COLUMNS, pairs),
        keys,
        ["value", "key"],
        sums={"total": F.col("value")},
        maxima={"peak": F.expr("IF(value % 2 <> 0, abs(value), NULL)")},
    )
    assert_rows(result_df, expected)


def test_running_aggregates_distribute_duplicates_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "1 AS key", "int(id >= 0) AS value"
    )
    running_counts_df = with_running_aggregates(
        duplicates_df, ["key"], ["value"], {"n": F.lit(1)}
    )
    assert largest_task_share(running_counts_df.filter("n > 0")) <= 0.5


def test_exact_median(spark):
    groups = defaultdict(list)
    for key, value in skewed_pairs():
        groups[key].append(value)
    result_df = exact_median(
        create_df(spark, PAIR_COLUMNS, skewed_pairs()), ["key"], F.col("value")
    )
    assert_rows(
        result_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_finds_ancestors_in_deep_chain_and_cycle(spark):
    parents = [(i, i + 1) for i in range(19)] + [(30, 31), (31, 32), (32, 30)]
    chain_ancestors = [(i, j, j - i) for i in range(19) for j in range(i, 19)]
    cycle_ancestors = [
        (30 + i, 30 + (i + depth) % 3, depth) for i in range(3) for depth in range(3)
    ]
    assert_rows(
        find_ancestors(create_df(spark, PAIR_COLUMNS, parents), "key", "value"),
        chain_ancestors + cycle_ancestors,
    )


def test_finds_connected_components_in_long_chain_and_star(spark, nothing_is_small):
    chain = random.Random(3).sample(range(120), 120)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    expected = [(node, 0) for node in range(1, 120)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_rows(
        graph.find_component_roots(create_df(spark, EDGE_COLUMNS, edges)), expected
    )


def random_graph_with_hub() -> dict[tuple[int, int], int]:
    randrange = random.Random(4).randrange
    edges = {(randrange(25), randrange(30)) for _ in range(150)}
    edges |= {edge for node in range(25) for edge in ((12, node), (node, 12))}
    return {(src, dst): randrange(1, 100) for src, dst in sorted(edges) if src != dst}


def test_three_cycles_match_brute_force(spark, nothing_is_small):
    weights = random_graph_with_hub()
    expected = [
        (a, b, c, min(weights[a, b], weights[b, c], weights[c, a]))
        for a, b, c in permutations(range(30), 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= weights.keys()
    ]
    edges_df = create_df(
        spark, EDGE_COLUMNS, [(*edge, weight) for edge, weight in weights.items()]
    )
    assert_rows(graph.find_three_cycles(edges_df), expected)


def test_page_rank_matches_reference_when_hub_edges_are_split(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_BUNDLE", 5)
    weights = random_graph_with_hub()
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    edges_df = create_df(
        spark, EDGE_COLUMNS, [(*edge, weight) for edge, weight in weights.items()]
    )
    assert dict(collect_rows(graph.page_rank(edges_df, iterations=3))) == pytest.approx(
        scores, rel=1e-9
    )
