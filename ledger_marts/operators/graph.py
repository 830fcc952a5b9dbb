"""Graph algorithms over ``src`` -> ``dst`` edge DataFrames, designed for high-degree nodes."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledger_marts.operators.lookup import lookup_join
from ledger_marts.operators.sizing import HotKeys, estimate_num_partitions
from ledger_marts.sources.folders import materialize, materialize_with_metrics

# A node's outgoing edges are salted into buckets of about this size to spread them across tasks.
EDGES_PER_BUNDLE = 20_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a component of n nodes converges
    in O(log^2 n) iterations regardless of its diameter.
    """
    oriented_edges = edges.selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS root"
    )
    links = oriented_edges.filter("node <> root")
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
        updated_links = (
            next(steps)(links, min_neighbours)
            .groupBy("node", "root")
            .agg(F.expr("max(moved) AS moved"))
        )
        links, metrics = materialize_with_metrics(
            updated_links, moves="count_if(moved)"
        )
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
    return links.drop("moved")


def _large_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    return lookup_join(
        links, least.withColumnRenamed("node", "root"), ["root"]
    ).selectExpr("node", "coalesce(least, root) AS root", "least IS NOT NULL AS moved")


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup_join(links, least, ["node"], "inner").selectExpr(
        "IF(root = least, node, root) AS node",
        "least AS root",
        "root <> least AS moved",
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` from edges with a positive ``weight``.

    Dangling nodes distribute their score evenly across all nodes. Edges are partitioned and sorted
    once; each iteration shuffles only scores, after map-side aggregation.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
    node_stats = endpoints.groupBy("node").agg(
        F.expr("CAST(sum(weight) AS double) AS outflow"),
        F.expr(f"CAST(ceil(count(weight) / {EDGES_PER_BUNDLE}) AS int) AS bundles"),
    )
    nodes, metrics = materialize_with_metrics(node_stats, nodes="count(*)")
    num_nodes = max(metrics["nodes"], 1)
    transitions = (
        lookup_join(edges, nodes.withColumnRenamed("node", "src"), ["src"], "inner")
        .selectExpr(
            "src",
            "pmod(hash(dst), greatest(bundles, 1)) AS bundle",
            "dst",
            "CAST(weight AS double) / outflow AS share",
        )
        .repartition(estimate_num_partitions(edges), "src", "bundle")
        .sortWithinPartitions("src", "bundle")
        .persist()
    )
    initial_state = nodes.selectExpr("node", "0D AS received", "bundles")
    state = initial_state
    score = F.lit(1 / num_nodes).alias("score")
    try:
        for _ in range(iterations):
            source_scores = state.filter("bundles > 0").select(
                F.expr("node AS src"),
                F.expr("explode(sequence(0, bundles - 1)) AS bundle"),
                score,
            )
            observation = Observation()
            state = (
                transitions.join(source_scores.hint("merge"), ["src", "bundle"])
                .selectExpr("dst AS node", "score * share AS received", "0 AS bundles")
                .unionByName(initial_state)
                .groupBy("node")
                .agg(
                    F.expr("sum(received) AS received"),
                    F.expr("max(bundles) AS bundles"),
                )
                .observe(
                    observation, F.expr("coalesce(sum(received), 0D) AS passed_on")
                )
                .checkpoint()
            )
            # Scores sum to 1, so the remaining teleport and dangling mass is distributed evenly.
            base_score = (1 - damping * observation.get["passed_on"]) / num_nodes
            score = F.expr(f"{base_score!r}D + {damping!r}D * received AS score")
    finally:
        transitions.unpersist()
    return state.select("node", score)


def find_three_cycles(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Find cycles ``a`` -> ``b`` -> ``c`` -> ``a``, with ``a`` smallest, and their minimum weight.

    Each ``group_cols`` group is a separate graph, with at most one edge per ordered pair. Adjacency
    lists hold only higher-degree neighbours, which bounds their size by sqrt(2 * num_edges) even
    for hubs. Each cycle is found once, by intersecting two adjacency lists at the edge opposite
    its highest-degree node, without enumerating neighbour pairs.
    """
    edges = materialize(edges.filter("src <> dst"))
    hot_keys = {
        endpoint: HotKeys(edges, [*group_cols, endpoint]) for endpoint in ("src", "dst")
    }

    def join_node_attr(
        endpoint: str, df: DataFrame, node_attrs: DataFrame, column: str
    ) -> DataFrame:
        endpoint_attrs = node_attrs.selectExpr(
            *group_cols, f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
        )
        return lookup_join(
            df, endpoint_attrs, [*group_cols, endpoint], "inner", hot_keys[endpoint]
        )

    endpoints = edges.selectExpr(*group_cols, "explode(array(src, dst)) AS node")
    degrees = endpoints.groupBy(*group_cols, "node").agg(F.count("*").alias("degree"))
    ranked_edges = join_node_attr(
        "dst", join_node_attr("src", edges, degrees, "degree"), degrees, "degree"
    ).withColumn(
        "rises",
        F.expr("src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"),
    )
    adjacency_template = (
        "map_from_entries(collect_list(struct({0}, weight)) FILTER (WHERE {1}))"
    )
    adjacency = materialize(
        ranked_edges.groupBy(*group_cols, F.expr("IF(rises, src, dst) AS node")).agg(
            F.expr(adjacency_template.format("dst", "rises")).alias("pays"),
            F.expr(adjacency_template.format("src", "NOT rises")).alias("paid_by"),
        )
    )
    triangles = join_node_attr(
        "dst", join_node_attr("src", edges, adjacency, "paid_by"), adjacency, "pays"
    ).withColumn(
        "top",
        F.expr("explode(array_intersect(map_keys(dst_pays), map_keys(src_paid_by)))"),
    )
    return triangles.selectExpr(
        *group_cols,
        "least(array(src, dst, top), array(dst, top, src), array(top, src, dst)) AS ring",
        "least(weight, dst_pays[top], src_paid_by[top]) AS weight",
    ).selectExpr(*group_cols, "ring[0] AS a", "ring[1] AS b", "ring[2] AS c", "weight")
