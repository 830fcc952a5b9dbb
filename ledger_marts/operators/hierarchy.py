"""Traverse parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.sources.folders import materialize_with_metrics


def find_ancestors(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the transitive closure as (``node``, ``ancestor``, ``steps``), including self-pairs.

    References to missing parents are ignored, and each pair appears once even with cycles. Each
    iteration doubles the distance covered, so depth d takes about log2(d) iterations.
    """
    self_pairs = nodes.selectExpr(
        f"{node_col} AS node", f"{node_col} AS ancestor", "0 AS steps"
    )
    parent_pairs = nodes.selectExpr(
        f"{node_col} AS node", f"{parent_col} AS ancestor", "1 AS steps"
    )
    closure = self_pairs.unionByName(
        parent_pairs.join(self_pairs.select("ancestor"), "ancestor", "left_semi")
    )
    depth = 1
    while True:
        frontier = closure.filter(f"steps = {depth}").selectExpr(
            "node", "ancestor AS via"
        )
        extensions = closure.selectExpr(
            "node AS via", "ancestor", f"steps + {depth} AS steps"
        )
        next_closure = (
            closure.unionByName(frontier.join(extensions, "via").drop("via"))
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
        closure, metrics = materialize_with_metrics(
            next_closure, unfinished=f"count_if(steps = {depth})"
        )
        if not metrics["unfinished"]:
            return closure
