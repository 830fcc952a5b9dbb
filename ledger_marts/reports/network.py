"""Reports on the money flow graph, whose edges run from the debited to the credited account."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.functions.money import total
from ledger_marts.ledger.accounts import get_customer_account_ids
from ledger_marts.ledger.turnover import filter_complete_postings, filter_payments
from ledger_marts.operators.graph import (
    find_component_roots,
    page_rank,
    find_three_cycles,
)
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.operators.sizing import HotKeys
from ledger_marts.sources.folders import materialize

_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EDGE_COLUMNS = ("debit_account_id AS src", "credit_account_id AS dst")


def _filter_customer_flows(flows: DataFrame, accounts: DataFrame) -> DataFrame:
    filtered = flows.filter("src <> dst")
    for endpoint in ("src", "dst"):
        filtered = lookup_join(
            filtered,
            get_customer_account_ids(accounts, endpoint),
            [endpoint],
            "left_semi",
            HotKeys(flows, [endpoint]),
        )
    return filtered


def group_related_parties(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Group customer accounts into connected components of the mutual payment graph.

    Each account gets its component's minimum account ID and size, and its number of direct links.
    """
    mutual_edges = materialize(
        _filter_customer_flows(
            filter_payments(postings).selectExpr(*_EDGE_COLUMNS), accounts
        )
        .selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst", "src < dst AS upward"
        )
        .groupBy("src", "dst")
        .agg(F.expr("any(upward) AND any(NOT upward) AS both_ways"))
        .filter("both_ways")
    )
    roots = find_component_roots(mutual_edges)
    node_dfs = (
        get_customer_account_ids(accounts, "node").selectExpr(
            "node", "node AS root", "0 AS links"
        ),
        roots.selectExpr("node", "root", "0 AS links"),
        mutual_edges.selectExpr(
            "stack(2, src, src, 1, dst, dst, 1) AS (node, root, links)"
        ),
    )
    members = (
        reduce(DataFrame.unionByName, node_dfs)
        .groupBy("node")
        .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    )
    non_root_counts = roots.groupBy("root").agg(F.count("*").alias("others"))
    return lookup_join(
        members, non_root_counts, ["root"], hot=HotKeys(roots, ["root"])
    ).selectExpr(
        "node AS account_id",
        "root AS group_id",
        "1 + coalesce(others, 0) AS group_size",
        "links",
    )


def compute_flow_pagerank(postings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute account PageRank weighted by positive net flows; the scores sum to 1."""
    flows = (
        filter_complete_postings(postings)
        .selectExpr(*_EDGE_COLUMNS, "amount")
        .filter("src <> dst")
        .groupBy("src", "dst")
        .agg(total("amount").alias("weight"))
        .filter("weight > 0")
    )
    return page_rank(flows, iterations).withColumnRenamed("node", "account_id")


def trace_unregistered_funds(
    postings: DataFrame, accounts: DataFrame, max_hops: int = 5
) -> DataFrame:
    """Find customer accounts reachable from unregistered accounts via time-ordered payments.

    Any payment that can follow a later arrival can also follow an earlier one. Each hop therefore
    keeps only the earliest arrival per account, which avoids enumerating exponentially many paths.

    A payment with a null ``entered_at`` could have occurred at any time, so it extends any path
    without advancing the arrival time. ``first_reached_at`` is null for an account that can be
    reached by a path consisting entirely of such payments.
    """
    flows = filter_payments(postings).selectExpr(*_EDGE_COLUMNS, "entered_at")
    flows = materialize(
        lookup_join(
            flows, get_customer_account_ids(accounts, "dst"), ["dst"], "left_semi"
        )
    )
    hot_keys = HotKeys(flows, ["src"])
    frontier = lookup_join(
        flows, accounts.selectExpr("account_id AS src"), ["src"], "left_anti", hot_keys
    )
    arrivals_by_hop = []
    frontier = frontier.withColumn("reached_at", F.expr(_MIN_TIMESTAMP))
    earliest_arrival = F.expr("min(coalesce(entered_at, reached_at)) AS reached_at")
    for hop in range(1, max_hops + 1):
        arrivals = materialize(frontier.groupBy("dst").agg(earliest_arrival))
        arrivals_by_hop.append(arrivals.withColumn("hop", F.lit(hop)))
        outgoing_flows = lookup_join(
            flows, arrivals.withColumnRenamed("dst", "src"), ["src"], "inner", hot_keys
        )
        frontier = outgoing_flows.filter(
            "entered_at IS NULL OR entered_at > reached_at"
        )
    return (
        reduce(DataFrame.unionByName, arrivals_by_hop)
        .groupBy(F.col("dst").alias("account_id"))
        .agg(
            F.min("hop").alias("min_hops"),
            F.min("reached_at").alias("first_reached_at"),
        )
        .withColumn(
            "first_reached_at", F.expr(f"nullif(first_reached_at, {_MIN_TIMESTAMP})")
        )
    )


def find_payment_cycles(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find payment cycles among three customer accounts per month, with the amount circulated."""
    edges = filter_complete_postings(postings).selectExpr(
        "trunc(posting_date, 'month') AS period_start", *_EDGE_COLUMNS, "amount"
    )
    flows = (
        _filter_customer_flows(edges, accounts)
        .groupBy("period_start", "src", "dst")
        .agg(total("amount").alias("weight"))
        .filter("weight > 0")
    )
    return find_three_cycles(flows, ["period_start"]).withColumnsRenamed(
        {"a": "account_a", "b": "account_b", "c": "account_c", "weight": "circulated"}
    )
