"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2018).

Each iteration maps every node to a leader, the lowest-hash node among itself and its neighbours, and
rewrites the edges to connect leaders. The graph shrinks by a constant factor per iteration regardless of
topology, so even a long chain converges in a logarithmic number of progressively cheaper iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.operators.lookups import lookup
from starforge.session import materialize_as_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with a representative node as `component`, ignoring self-loops."""
    non_loop_edges = edge_list.toDF("node", "other").filter("node != other")
    edges = materialize_as_parquet(
        non_loop_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        ).distinct()
    )
    leader_mappings = [_choose_leaders(edges, 0)]
    while not (
        edges := materialize_as_parquet(_contract_edges(edges, leader_mappings[-1]))
    ).isEmpty():
        leader_mappings.append(_choose_leaders(edges, len(leader_mappings)))

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = lookup(leaders, labels.toDF("component", "final"), "component", "left")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    node_key, neighbour_key = (
        f"struct(xxhash64({iteration}, {endpoint}) AS draw, {endpoint} AS id)"
        for endpoint in ("node", "other")
    )
    leader_expr = f"min(least({node_key}, {neighbour_key})).id"
    if iteration % 2:
        # Merging each leaf into its only neighbour contracts a star of any size in one iteration. Two
        # adjacent leaves would just swap labels, so only do this on odd iterations.
        leader_expr = f"IF(count(*) = 1, min(other), {leader_expr})"
    return edges.groupBy("node").agg(expr(leader_expr).alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    partly_relabelled = lookup(edges, leaders, "node").selectExpr(
        "other AS node", "component AS other"
    )
    return (
        lookup(partly_relabelled, leaders, "node")
        .selectExpr("component AS node", "other")
        .filter("node != other")
        .distinct()
    )
