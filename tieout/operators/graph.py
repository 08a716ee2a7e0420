"""Connected components and chain traversal in a logarithmic number of iterations.

Each iteration is materialized in the shared scratch directory to truncate lineage. Query plans stay small, and
losing an executor requires recomputing at most one iteration.
"""

from pyspark.sql import DataFrame, Observation

from tieout.functions.sql import named_columns, inline_rows
from tieout.operators.joins import lookup_join
from tieout.sources.scratch import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        *named_columns(least="least(min(neighbour), node)")
    )
    return lookup_join(edges, min_neighbours, "node")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_expr = inline_rows(
        {"node": "node", "is_leaf": "true"}, {"node": "neighbour", "is_leaf": "false"}
    )
    node_flags = (
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(*named_columns(is_tangled="bool_or(is_leaf) AND count(*) > 1"))
    )
    return node_flags.filter("is_tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of undirected ``(node, neighbour)`` edges to the minimum node in its ``component``.

    The minimum node itself is omitted from the output. Alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Adjacency lists are never collected:
    each node's minimum neighbour is aggregated and joined back.
    """
    bidirectional_edges_expr = inline_rows(
        {"node": "node", "neighbour": "neighbour"},
        {"node": "neighbour", "neighbour": "node"},
    )
    while True:
        large_star = (
            _with_min_neighbour(edges.selectExpr(bidirectional_edges_expr))
            .filter("neighbour > node")
            .selectExpr("neighbour AS node", "least AS neighbour")
        )
        edges = materialize(
            _with_min_neighbour(large_star)
            .selectExpr("explode(array(node, neighbour)) AS member", "least")
            .filter("member != least")
            .selectExpr("member AS node", "least AS neighbour")
            .distinct()
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("neighbour", "component")


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``(node, next)`` links, one per node, to the first ``next`` that does not appear as a ``node``.

    Returns each ``node`` with its ``chain_end`` and the number of ``hops`` to it, or with ``is_endless`` set if
    its path enters a cycle. Uses pointer jumping, which doubles the distance covered in each iteration. It is safe
    to stop once an iteration resolves no new paths, because any longer terminating path would contain a shorter
    one that resolves first.
    """
    paths = links.selectExpr(
        "node", "next AS chain_end", "CAST(1 AS BIGINT) AS hops", "true AS is_endless"
    )
    previous_unresolved_count = None
    while True:
        successors = paths.selectExpr(
            "node", "struct(chain_end, hops, is_endless) AS ahead"
        )
        extended_paths = lookup_join(
            paths.filter("is_endless"), successors, "chain_end", "node"
        ).selectExpr(
            "node",
            "IF(ahead IS NULL, chain_end, ahead.chain_end) AS chain_end",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.is_endless, false) AS is_endless",
        )
        observation = Observation()
        paths = materialize(
            paths.filter("NOT is_endless")
            .unionByName(extended_paths)
            .observe(observation, *named_columns(n="count_if(is_endless)"))
        )
        if observation.get["n"] in (0, previous_unresolved_count):
            return paths
        previous_unresolved_count = observation.get["n"]
