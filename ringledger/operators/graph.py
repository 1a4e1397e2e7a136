"""Graph traversals as iterative joins, with an iteration count logarithmic in the longest path.

Each iteration is written to the shared checkpoint directory to truncate lineage, so losing an
executor only recomputes the current iteration. Neighbours are aggregated rather than collected
into lists, so there is no limit on node degree.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.partitioning import (
    compact_partitions,
    join_lookup,
    join_salted,
)
from ringledger.storage.workspace import Materializer, materialize_lookup, scratch

_JUMPS_PER_PASS = 3


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` to a terminal node with no outgoing edge.

    Adds the terminal node as ``end`` and the path length as ``hops``; both are null if the path
    enters a cycle. Uses pointer jumping: each iteration joins the unresolved paths to all known
    paths, multiplying the maximum path length covered.
    """
    with scratch(edges.sparkSession, "links") as materialize:
        return materialize_lookup(_run_pointer_jumping(edges, materialize))


def _run_pointer_jumping(edges: DataFrame, materialize: Materializer) -> DataFrame:
    initial_paths = edges.selectExpr("node", "target", "target AS end", "1L AS hops")
    unresolved = materialize(initial_paths)
    resolved = []
    max_hops = 1
    while True:
        known_paths = reduce(DataFrame.union, resolved, unresolved)
        jump_lookup = known_paths.selectExpr(
            "node AS end", "end AS further_end", "hops AS further_hops"
        )
        paths = unresolved
        for _ in range(_JUMPS_PER_PASS):
            paths = join_lookup(paths, jump_lookup, ["end"]).selectExpr(
                "node",
                "target",
                "coalesce(further_end, end) AS end",
                "hops + coalesce(further_hops, 0) AS hops",
            )
        max_hops *= _JUMPS_PER_PASS + 1
        paths = materialize(paths)
        resolved.append(paths.filter(F.col("hops") < max_hops))
        unresolved = paths.filter(F.col("hops") == max_hops)
        # Any longer terminating path would contain a node exactly max_hops - 1 hops from its end.
        if paths.filter(F.col("hops") == max_hops - 1).isEmpty():
            cyclic_paths = unresolved.selectExpr(
                "node", "target", "NULL AS end", "NULL AS hops"
            )
            return reduce(DataFrame.union, resolved).union(cyclic_paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``'s minimum ID."""
    with scratch(edges.sparkSession, "components") as materialize:
        edges = materialize(
            edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
        )
        roots = find_component_roots(edges.filter("node <> root"), materialize)
        nodes = edges.selectExpr("root AS node", "root").union(roots)
        return materialize_lookup(
            nodes.groupBy("node").agg(F.min("root").alias("component"))
        )


def find_component_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Expects materialized edges from a ``node`` to a smaller ``root``. Alternates large-star and
    small-star steps until every component is a star centred on its smallest node, which has no row
    of its own (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
    """
    while not _is_star_forest(edges):
        with_min_roots = join_salted(
            edges, _get_min_roots(edges).toDF("root", "lowest"), ["root"], "node"
        )
        edges = with_min_roots.selectExpr("node", "coalesce(lowest, root) AS root")
        small_star_edges = join_lookup(
            edges, _get_min_roots(edges), ["node"], "inner"
        ).selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        edges = materialize(compact_partitions(small_star_edges.distinct()))
    return edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return node_stats.filter("is_leaf AND links > 1").count() == 0
