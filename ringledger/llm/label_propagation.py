"""Balanced label propagation (Ugander and Backstrom, WSDM 2013) for low edge-cut partitioning.

Each iteration uses joins to find the shard holding most of a node's neighbours. Proposed moves are
aggregated by source shard, target shard and gain, and as many groups are approved as shard capacity
allows. Only these aggregates are collected to the driver; their number depends only on the shard
count. Isolated nodes skip propagation and are assigned last to balance the shard sizes.
"""

import heapq
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.partitioning import compact_partitions, join_lookup
from ringledger.storage.workspace import materialize_lookup, scratch

MAX_SHARDS = 256
_BINS_PER_SHARD = 256
_MAX_MOVE_GROUPS = 1 << 14
_GAIN_CLASSES = 6


class MoveGroup(NamedTuple):
    """A group of nodes with the same proposed move and similar gain, and their total size."""

    shard: int
    target: int
    gain: int
    ticket: int
    size: int


def partition_graph(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int,
    tolerance: float = 0.02,
    passes: int = 12,
) -> DataFrame:
    """Assign a ``shard`` to each distinct ``node``, balancing the shards by total ``size``.

    No move takes a shard more than ``tolerance`` beyond the mean load, so a cluster larger than a
    shard is split. Stops after two consecutive iterations without moves, or after ``passes``
    iterations. ``links`` holds edges from ``a`` to ``b``. Duplicate edges count once; self-loops
    and edges to null or unknown nodes are ignored.
    """
    if not 0 < num_shards <= MAX_SHARDS:
        raise ValueError(
            f"quotas are kept per pair of shards, so there can be 1 to {MAX_SHARDS}"
        )
    with scratch(nodes.sparkSession, "propagation") as materialize:
        symmetric_edges = links.filter("a <> b").selectExpr(
            "stack(2, a, b, b, a) AS (node, neighbour)"
        )
        edges = materialize(compact_partitions(symmetric_edges.distinct()))
        anchor_flags = edges.groupBy("node").agg(
            F.expr("min(neighbour) > node AS anchor")
        )
        hash_bin = F.pmod(F.xxhash64("node"), F.lit(num_shards * _BINS_PER_SHARD))
        nodes = materialize(
            compact_partitions(
                nodes.join(anchor_flags, "node", "left").withColumn("bin", hash_bin)
            )
        )
        has_edges = F.col("anchor").isNotNull()
        bin_sizes = {True: {}, False: {}}
        for is_linked, bin_id, size in (
            nodes.groupBy(has_edges, "bin").sum("size").collect()
        ):
            bin_sizes[is_linked][bin_id] = size
        isolated_size = sum(bin_sizes[False].values())
        mean_load = (sum(bin_sizes[True].values()) + isolated_size) / num_shards
        load_bounds = (1 - tolerance) * mean_load - isolated_size, (
            1 + tolerance
        ) * mean_load

        loads, idle_passes = [0] * num_shards, 0
        assignments = _assign_initial_shards(
            nodes.filter(has_edges), bin_sizes[True], loads
        )
        for iteration in range(passes):
            assignments = materialize(
                compact_partitions(
                    _propose_moves(
                        assignments,
                        edges,
                        iteration,
                        max(_MAX_MOVE_GROUPS // num_shards**2, 1),
                    )
                )
            )
            proposals = (
                assignments.filter("gain IS NOT NULL")
                .groupBy(*MoveGroup._fields[:4])
                .sum("size")
            )
            moves = [MoveGroup(*row) for row in proposals.collect()]
            approved = approve_moves(
                [move for move in moves if move.ticket is not None], loads, *load_bounds
            )
            assignments, idle_passes = _apply_moves(assignments, approved), (
                0 if approved else idle_passes + 1
            )
            if not moves or idle_passes == 2:
                break
        isolated_assignments = _assign_initial_shards(
            nodes.filter(~has_edges), bin_sizes[False], loads
        )
        return materialize_lookup(
            assignments.unionByName(isolated_assignments).select("node", "shard")
        )


def approve_moves(
    moves: Sequence[MoveGroup], loads: list[int], min_load: float, max_load: float
) -> list[MoveGroup]:
    """Return the move groups allowed by the load bounds, and update ``loads`` in place.

    All moves start out approved, which permits swaps and longer cycles between full shards. Shards
    outside the bounds then reject their lowest-gain moves until none is further out than before.
    """
    load_bounds = [(min(min_load, load), max(max_load, load)) for load in loads]
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]
    for move in sorted(moves, key=lambda move: (-move.gain, move.ticket, move)):
        incoming[move.target].append(move)
        outgoing[move.shard].append(move)
        loads[move.shard] -= move.size
        loads[move.target] += move.size
    rejected = set()
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        low, high = load_bounds[shard]
        while not low <= loads[shard] <= high:
            move = (incoming if loads[shard] > high else outgoing)[shard].pop()
            if move not in rejected:
                rejected.add(move)
                loads[move.shard] += move.size
                loads[move.target] -= move.size
                pending_shards += [move.shard, move.target]
    return [move for move in moves if move not in rejected]


def _assign_initial_shards(
    nodes: DataFrame, bin_sizes: Mapping[int, int], loads: list[int]
) -> DataFrame:
    """Assign each hash bin of nodes to the least-loaded shard, largest bin first."""
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    bin_assignments = []
    for bin_id in sorted(bin_sizes, key=lambda bin_id: (-bin_sizes[bin_id], bin_id)):
        shard = load_heap[0][1]
        loads[shard] += bin_sizes[bin_id]
        heapq.heapreplace(load_heap, (loads[shard], shard))
        bin_assignments.append((bin_id, shard))
    return nodes.join(
        _create_broadcast_df(nodes, bin_assignments, ("bin", "shard")), "bin"
    ).drop("bin")


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, iteration: int, num_buckets: int
) -> DataFrame:
    """Add each node's best ``target`` shard, ``gain`` class if any, and hash bucket (``ticket``).

    Neighbours that move simultaneously could oscillate forever, so some nodes are pinned with a
    null ``ticket``. Even iterations pin the anchors, whose ids are smaller than those of all their
    neighbours, and odd iterations pin a pseudorandom half of the nodes.
    """
    neighbour_shards = assignments.selectExpr("node AS neighbour", "shard AS home")
    neighbour_counts = (
        join_lookup(edges, neighbour_shards, ["neighbour"], "inner")
        .groupBy("node", "home")
        .count()
    )
    node_stats = neighbour_counts.groupBy("node").agg(
        F.expr("map_from_entries(collect_list(struct(home, count))) AS tally"),
        F.expr(f"max(struct(count, xxhash64(node, home, {iteration}), home)) AS best"),
    )
    gain_expr = "best.count - coalesce(try_element_at(tally, shard), 0)"
    pinned_expr = f"xxhash64(node, {iteration}) < 0" if iteration % 2 else "anchor"
    return assignments.join(node_stats, "node", "left").selectExpr(
        *assignments.columns,
        "best.home AS target",
        f"IF({gain_expr} > 0, least(floor(log2({gain_expr})), {_GAIN_CLASSES - 1}), NULL) AS gain",
        f"IF({pinned_expr}, NULL, pmod(xxhash64(node, {iteration}), {num_buckets})) AS ticket",
    )


def _apply_moves(proposals: DataFrame, approved: Sequence[MoveGroup]) -> DataFrame:
    join_keys = list(MoveGroup._fields[:4])
    moves = proposals.join(
        _create_broadcast_df(proposals, approved, (*join_keys, "moved")),
        join_keys,
        "left",
    )
    return moves.selectExpr(
        "node", "size", "anchor", "IF(moved IS NULL, shard, target) AS shard"
    )


def _create_broadcast_df(
    reference_df: DataFrame, rows: Sequence[tuple], column_names: Sequence[str]
) -> DataFrame:
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return F.broadcast(
        reference_df.sparkSession.createDataFrame(pa.table(columns, column_names))
    )
