"""Prune candidates in hot LSH buckets and split the remaining comparisons into bounded blocks.

Documents generated from the same template collide in the same buckets without being near
duplicates, and comparing them pairwise would take quadratic time. However, texts in different
connected components can only share shingles that occur in more than one component. Counting those
takes linear time and gives an upper bound on every intersection, so whole classes of pairs can be
pruned without losing an edge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.shingles import meets_jaccard_threshold, compute_shingles
from ringledger.operators.partitioning import (
    compact_partitions,
    join_lookup,
    semi_join_prefiltered,
    prefilter_by_keys,
)
from ringledger.storage.workspace import Materializer

# Minimum node weight in shingles, which also bounds the number of nodes per block.
_MIN_WEIGHT = 256


def prune_candidates(
    hot_buckets: DataFrame, texts: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return the hot bucket members that could match a node with a different component label.

    ``hot_buckets`` holds materialized rows of ``crowd``, ``node`` and ``label``; ``texts`` holds
    each node's ``text`` and ``n_shingles``. A node is dropped if it shares too few shingles to match
    even the smallest set in its ``crowd``. It is flagged ``distant`` if it shares too few to match
    a set of its own size; two distant nodes never match. ``weight`` is the node's contribution to
    the size of a block.
    """
    weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))).alias("weight")
    sizes = texts.groupBy("node").agg(F.min("n_shingles").alias("size"), weight)
    size, shared = F.col("size"), F.col("shared")
    nodes = sizes.join(_count_shared_shingles(hot_buckets, texts, materialize), "node")
    high_overlap_nodes = nodes.filter(100 * shared >= percent * size)
    candidates = materialize(
        compact_partitions(hot_buckets.join(high_overlap_nodes, "node"))
    )
    min_sizes = candidates.groupBy("crowd").agg(F.min("size").alias("smallest"))
    is_distant = ~meets_jaccard_threshold(shared, 2 * size, percent)
    return (
        join_lookup(candidates, min_sizes, ["crowd"], "inner")
        .filter(meets_jaccard_threshold(shared, size + F.col("smallest"), percent))
        .select("crowd", "node", "label", "weight", is_distant.alias("distant"))
    )


def assign_block_pairs(candidates: DataFrame, shingles_per_block: int) -> DataFrame:
    """Replicate each node to every block pair (``low``, ``high``) to compare in its ``crowd``.

    Mixed blocks are numbered first and are compared with all blocks. The largest component, and
    then the ``distant`` nodes, get dedicated blocks if their weight exceeds one block. Dedicated
    blocks of the same kind are not compared with each other.
    """
    kind_expr = "CASE WHEN label = crowd THEN 1 WHEN distant THEN 2 ELSE 0 END"
    nodes = candidates.withColumn("kind", F.expr(kind_expr))
    block_kind = F.when(F.col("weight") > shingles_per_block, F.col("kind")).otherwise(
        0
    )

    def count_blocks(kind: int) -> Column:
        return F.ceil(
            F.sum(F.when(block_kind == kind, F.col("weight")).otherwise(0))
            / shingles_per_block
        )

    weights = nodes.groupBy("crowd", "kind").agg(F.sum("weight").alias("weight"))
    block_counts = weights.groupBy("crowd").agg(
        F.array(*map(count_blocks, range(3))).alias("blocks")
    )
    return (
        join_lookup(nodes, block_counts, ["crowd"], "inner")
        .withColumn("kind", F.expr("IF(blocks[kind] > 0, kind, 0)"))
        .withColumn("first", F.expr("array(0, blocks[0], blocks[0] + blocks[1])[kind]"))
        .withColumn("block", F.expr("first + pmod(xxhash64(node), blocks[kind])"))
        .withColumn("skipped", F.expr("IF(kind = 0, 0, blocks[kind])"))
        .withColumn("partners", F.expr("blocks[0] + blocks[1] + blocks[2] - skipped"))
        .filter("partners > 0")
        .withColumn("other", F.expr("explode(sequence(0, partners - 1))"))
        .withColumn("other", F.expr("IF(other < first, other, other + skipped)"))
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .select("crowd", "low", "high", "block", "node", "label")
    )


def _count_shared_shingles(
    hot_buckets: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Count each node's shingles that also occur under another label, omitting nodes with none."""

    @F.arrow_udf("array<long>")
    def hash_shingles(text_batch: pa.Array) -> pa.Array:
        shingle_sets = [
            compute_shingles(text.as_py()).view(np.int64) for text in text_batch
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    labels = materialize(
        compact_partitions(hot_buckets.select("node", "label").distinct())
    )
    labeled_texts = prefilter_by_keys(texts, labels, ["node"]).join(labels, "node")
    shingles = labeled_texts.select(
        "node", "label", F.explode(hash_shingles("text")).alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(label) < max(label) AS crosses")
    )
    shared_shingles = materialize(
        compact_partitions(shingle_flags.filter("crosses").select("shingle"))
    )
    return (
        semi_join_prefiltered(shingles, shared_shingles)
        .groupBy("node")
        .agg(F.count("*").alias("shared"))
    )
