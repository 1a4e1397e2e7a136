"""Near-duplicate detection using LSH banding of HyperMinHash sketches and exact verification.

Documents with identical shingle sets collapse into one node, and nodes that match on a band share
a bucket. Buckets are never capped or expanded into all pairs:

1. Each node is verified against one pivot, the most frequent pivot across its buckets. This
   connects most of any near-duplicate cluster at a cost linear in its size.
2. Buckets that still span multiple components are resolved exactly. Nodes with too little overlap
   with other components are pruned, and the rest are split into bounded blocks (see :mod:`crowds`).
   Tasks compare pairs of blocks, skipping nodes that are already connected and returning only edges
   that merge components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.columns import document_key, wrap_with_key, null_to_empty
from ringledger.llm.crowds import assign_block_pairs, prune_candidates
from ringledger.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    compute_band_keys,
    choose_band_width,
    may_reach_threshold,
    compute_sketch,
)
from ringledger.llm.shingles import (
    meets_jaccard_threshold,
    build_membership_bitsets,
    compute_shingles,
)
from ringledger.operators.graph import find_component_roots
from ringledger.operators.partitioning import (
    compact_partitions,
    join_lookup,
    prefilter_by_keys,
)
from ringledger.storage.workspace import Materializer, materialize_lookup, scratch

_SKETCH_SCHEMA = (
    "doc struct<id: long, hash: long>, set_key binary, n_shingles long, sketch binary"
)


def find_near_duplicates(
    documents: DataFrame,
    percent: int = 80,
    false_negative_rate: float = 1e-5,
    shingles_per_block: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and key ``doc`` per input row.

    Documents are linked if the Jaccard similarity of their five-word shingles is at least
    ``percent``. There are no false positives. Pairs exactly at the threshold are missed at about
    ``false_negative_rate``, and more similar pairs far less often. ``component_id`` is the smallest
    id in the connected component, and that document is kept.

    Null texts and texts without words are never linked. Rows that share an id are treated as one
    document, linked through any of their texts. A row with a null id only matches documents with an
    identical shingle set, and is kept if there are none. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    text = null_to_empty("text")
    texts = documents.select(document_key(text).alias("doc"), text.alias("text"))
    with scratch(documents.sparkSession, "near-duplicates") as materialize:
        doc_sketches = materialize(texts.mapInArrow(_sketch_batches, _SKETCH_SCHEMA))
        nodes = materialize(
            _build_nodes(
                doc_sketches, choose_band_width(percent / 100, false_negative_rate)
            )
        )
        members = materialize(
            compact_partitions(_get_bucket_members(nodes, materialize))
        )
        candidates = materialize(_get_candidates(nodes, members, texts, materialize))
        links = materialize(
            compact_partitions(_find_pivot_links(members, candidates, percent))
        )
        roots = find_component_roots(links, materialize)
        unresolved = materialize(
            compact_partitions(_find_unresolved_nodes(members, roots))
        )
        block_pairs = assign_block_pairs(
            prune_candidates(unresolved, candidates, percent, materialize),
            shingles_per_block,
        )
        links = materialize(
            compact_partitions(
                roots.union(_compare_block_pairs(block_pairs, candidates, percent))
            )
        )
        roots = find_component_roots(links, materialize)

        labels = _with_component_labels(nodes.select("set_key", "node"), roots).select(
            "set_key", "label"
        )
        groups = join_lookup(
            doc_sketches.drop("sketch"), labels, ["set_key"]
        ).selectExpr(
            "doc.id AS doc_id",
            "n_shingles",
            "coalesce(label, doc.id) AS component_id",
            "coalesce(label, doc.id) <=> doc.id AS kept",
            "doc",
        )
        return materialize_lookup(compact_partitions(groups))


def remove_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns."""
    keyed_docs = wrap_with_key(documents, document_key(null_to_empty("text")), "doc")
    duplicates = groups.filter("NOT kept").select("doc").hint("shuffle_hash")
    return keyed_docs.join(duplicates, "doc", "left_anti").select("row.*")


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        set_keys, shingle_counts, sketches = [], [], []
        for text in batch["text"]:
            shingles = compute_shingles(text.as_py())
            set_keys.append(xxhash.xxh3_128_digest(shingles))
            shingle_counts.append(len(shingles))
            sketches.append(compute_sketch(shingles).tobytes())
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "set_key": set_keys,
                "n_shingles": shingle_counts,
                "sketch": sketches,
            }
        )


def _decode_registers(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), REGISTER_DTYPE).reshape(
        -1, NUM_BUCKETS
    )


def _build_nodes(doc_sketches: DataFrame, band_width: int) -> DataFrame:
    """Return one node per distinct shingle set, with its smallest document id and ``buckets``."""

    @F.arrow_udf("array<long>")
    def compute_buckets(sketches: pa.Array) -> pa.Array:
        band_keys = compute_band_keys(_decode_registers(sketches), band_width)
        return pa.ListArray.from_arrays(
            np.arange(len(band_keys) + 1) * band_keys.shape[1], band_keys.ravel()
        )

    representative = F.min(F.struct("doc", "n_shingles", "sketch")).alias("first")
    distinct_sets = (
        doc_sketches.filter("n_shingles > 0 AND doc.id IS NOT NULL")
        .groupBy("set_key")
        .agg(representative)
    )
    node = F.col("first.doc.id").alias("node")
    return distinct_sets.select(
        "set_key", node, "first.*", compute_buckets("first.sketch").alias("buckets")
    )


def _get_bucket_members(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of each multi-node bucket, with its smallest node id as ``pivot``."""
    memberships = nodes.select(F.explode("buckets").alias("bucket"), "node")
    bucket_stats = memberships.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("nodes")
    )
    shared_buckets = materialize(
        compact_partitions(bucket_stats.filter("nodes > 1").drop("nodes"))
    )
    prefiltered = prefilter_by_keys(memberships, shared_buckets, ["bucket"])
    return join_lookup(
        prefiltered, shared_buckets.hint("shuffle_hash"), ["bucket"], "inner"
    )


def _get_candidates(
    nodes: DataFrame, members: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the sketch and text of every node that shares a bucket."""
    node_ids = members.select("node").distinct().hint("shuffle_hash")
    sketches = nodes.select("node", "doc", "n_shingles", "sketch")
    candidates = prefilter_by_keys(sketches, members, ["node"]).join(
        node_ids, "node", "left_semi"
    )
    candidates = materialize(compact_partitions(candidates))
    candidate_texts = prefilter_by_keys(texts, candidates, ["doc"]).distinct()
    return candidate_texts.join(candidates.hint("shuffle_hash"), "doc").drop("doc")


def _find_pivot_links(
    members: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_sketches = _decode_registers(batch["sketch"])
            pivot_sketches = _decode_registers(batch["root_sketch"])
            is_match = may_reach_threshold(node_sketches, pivot_sketches, percent / 100)
            for row in np.flatnonzero(is_match):
                a, b = (
                    compute_shingles(batch[name][row].as_py())
                    for name in ("text", "root_text")
                )
                intersection_size = len(np.intersect1d(a, b, assume_unique=True))
                is_match[row] = meets_jaccard_threshold(
                    intersection_size, len(a) + len(b), percent
                )
            yield batch.select(["node", "root"]).filter(is_match)

    pivot_counts = members.filter("node <> pivot").groupBy("node", "pivot").count()
    pairs = pivot_counts.groupBy("node").agg(_most_frequent("pivot").alias("root"))
    node_data = candidates.select("node", "sketch", "text").hint("shuffle_hash")
    pairs = pairs.join(node_data, "node").join(
        node_data.toDF("root", "root_sketch", "root_text"), "root"
    )
    return pairs.mapInArrow(verify_pairs, "node long, root long")


def _most_frequent(column_name: str) -> Column:
    return F.min(F.struct(-F.col("count"), column_name))[column_name]


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple components.

    Buckets with the same largest component are grouped under that component's label (``crowd``),
    so nodes that share many buckets are compared only once.
    """
    labelled = _with_component_labels(members.select("bucket", "node"), roots)
    label_counts = labelled.groupBy("bucket", "label").count().groupBy("bucket")
    bucket_groups = label_counts.agg(
        _most_frequent("label").alias("crowd"), F.count("*").alias("labels")
    )
    unresolved = join_lookup(
        labelled, bucket_groups.filter("labels > 1"), ["bucket"], "inner"
    )
    return unresolved.select("crowd", "node", "label").distinct()


def _compare_block_pairs(
    block_pairs: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        links = np.array(list(_find_new_links(block_pair, percent)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"node": links[:, 0], "root": links[:, 1]})

    enriched = block_pairs.join(
        candidates.drop("n_shingles").hint("shuffle_hash"), "node"
    )
    return enriched.groupBy("crowd", "low", "high").applyInArrow(
        compare_blocks, "node long, root long"
    )


def _find_new_links(block_pair: pa.Table, percent: int) -> set[tuple[int, int]]:
    """Return ``(label, smallest connected label)`` for each label merged into a smaller one."""
    blocks = block_pair["block"].to_numpy()
    initial_labels = block_pair["label"].to_numpy()
    labels = initial_labels.copy()
    sketches = _decode_registers(block_pair["sketch"])
    low_rows, high_rows = (
        np.flatnonzero(blocks == block_pair[side][0].as_py())
        for side in ("low", "high")
    )
    unvisited = np.ones(len(block_pair), bool)
    bitsets = None
    for row in low_rows:
        unvisited[row] = False
        candidates = high_rows[
            unvisited[high_rows] & (labels[high_rows] != labels[row])
        ]
        candidates = candidates[
            may_reach_threshold(sketches[row], sketches[candidates], percent / 100)
        ]
        if not len(candidates):
            continue
        if bitsets is None:
            shingle_sets = [
                compute_shingles(text.as_py()) for text in block_pair["text"]
            ]
            bitsets = build_membership_bitsets(shingle_sets)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
        nonzero_cols = np.flatnonzero(bitsets[row])
        intersection_sizes = np.bitwise_count(
            bitsets[np.ix_(candidates, nonzero_cols)] & bitsets[row, nonzero_cols]
        ).sum(1, np.int64)
        matches = candidates[
            meets_jaccard_threshold(
                intersection_sizes, sizes[row] + sizes[candidates], percent
            )
        ]
        if len(matches):
            merged_labels = np.append(labels[matches], labels[row])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return set(
        zip(initial_labels[initial_labels != labels], labels[initial_labels != labels])
    )
