"""Deterministic sampling of whole documents to mix sources by target weight.

Each source's documents are ordered by hash and repeated for as many epochs as its target requires.
That sequence is split into blocks of equal word count. The splitting tree assigns the blocks to
output shards, and row order is randomised within each shard. Only ids and sizes are shuffled until
the final step.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.columns import (
    document_key,
    wrap_with_key,
    null_to_empty,
    split_words,
)
from ringledger.llm.running_totals import with_exclusive_running_total
from ringledger.llm.splitting_tree import MAX_BLOCKS, get_shard_blocks
from ringledger.operators.partitioning import compact_partitions, join_lookup
from ringledger.storage.workspace import Materializer, materialize_lookup, scratch

Source = str | None

MAX_SOURCES = 100_000


@dataclass(frozen=True)
class CorpusStats:
    """Word counts per input row (``doc``, ``source``, ``size``) and per source."""

    rows: DataFrame
    sizes: dict[Source, int]

    @property
    def sources(self) -> list[Source]:
        """The sources sorted by code point, with null last."""
        return sorted(self.sizes, key=lambda source: (source is None, source))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``draws`` has one row per document copy, with its ``shard`` and ``rank``."""

    inventory: CorpusStats
    targets: DataFrame
    draws: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return each input row's size, source size and target, and words sampled (``taken``)."""
        copy_counts = self.draws.groupBy("doc").agg(F.count("*").alias("copies"))
        rows = _join_targets(self.inventory.rows, self.targets)
        return join_lookup(rows, copy_counts, ["doc"]).selectExpr(
            "doc.id AS doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(copies, 0) AS taken",
            "coalesce(copies, 0) AS copies",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns, in one shuffled partition per shard."""
        sampled = wrap_with_key(documents, _build_document_key(), "doc").join(
            self.draws.hint("shuffle_hash"), "doc"
        )
        partitioned = sampled.repartitionById(self.shards, F.col("shard"))
        return partitioned.sortWithinPartitions("rank").select("row.*")


def compute_corpus_stats(documents: DataFrame) -> CorpusStats:
    """Count the words per document and per source.

    Null is treated as its own source, and null text has zero words. Other columns are ignored.
    Weights are specified per source, so more than ``MAX_SOURCES`` sources raise ``ValueError``.
    """
    word_count = F.size(split_words(null_to_empty("text"))).cast("long")
    source = F.col("source").cast("string")
    rows = materialize_lookup(
        documents.select(
            _build_document_key().alias("doc"), source, word_count.alias("size")
        )
    )
    source_totals = rows.groupBy("source").sum("size").take(MAX_SOURCES + 1)
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return CorpusStats(rows, dict(source_totals))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total_words`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources. Sources without a positive weight get zero.
    """
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(total_words)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        uncapped_target = remaining_words * positive_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def plan_mix(
    stats: CorpusStats,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_words: int = 2_000_000,
    seed: int = 0,
) -> MixPlan:
    """Plan how many times each document is sampled, and assign each copy to a shard.

    The mix has ``share`` times the corpus word count. Within a source, copy counts differ by at
    most one, and the total deviates from the target by less than one document. Rows with the same
    id, source and text are all counted and are sampled together. Documents are never split,
    regardless of length. A source without words contributes no rows, nor does an empty table.
    """
    spark = stats.rows.sparkSession
    sources = stats.sources
    total_words = share * sum(stats.sizes.values())
    exact_targets = compute_capped_targets(
        stats.sizes, weights, total_words, max_epochs
    )
    target_words = np.array(
        [round(exact_targets[source]) for source in sources], np.int64
    )
    block_words = max(
        block_words, int(target_words.sum()) // (MAX_BLOCKS - MAX_SOURCES) + 1
    )
    num_shards = int(target_words.sum()) // shard_words + 1
    target_columns = {
        "named": pa.array(sources, pa.string()),
        "source_no": np.arange(len(sources)),
        "source_size": pa.array(
            [stats.sizes[source] for source in sources], pa.int64()
        ),
        "target": pa.array(
            [float(exact_targets[source]) for source in sources], pa.float64()
        ),
        "wanted": target_words,
    }
    targets = spark.createDataFrame(pa.table(target_columns))

    doc_sizes = stats.rows.groupBy("doc", "source").agg(F.sum("size").alias("size"))
    doc_sizes = (
        _join_targets(doc_sizes, targets).filter("wanted > 0").drop("source", "target")
    )
    sort_key = F.xxhash64("doc", F.lit(seed))
    with scratch(spark, "mix") as materialize:
        doc_offsets = materialize(
            with_exclusive_running_total(
                doc_sizes, "source_no", sort_key, "doc", F.col("size"), "start"
            )
        )
        block = F.expr(
            f"least(epoch * source_size + start, wanted - 1) DIV {block_words}"
        )
        block_shards = _assign_blocks_to_shards(
            spark, -(-target_words // block_words), num_shards, seed
        )
        copies = _expand_epochs(doc_offsets, sort_key, materialize)
        assignments = copies.withColumn("block", block).join(
            block_shards, ["source_no", "block"]
        )
        rank = F.xxhash64("doc", "epoch", F.lit(seed)).alias("rank")
        return MixPlan(
            stats,
            targets,
            materialize_lookup(assignments.select("doc", "shard", rank)),
            num_shards,
        )


def _build_document_key() -> Column:
    return document_key(null_to_empty("text"), F.col("source").cast("string"))


def _join_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    return df.join(F.broadcast(targets), F.expr("source <=> named")).drop("named")


def _expand_epochs(
    doc_offsets: DataFrame, sort_key: Column, materialize: Materializer
) -> DataFrame:
    """Return one row per document and ``epoch`` in which it is sampled.

    The final, partial epoch takes the longest prefix of a source's documents that fits its word
    budget. The remaining budget is filled first-fit from later documents, and one more document is
    added if that brings the total closer to the target.
    """
    doc_offsets = doc_offsets.withColumn("room", F.expr("wanted % source_size - start"))
    candidates = doc_offsets.filter("size > greatest(room, 0)").select(
        "source_no", "doc", "size", "room"
    )
    first_fit_docs = _select_first_fit(candidates, sort_key, materialize).selectExpr(
        "doc", "true AS fills"
    )
    shortfall = F.expr("max(room) - sum(IF(fills, size, 0)) AS gap")
    smallest_unselected = F.expr(
        "min(struct(size, doc)) FILTER (WHERE fills IS NULL) AS least"
    )
    source_shortfalls = (
        candidates.join(first_fit_docs, "doc", "left")
        .groupBy("source_no")
        .agg(shortfall, smallest_unselected)
    )
    round_up_docs = source_shortfalls.filter("least.size < 2 * gap").selectExpr(
        "least.doc", "true AS fills"
    )
    partial_epoch_expr = "IF(fills OR room >= greatest(size, 1), 1, 0)"
    return (
        doc_offsets.join(
            materialize(compact_partitions(first_fit_docs.union(round_up_docs))),
            "doc",
            "left",
        )
        .withColumn("epochs", F.expr(f"wanted DIV source_size + {partial_epoch_expr}"))
        .filter("epochs > 0")
        .withColumn("epoch", F.expr("explode(sequence(0, epochs - 1))"))
    )


def _select_first_fit(
    candidates: DataFrame, sort_key: Column, materialize: Materializer
) -> DataFrame:
    """Greedily select, in sort order, each candidate that fits its source's remaining budget.

    A source's budget is the ``room`` of its first candidate. Each iteration drops candidates larger
    than the budget, computes a running total over the rest and selects them up to the first
    overflow. Every iteration therefore selects at least one document from each source that has one
    that fits, and no single task scans a whole source.
    """
    selected = candidates.limit(0)
    while True:
        budgets = candidates.groupBy("source_no").agg(F.max("room").alias("gap"))
        eligible = candidates.join(F.broadcast(budgets), "source_no").filter(
            "size <= gap"
        )
        if eligible.isEmpty():
            return selected
        doc_offsets = with_exclusive_running_total(
            eligible, "source_no", sort_key, "doc", F.col("size"), "start"
        )
        doc_offsets = materialize(
            compact_partitions(
                doc_offsets.selectExpr(
                    "source_no", "doc", "size", "gap - start AS room"
                )
            )
        )
        selected = selected.union(doc_offsets.filter("size <= room"))
        candidates = doc_offsets.filter("size > room")


def _assign_blocks_to_shards(
    spark: SparkSession, block_counts: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                sources, blocks = get_shard_blocks(
                    block_counts, num_shards, shard, seed
                )
                shard_ids = np.full(len(blocks), shard, np.int32)
                yield pa.record_batch(
                    {"source_no": sources, "block": blocks, "shard": shard_ids}
                )

    blocks = spark.range(num_shards).mapInArrow(
        assign_blocks, "source_no long, block long, shard int"
    )
    # Avoid a broadcast: Spark estimates this side from the shard count, but it grows with the mix.
    return blocks.hint("shuffle_hash")
