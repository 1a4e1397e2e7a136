"""Assign documents to shards of similar byte size, co-locating documents with identical text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.columns import wrap_with_key, null_to_empty
from ringledger.llm.label_propagation import partition_graph
from ringledger.llm.running_totals import with_exclusive_running_total
from ringledger.operators.partitioning import join_lookup
from ringledger.storage.workspace import materialize_lookup

_RECORD_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class ShardingResult:
    """Metrics for each input row, and the ``shard`` assigned to each document's ``node``."""

    rows: DataFrame
    placement: DataFrame

    def report(self) -> DataFrame:
        """Return each row's ``size``, ``text_crc32``, ``shard`` and 0-based ``slot`` in the shard."""
        assigned = join_lookup(
            self.rows.drop("content"), self.placement, ["node"], "inner"
        )
        with_slots = with_exclusive_running_total(
            assigned, "shard", F.col("node"), "doc_id", F.lit(1), "slot"
        )
        return with_slots.select(
            "doc_id", "size", "text_crc32", F.col("shard").cast("int"), "slot"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Add a ``shard`` column to the documents, replacing any existing column of that name."""
        keyed = wrap_with_key(documents.drop("shard"), _build_node_id(), "node")
        assigned = keyed.join(self.placement.hint("shuffle_hash"), "node")
        return assigned.select("row.*", F.col("shard").cast("int"))


def shard_documents(documents: DataFrame, num_shards: int = 24) -> ShardingResult:
    """Build a graph that links documents with identical text, and partition it into shards.

    A row's size is the UTF-8 byte length of its text plus 8; null text is treated as empty. Rows
    with the same id and text, including null ids, are all counted and share a shard. A text that
    exceeds the shard size gets its own shard. Other columns are ignored, and empty input yields no
    rows. To use other kinds of edges, call :func:`partition_graph` directly.
    """
    content = null_to_empty("text").cast("binary")
    row_metrics = materialize_lookup(
        documents.select(
            "doc_id",
            _build_node_id().alias("node"),
            F.xxhash64(content).alias("content"),
            (F.length(content) + _RECORD_OVERHEAD_BYTES).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
        )
    )
    nodes = row_metrics.groupBy("node").agg(F.sum("size").alias("size"))
    groups = row_metrics.groupBy("content").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    members = row_metrics.select("content", F.col("node").alias("b"))
    edges = join_lookup(members, groups.filter("a < last"), ["content"], "inner")
    return ShardingResult(row_metrics, partition_graph(nodes, edges, num_shards))


def _build_node_id() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), null_to_empty("text"))
