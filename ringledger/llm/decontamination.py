"""Find documents that contain a benchmark item, either exactly or within a few word edits.

The search scans the corpus without shuffling it. The benchmark is broadcast in blocks of bounded
size, with one scan per block, so a benchmark of any size can be searched in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.batching import batch_by_weight
from ringledger.llm.columns import document_key, wrap_with_key, null_to_empty
from ringledger.llm.edit_search import PieceIndex, split_normalized_words
from ringledger.storage.table import empty_frame
from ringledger.storage.workspace import materialize_lookup

_MATCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("item_id", "distance", "end_word")}
)
_LEAK_SCHEMA = (
    "doc struct<id: long, hash: long>, item_id long, distance long, end_word long"
)


@dataclass(frozen=True)
class Tolerance:
    """Limits on word insertions, deletions and substitutions when matching a benchmark item.

    An item's edit budget is ``edit_percent`` of its word count, rounded down, however short that
    makes its pieces; at least one word must remain unchanged. Items shorter than ``min_words``
    never match, because they occur in any text by chance and are not evidence of contamination.
    """

    edit_percent: int = 20
    min_words: int = 4

    def budget(self, num_words: int) -> int:
        """Return the maximum edits for an item of ``num_words`` words, or -1 if it is too short."""
        if num_words < self.min_words:
            return -1
        return min(num_words * self.edit_percent // 100, num_words - 1)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    block_chars: int = 1 << 22,
) -> DataFrame:
    """Return one row for each input row and benchmark item that it contains.

    ``doc`` identifies the document, ``distance`` is the minimum word edit distance, and ``end_word``
    is the number of words up to the end of the matching passage. Items are deduplicated by text,
    keeping the smallest ``item_id``. Texts are never truncated, and null texts are treated as
    empty. Other columns are ignored. If either input is empty, the result is empty.
    """
    items = benchmark.groupBy(null_to_empty("text").alias("text")).agg(F.min("item_id"))
    text = null_to_empty("text")
    texts = documents.select(document_key(text).alias("doc"), text.alias("text"))
    blocks = batch_by_weight(
        map(tuple, items.toLocalIterator()), lambda item: len(item[0]), block_chars
    )
    block_leaks = [_search_benchmark_block(texts, block, tolerance) for block in blocks]
    return reduce(
        DataFrame.union,
        block_leaks or [empty_frame(documents.sparkSession, _LEAK_SCHEMA)],
    )


def build_contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Report whether each input row is ``contaminated``, including duplicates and null ids.

    ``n_items`` is the number of matched items. ``item_id`` and ``distance`` describe the closest
    match, with ties broken by smallest id, and are null for a clean document.
    """
    closest = F.min(F.struct("distance", "item_id")).alias("closest")
    summary = (
        leaks.distinct().groupBy("doc").agg(F.count("*").alias("n_items"), closest)
    )
    keys = documents.select(document_key(null_to_empty("text")).alias("doc"))
    return keys.join(summary, "doc", "left").selectExpr(
        "doc.id AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "closest.distance",
    )


def drop_contaminated_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents with no leaks, preserving all columns."""
    keyed_documents = wrap_with_key(
        documents, document_key(null_to_empty("text")), "doc"
    )
    return keyed_documents.join(leaks, "doc", "left_anti").select("row.*")


def _search_benchmark_block(
    texts: DataFrame, block: list[tuple[str, int]], tolerance: Tolerance
) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            (item_id, split_normalized_words(text))
            for text, item_id in broadcast_block.value
        )
        items = [
            (item_id, words)
            for item_id, words in tokenized
            if tolerance.budget(len(words)) >= 0
        ]
        index = PieceIndex((words, tolerance.budget(len(words))) for _, words in items)
        for batch in batches:
            matches = [
                (row_index, items[item_index][0], distance, end)
                for row_index, text in enumerate(batch["text"])
                for item_index, distance, end in index.matches(
                    split_normalized_words(text.as_py())
                )
            ]
            if matches:
                row_indices, *match_cols = map(list, zip(*matches))
                yield pa.record_batch(match_cols, _MATCH_SCHEMA).add_column(
                    0, "doc", batch["doc"].take(row_indices)
                )

    leaks = materialize_lookup(texts.mapInArrow(search, _LEAK_SCHEMA))
    broadcast_block.unpersist()
    return leaks
