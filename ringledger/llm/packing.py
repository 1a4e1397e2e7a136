"""Sequence packing of tokenised documents into fixed-length training rows, written as NumPy files.

Each task tokenises its own documents and packs them one shard at a time, so no tokens are shuffled.
A shard holds thousands of documents, enough for best-fit packing to leave almost no padding::

    <folder>/shards/<name>.ids.npy      token id matrix, which a trainer can memory-map
    <folder>/shards/<name>.layout.npz   cu_seqlens, row_offsets and position_ids
    <folder>/index/                     Parquet index with the location of each document segment
"""

import io
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.batching import batch_by_weight, rows_of
from ringledger.llm.best_fit import best_fit_decreasing
from ringledger.llm.columns import null_to_empty
from ringledger.llm.files import content_addressed_name, open_file, write_file
from ringledger.llm.vocabulary import Encoder, Vocabulary
from ringledger.storage.filesystem import Folder
from ringledger.storage.workspace import written

INDEX_SCHEMA = "doc_id long, part int, shard string, row int, start int, n_tokens int, ids_crc32 long"
_MIN_WEIGHT = 64


class PackedShard(NamedTuple):
    """Packed rows. ``position_ids`` restart at 0 with each segment and are 0 in the padding."""

    ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray
    row_offsets: np.ndarray

    def boundaries(self, row: int) -> np.ndarray:
        """Return a row's cumulative segment lengths, from 0 to the start of its padding."""
        return self.cu_seqlens[self.row_offsets[row] : self.row_offsets[row + 1]]


class _Segment(NamedTuple):
    doc_id: int | None
    part: int
    ids: np.ndarray


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    row_length: int = 4096,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Write the packed documents to a new directory and return its index, one row per segment.

    Every input row, including duplicates and null ids, is encoded as its tokens plus one EOS token;
    null or empty text yields only the EOS token. Only documents longer than a row are split, into
    parts 0, 1, ... with no tokens dropped. Rows are padded with the EOS token. Other columns are
    ignored, and empty input returns an empty index.
    """
    if vocabulary.encoder().end_id is None:
        raise ValueError("the vocabulary has no end-of-text token")
    output_dir = Folder(documents.sparkSession, output_dir).absolute()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        segments = _iter_segments(batches, encoder, row_length)
        for shard_segments in batch_by_weight(
            segments, lambda s: max(len(s.ids), _MIN_WEIGHT), shard_tokens
        ):
            yield _write_shard(shard_segments, output_dir, row_length, encoder.end_id)

    texts = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return written(
        texts.mapInArrow(pack_partition, INDEX_SCHEMA), f"{output_dir}/index"
    )


def read_shard(packed_dir: str, shard_name: str) -> PackedShard:
    """Load a packed shard by the name recorded in the index."""
    with open_file(f"{packed_dir}/shards/{shard_name}.ids.npy") as file:
        token_ids = np.load(io.BytesIO(file.read()))
    with open_file(f"{packed_dir}/shards/{shard_name}.layout.npz") as file:
        return PackedShard(token_ids, **np.load(io.BytesIO(file.read())))


def _iter_segments(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, row_length: int
) -> Iterator[_Segment]:
    token_dtype = np.min_scalar_type(encoder.size - 1)
    keyed_texts = (
        ((row_index, doc_id), text)
        for row_index, (doc_id, text) in enumerate(rows_of(batches))
    )
    for (_, doc_id), encoded in groupby(encoder.encode(keyed_texts), itemgetter(0)):
        chunks = [*map(itemgetter(1), encoded), [encoder.end_id]]
        token_ids = np.concatenate([np.asarray(chunk, token_dtype) for chunk in chunks])
        for part, start in enumerate(range(0, len(token_ids), row_length)):
            yield _Segment(doc_id, part, token_ids[start : start + row_length])


def _write_shard(
    segments: list[_Segment], output_dir: str, row_length: int, pad_token_id: int
) -> pa.RecordBatch:
    lengths = np.array([len(segment.ids) for segment in segments], np.int32)
    rows, starts = best_fit_decreasing(lengths, row_length)
    token_ids = np.full(
        (rows.max() + 1, row_length), pad_token_id, segments[0].ids.dtype
    )
    position_range = np.arange(row_length, dtype=np.min_scalar_type(row_length))
    position_ids = np.zeros(token_ids.shape, position_range.dtype)
    for segment, row, start, length in zip(segments, rows, starts, lengths):
        token_ids[row, start : start + length] = segment.ids
        position_ids[row, start : start + length] = position_range[:length]

    order = np.lexsort((starts, rows))
    cu_seqlens = np.insert(
        (starts + lengths)[order], np.flatnonzero(starts[order] == 0), 0
    )
    row_offsets = np.append(np.flatnonzero(cu_seqlens == 0), len(cu_seqlens))
    ids_buffer = io.BytesIO()
    layout_buffer = io.BytesIO()
    np.save(ids_buffer, token_ids)
    np.savez_compressed(
        layout_buffer,
        position_ids=position_ids,
        cu_seqlens=cu_seqlens,
        row_offsets=row_offsets,
    )
    shard_name = content_addressed_name(ids_buffer.getvalue() + cu_seqlens.tobytes())
    write_file(f"{output_dir}/shards/{shard_name}.ids.npy", ids_buffer.getbuffer())
    write_file(
        f"{output_dir}/shards/{shard_name}.layout.npz", layout_buffer.getbuffer()
    )
    return pa.record_batch(
        {
            "doc_id": pa.array([segment.doc_id for segment in segments], pa.int64()),
            "part": pa.array([segment.part for segment in segments], pa.int32()),
            "shard": pa.repeat(shard_name, len(segments)),
            "row": rows,
            "start": starts,
            "n_tokens": lengths,
            "ids_crc32": pa.array(
                [zlib.crc32(segment.ids) for segment in segments], pa.int64()
            ),
        }
    )
