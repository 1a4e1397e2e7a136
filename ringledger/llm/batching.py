"""Batching helpers that keep task memory bounded regardless of row size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def batch_by_weight[T](
    items: Iterable[T], weight_fn: Callable[[T], int], max_weight: int
) -> Iterator[list[T]]:
    """Batch consecutive items up to ``max_weight``. An oversized item gets its own batch."""
    batch, batch_weight = [], 0
    for item in items:
        weight = weight_fn(item)
        if batch and batch_weight + weight > max_weight:
            yield batch
            batch, batch_weight = [], 0
        batch.append(item)
        batch_weight += weight
    if batch:
        yield batch


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting only one row at a time to Python objects."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(scalar.as_py() for scalar in row)
