"""Exactly-once writes of streaming micro-batches to tables.

These jobs accept arbitrarily late data, so no watermark could bound a state store. State is kept in
a Parquet table instead. A batch either appends to the affected date partitions or rewrites the hash
buckets of its keys, leaving all other state files unchanged. The last batch ID is committed
together with the data, so a batch that is replayed after a restart is detected.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringledger.storage.table import Table
from ringledger.streaming.feeds import Feed, Transform


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this batch or a later one has been committed to the table."""
    return table.notes().get("batch", -1) >= batch_id


def start(
    feed: Feed, process_batch: Callable[[DataFrame, int], None], state: Table
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` per batch and checkpoints under the state table."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(feed.rows_of(batch_df) if feed.rows_of else batch_df, batch_id)

    writer = feed.stream.writeStream.foreachBatch(on_batch)
    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(checkpointLocation=f"{state.path}/_offsets")


def append_batch(state: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch to the state table, unless it is already committed."""
    if not is_batch_committed(state, batch_id):
        state.append(batch_df, batch=batch_id)


def merge_batch(
    state: Table, updates: DataFrame, merge: Transform, batch_id: int
) -> None:
    """Merge updates into the affected partitions, unless the batch is already committed."""
    if not is_batch_committed(state, batch_id):
        affected = state.partitions_of(updates) if state.partitions() else []
        state.replace(
            merge(state.read(affected).unionByName(updates)), affected, batch=batch_id
        )


def read_rows_from_files(table: Table, file_dates: Mapping[str, date]) -> DataFrame:
    """Read the rows loaded from the given source files into their date partitions."""
    return table.read(file_dates.values()).filter(
        _source_file_filter(table, file_dates)
    )


def replace_file_rows(
    table: Table, df: DataFrame, file_dates: Mapping[str, date]
) -> None:
    """Replace the given source files' rows, however they were loaded, and keep all other rows."""
    if file_dates:
        retained_df = table.read(file_dates.values()).filter(
            ~_source_file_filter(table, file_dates)
        )
        table.replace(retained_df.unionByName(df), also=file_dates.values())


def _source_file_filter(table: Table, file_dates: Mapping[str, date]) -> Column:
    file_key = F.concat_ws("/", table.partition_by, "source_file")
    return file_key.isin([f"{day}/{name}" for name, day in file_dates.items()])
