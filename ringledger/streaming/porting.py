"""Streaming ingestion of number portability exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.clock import utc_now
from ringledger.functions.file_names import IS_PORTING_FILE, parse_file_date
from ringledger.operators.porting_ldif import (
    MIN_PORTING_FILE_BYTES,
    parse_porting_records,
)
from ringledger.plans.porting import refresh_counts
from ringledger.sources.folders import BLOCK_BYTES
from ringledger.storage.warehouse import Warehouse
from ringledger.streaming.feeds import Feed
from ringledger.streaming.folding import (
    append_batch,
    replace_file_rows,
    read_rows_from_files,
    start,
)


def ingest_porting_exports(warehouse: Warehouse, blocks: Feed) -> StreamingQuery:
    """Load each streamed file's records into the details table exactly once and refresh the counts.

    The state table holds the records and size of every file chunk received. Once a file's total
    size is large enough to rule out a failed transfer, its records replace any existing rows from
    that file, so a batch job can safely load the same directory.
    """
    state = warehouse.porting_arrivals

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_cols = parse_file_date().alias("mnp_date"), F.col("file_name").alias(
            "source_file"
        )
        sizes = batch_df.groupBy(*key_cols).agg(
            F.expr(f"sum({BLOCK_BYTES}) AS size_bytes")
        )
        updates = parse_porting_records(batch_df).unionByName(
            sizes, allowMissingColumns=True
        )
        append_batch(state, updates, batch_id)

        file_dates = dict(sizes.select("source_file", "mnp_date").collect())
        total_sizes = (
            read_rows_from_files(state, file_dates)
            .groupBy("source_file")
            .sum("size_bytes")
            .collect()
        )
        valid_files = {
            name: file_dates[name]
            for name, size in total_sizes
            if size >= MIN_PORTING_FILE_BYTES
        }
        records = (
            read_rows_from_files(state, valid_files)
            .filter("size_bytes IS NULL")
            .drop("size_bytes")
        )
        details_df = records.withColumn("processing_time", utc_now())
        replace_file_rows(warehouse.porting_details, details_df, valid_files)
        refresh_counts(warehouse)

    is_export = F.expr(IS_PORTING_FILE) & parse_file_date().isNotNull()
    return start(
        blocks.transform(lambda df: df.filter(is_export)), process_batch, state
    )
