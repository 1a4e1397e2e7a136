"""Streaming sources: growing Parquet tables and drop folders."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from ringledger.sources.folders import FILE_NAME, STRICT_READ_OPTIONS, LdifFolder
from ringledger.storage.filesystem import Folder, literal_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTES_PER_BATCH = 1 << 40

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame and its trigger interval.

    Without an ``interval`` such as '1 minute', a job processes the available data and then stops.
    If the stream holds only references to the data, ``rows_of`` loads the rows of each micro-batch.
    """

    stream: DataFrame
    rows_of: Transform | None = None
    interval: str | None = None

    def transform(self, func: Transform) -> "Feed":
        """Return a feed with a row-wise transform applied where Spark can push it into the scan."""
        if self.rows_of is None:
            return replace(self, stream=func(self.stream))
        return replace(self, rows_of=lambda batch_df: func(self.rows_of(batch_df)))


def table_feed(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Feed:
    """Stream rows from a Parquet file, or from files arriving in a directory or its partitions.

    Every new file is treated as new rows, even if it replaces another file.
    """
    source = Folder(spark, path)
    fields = StructType.fromDDL(schema)
    if not source.exists():
        raise FileNotFoundError(f"there is nothing to stream at {path}")
    pattern = literal_path(source.path)
    if source.is_file():
        # Spark streams a single file only if its path is a glob pattern.
        parent_dir, separator, name = pattern.rpartition("/")
        pattern = f"{parent_dir}{separator}{{{name}}}"
    # Spark puts a date partition column, parsed from the directory name, after the data columns.
    read_schema = StructType(
        sorted(fields, key=lambda field: field.dataType == DateType())
    )
    reader = spark.readStream.schema(read_schema).options(
        **_build_stream_options(files_per_batch)
    )
    return Feed(reader.parquet(pattern).select(fields.names), interval=interval)


def drop_folder_feed(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> Feed:
    """Stream blocks from LDIF files arriving in a directory. Files must be complete when moved in.

    The stream carries only file names; each micro-batch then reads its files in parallel splits.
    """

    def read_blocks(batch_df: DataFrame) -> DataFrame:
        return LdifFolder(spark, path).read(
            [row.file_name for row in batch_df.collect()]
        )

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        pathGlobFilter="*.{ldif,ldif.gz}", **_build_stream_options(files_per_batch)
    )
    file_names = reader.load(literal_path(path)).selectExpr(f"{FILE_NAME} AS file_name")
    return Feed(file_names, read_blocks, interval)


def _build_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build options that cap batch size, so little work is lost if a long catch-up is interrupted."""
    if files_per_batch:
        return STRICT_READ_OPTIONS | {"maxFilesPerTrigger": str(files_per_batch)}
    return STRICT_READ_OPTIONS | {"maxBytesPerTrigger": str(_BYTES_PER_BATCH)}
