"""Text file sources, backed by a directory or by a landing table.

A job first inspects the listing, which has one row per file, and then reads only the files it
selects. Line and block numbers define the order within a file but may not be consecutive.
"""

import logging
import operator
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.text import strip_invalid_utf8
from ringledger.operators.groups import with_greatest_before
from ringledger.schemas import LDIF_BLOCKS, TEXT_LINES
from ringledger.storage.filesystem import Folder, literal_path
from ringledger.storage.table import empty_frame
from ringledger.storage.workspace import materialize_lookup

log = logging.getLogger(__name__)

STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
BLOCK_BYTES = "octet_length(body) + 2"
FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# Spark assigns splits to tasks by size, so row IDs alone do not follow file order. The upper bits
# therefore hold the split's rank in its file; a shorter final split ranks higher and stays last.
_ROW_BITS = 33
_SPLIT_RANK = "_metadata.file_block_start DIV greatest(_metadata.file_block_length, 1)"
RECORD_NO = (
    f"shiftleft(least({_SPLIT_RANK}, {2 ** (62 - _ROW_BITS)}), {_ROW_BITS}) "
    f"+ (monotonically_increasing_id() & {2**_ROW_BITS - 1}) + 1"
)

_SMALL_FILE_BYTES = 4096
_LINES_PER_RANGE = 1 << 16
_BLOCKS_PER_GROUP = 1000


class FileSet(ABC):
    """Base class for a set of files that are read as numbered lines or blocks."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return one row per file, with ``file_name`` and ``size_bytes``."""

    @abstractmethod
    def read(self, file_names: Collection[str]) -> DataFrame:
        """Read the lines or blocks of the given files."""


class LandedFiles(FileSet):
    """Files stored in a landing table of LDIF blocks or text lines."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def listing(self) -> DataFrame:
        size_expr = (
            BLOCK_BYTES
            if "body" in self._rows.columns
            else "octet_length(line_text) + 1"
        )
        return self._rows.groupBy("file_name").agg(
            F.expr(f"sum({size_expr}) AS size_bytes")
        )

    def read(self, file_names: Collection[str]) -> DataFrame:
        return self._rows.filter(F.col("file_name").isin(list(file_names)))


class TextFolder(FileSet):
    """A directory of plain or compressed text files, read line by line."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        sizes = self._folder.file_sizes()
        self._sizes = {
            name: size for name, size in sizes.items() if name[0] not in "._"
        }
        if hidden_files := sorted(sizes.keys() - self._sizes.keys()):
            log.warning(
                "%s: Spark does not read these hidden files: %s", path, hidden_files
            )

    def listing(self) -> DataFrame:
        columns = {
            "file_name": pa.array(self._sizes.keys(), pa.string()),
            "size_bytes": pa.array(list(map(self._size, self._sizes)), pa.int64()),
        }
        return self._spark.createDataFrame(pa.table(columns))

    def read(self, file_names: Collection[str]) -> DataFrame:
        if not file_names:
            return empty_frame(self._spark, TEXT_LINES)
        return read_lines(self._spark, self._paths(file_names))

    def _size(self, name: str) -> int:
        return self._sizes[name]

    def _paths(self, file_names: Collection[str]) -> list[str]:
        return [literal_path(f"{self._folder.path}/{name}") for name in file_names]


class LdifFolder(TextFolder):
    """A directory of LDIF exports, read as blocks delimited by blank lines.

    A first pass detects the line ending (LF or CRLF) of each file's blank lines, and the file is
    then read in parallel splits with that delimiter. Files with mixed endings are read by line and
    grouped instead. Gzip is not splittable, so its blocks are repartitioned before the much slower
    parsing step.
    """

    gzip_bytes_per_task = 4 << 20

    def read(self, file_names: Collection[str]) -> DataFrame:
        files_by_format = defaultdict(list)
        line_endings = self._line_ends(file_names)
        for name in file_names:
            files_by_format[
                line_endings.get(name, ("\n",)), name.endswith(".gz")
            ].append(name)
        blocks = empty_frame(self._spark, LDIF_BLOCKS)
        for (endings, is_gzipped), file_group in files_by_format.items():
            if len(endings) > 1:
                blocks = blocks.union(
                    _read_blocks_by_line(self._spark, self._paths(file_group))
                )
                continue
            df = _read_records(
                self._spark, self._paths(file_group), lineSep=2 * endings[0]
            )
            df = df.toDF(*blocks.columns)
            num_tasks = (
                sum(self._sizes[name] for name in file_group)
                // self.gzip_bytes_per_task
            )
            if is_gzipped and num_tasks > len(file_group):
                df = df.repartition(
                    num_tasks, F.expr(f"block_no DIV {_BLOCKS_PER_GROUP}")
                )
            blocks = blocks.union(df)
        return blocks

    def _line_ends(self, file_names: Collection[str]) -> dict[str, tuple[str, ...]]:
        """Map each file that has blank lines to the distinct line endings of those lines."""
        if not file_names:
            return {}
        reader = self._spark.read.options(**STRICT_READ_OPTIONS, lineSep="\n").format(
            "text"
        )
        blank_lines = reader.load(self._paths(file_names)).filter(
            F.col("value").isin("", "\r")
        )
        endings_expr = F.sort_array(F.collect_set(F.concat("value", F.lit("\n"))))
        by_file = (
            blank_lines.selectExpr(f"{FILE_NAME} AS name", "value")
            .distinct()
            .groupBy("name")
        )
        return {
            name: tuple(endings)
            for name, endings in by_file.agg(endings_expr).collect()
        }

    def _size(self, name: str) -> int:
        """Return the file size; small exports use uncompressed block size, as in a landing table."""
        stored_size = self._sizes[name]
        if stored_size > _SMALL_FILE_BYTES or not name.endswith((".ldif", ".ldif.gz")):
            return stored_size
        try:
            content = self._folder.read(name).strip(b"\r\n")
        except Py4JJavaError:
            log.warning("%s cannot be unpacked; its stored size counts", name)
            return stored_size
        return sum(
            len(body) + 2 for body in re.split(rb"(?:\r?\n){2,}", content) if body
        )


def read_lines(
    spark: SparkSession, paths: str | list[str], keywords: Sequence[str] = ("",)
) -> DataFrame:
    """Read text files or directories as ``file_name``, ``line_no`` and ``line_text``.

    The result is materialized to keep line numbers stable. Parsers scan it several times, and a
    rescan after the cluster is resized could split the files, and so number the lines, differently.
    Lines that contain none of the ``keywords`` are blanked before materializing.
    """
    has_keyword = reduce(operator.or_, map(F.col("text").contains, keywords))
    lines = _read_records(spark, paths).withColumn(
        "text", F.when(has_keyword, F.col("text"))
    )
    return materialize_lookup(
        lines.fillna("").toDF("file_name", "line_no", "line_text")
    )


def read_number_lists(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read uploaded lists, one per file, with one phone number or IMSI per line."""
    return _read_records(spark, paths).toDF("list_name", "line_no", "line_text")


def read_switch_logs(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read terminal logs as ``file_name`` and ``log_text``, one row per file."""
    logs = _read_records(spark, paths, wholetext="true")
    return logs.select("file_name", F.col("text").alias("log_text"))


def _read_records(
    spark: SparkSession, paths: str | list[str], **options: str
) -> DataFrame:
    records = (
        spark.read.format("text").options(**STRICT_READ_OPTIONS, **options).load(paths)
    )
    return records.select(
        F.expr(f"{FILE_NAME} AS file_name"),
        F.expr(f"{RECORD_NO} AS record_no"),
        strip_invalid_utf8(F.col("value")).alias("text"),
    )


def _read_blocks_by_line(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Build blocks by grouping lines on the nearest preceding blank line."""
    lines = materialize_lookup(_read_records(spark, paths, lineSep="\n"))
    is_blank = F.col("text").isin("", "\r")
    line_no = F.col("record_no")
    range_id = F.expr(f"record_no DIV {_LINES_PER_RANGE}")
    keyed_lines = with_greatest_before(
        lines, ["file_name"], range_id, line_no, is_blank, "after"
    )
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_no, "text")))["text"], "\n"
    )
    blocks = keyed_lines.filter(~is_blank).groupBy(
        "file_name", F.coalesce("after", F.lit(0))
    )
    return blocks.agg(F.regexp_replace(body, r"\r\z", ""))
