"""Plain Parquet or CSV tables with daily Hive-style partitions that any reader can scan::

    <table>/cdrtime=2026-01-04/part-0000.parquet

Spark's built-in overwrite deletes a partition before its new files are in place, so an interrupted
job can lose data. Here Spark writes to a hidden staging directory, and partitions are then swapped
in by renaming. During the swap, the ``_unfinished`` manifest lists the renames so that the next job
can complete them after a failure.

A ``Table`` instance only deletes data that it wrote itself. Other replaced or expired partitions
are moved to ``_retired``, which readers ignore. Concurrent writers are not supported.
"""

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringledger.session import tune_for_write
from ringledger.storage.filesystem import OutputFolder, literal_path

Partition = date | int

BUCKETS = 32
SWAP_SECONDS = 60
_BUCKET_COLUMN = "bucket"
_NOTES = "_notes-"
_STAGING = "_staging-"
_RETIRED = "_retired"
_UNFINISHED = "_unfinished"


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .selectExpr(f"CAST(NULL AS struct<{schema}>) AS row")
        .select("row.*")
    )


@dataclass
class Table:
    """A table with a fixed schema, partitioned by a date column or by a hash of ``bucket_by``.

    ``file_per_day`` is intended for summary tables, which have few rows per day at any scale.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    bucket_by: Sequence[str] = ()
    file_per_day: bool = False
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    _own_files: set[str] = field(default_factory=set, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._folder.exists()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._folder.create()

    def versions(self) -> dict[Partition, str]:
        """Return a hash of each non-empty partition's file names, which are unique per write."""
        files = self._files().items()
        return {
            key: sha256(" ".join(names).encode()).hexdigest()[:16]
            for key, names in files
        }

    def partitions(self) -> list[Partition]:
        """Return the non-empty partitions in ascending order."""
        return sorted(self._files())

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions that ``rows`` belong to."""
        return [key for (key,) in rows.select(self._partition()).distinct().collect()]

    def notes(self) -> dict:
        """Return the metadata committed with the data, such as the last applied batch ID."""
        self._settle()
        metadata_files = self._folder.matching(f"{_NOTES}*")
        return (
            json.loads(self._folder.read(metadata_files[0])) if metadata_files else {}
        )

    def locations(self, subset: Iterable[Partition] | None = None) -> list[str]:
        """Return the paths of the non-empty partitions, optionally limited to ``subset``."""
        keys = (
            self.partitions()
            if subset is None
            else sorted(self._files().keys() & set(subset))
        )
        return [f"{self._folder.path}/{self._name(key)}" for key in keys]

    def read(self, subset: Iterable[Partition] | None = None) -> DataFrame:
        """Read all partitions or those in ``subset``. The result is valid until they are replaced.

        Columns missing from a file are null.
        """
        root = self._folder.path
        paths = self.locations(subset)
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        paths = list(map(literal_path, [root] if subset is None else paths))
        return (
            reader.options(**self.options, basePath=root).load(paths).to(self._columns)
        )

    def overwrite(
        self,
        rows: DataFrame,
        origins: Mapping[Partition, str] | None = None,
        **metadata,
    ) -> None:
        """Overwrite the entire table."""
        self.replace(rows, self.partitions(), origins, **metadata)

    def replace(
        self,
        rows: DataFrame,
        also: Iterable[Partition] = (),
        origins: Mapping[Partition, str] | None = None,
        **metadata,
    ) -> list[Partition]:
        """Overwrite the partitions that ``rows`` belong to and return their keys.

        Partitions in ``also`` are replaced even if they receive no rows. ``origins`` records
        the source version of each partition, for use by :meth:`outdated`.
        """
        staging, staged = self._stage(rows)
        self._swap(
            staging,
            list(map(self._name, staged)),
            {*also, *staged},
            origins or {},
            metadata,
        )
        return sorted(staged)

    def append(self, rows: DataFrame, **metadata) -> None:
        """Append rows without modifying existing data files."""
        staging, staged = self._stage(rows)
        self._swap(
            staging,
            [name for names in staged.values() for name in names],
            set(),
            {},
            metadata,
        )

    def drop(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions without rewriting the others."""
        if to_drop := self._files().keys() & set(partitions):
            self._swap(self._folder.new_name(_STAGING), [], to_drop, {}, {})

    def outdated(self, origins: Mapping[Partition, str]) -> dict[Partition, str]:
        """Return the entries of ``origins`` that differ from the recorded source versions."""
        recorded = self.notes().get("origins", {})
        return {
            key: origin
            for key, origin in origins.items()
            if recorded.get(str(key)) != origin
        }

    def refresh_from(
        self, source: "Table", transform: Callable[[DataFrame], DataFrame]
    ) -> list[Partition]:
        """Recompute the partitions that are new or changed in ``source`` and return their keys."""
        stale = self.outdated(source.versions())
        if stale:
            self.replace(transform(source.read(stale)), also=stale, origins=stale)
        return sorted(stale)

    def obsolete(self) -> list[str]:
        """List hidden directories no longer needed: retired partitions and abandoned writes."""
        self._settle()
        names = self._folder.matching(f"{_RETIRED}/*") + self._folder.matching(
            f"{_STAGING}*"
        )
        return [f"{self._folder.path}/{name}" for name in names]

    @cached_property
    def _folder(self) -> OutputFolder:
        return OutputFolder(self.spark, self.path)

    @cached_property
    def _columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _partition(self) -> Column:
        if self.partition_by:
            return F.col(self.partition_by)
        return (
            F.pmod(F.hash(*self.bucket_by), F.lit(BUCKETS))
            if self.bucket_by
            else F.lit(0)
        )

    def _name(self, key: Partition | str) -> str:
        return f"{self.partition_by or _BUCKET_COLUMN}={key}"

    def _files(self, subdir: str = "") -> dict[Partition, list[str]]:
        self._settle()
        files = defaultdict(list)
        parse_key = date.fromisoformat if self.partition_by else int
        for name in self._folder.matching(f"{self._name('*')}/[!._]*", subdir):
            files[parse_key(name.partition("/")[0].partition("=")[2])].append(name)
        return files

    def _stage(self, rows: DataFrame) -> tuple[str, dict[Partition, list[str]]]:
        staging = self._folder.new_name(_STAGING)
        partition_col = self.partition_by or _BUCKET_COLUMN
        rows = rows.to(self._columns)
        if not self.partition_by:
            rows = rows.withColumn(_BUCKET_COLUMN, self._partition())
        if self.bucket_by:
            rows = rows.hint("rebalance", _BUCKET_COLUMN)
        if self.file_per_day:
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, partition_col
            )
            rows = rows.sortWithinPartitions(partition_col, *rows.columns)
        writer = (
            tune_for_write(rows).write.format(self.file_format).options(**self.options)
        )
        writer.save(f"{self._folder.path}/{staging}", partitionBy=partition_col)
        return staging, self._files(staging)

    def _swap(
        self,
        staging: str,
        staged_paths: list[str],
        to_remove: set[Partition],
        origins: Mapping[Partition, str],
        metadata: dict,
    ) -> None:
        metadata = self.notes() | metadata
        changed_keys = set(map(str, to_remove))
        recorded = metadata.pop("origins", {})
        unchanged = {
            key: origin for key, origin in recorded.items() if key not in changed_keys
        }
        if unchanged or origins:
            metadata["origins"] = unchanged | {
                str(key): origin for key, origin in origins.items()
            }
        if metadata:
            staged_paths = [*staged_paths, f"{_NOTES}{uuid.uuid4().hex}"]
            self._folder.write(
                f"{staging}/{staged_paths[-1]}", json.dumps(metadata, indent=1)
            )
        self._own_files.update(staged_paths, *self._files(staging).values())

        replaced = {
            self._name(key): names
            for key, names in self._files().items()
            if key in to_remove
        }
        replaced |= {name: [name] for name in self._folder.matching(f"{_NOTES}*")}
        trash_dir = f"{staging}/replaced"
        retired_dir = f"{_RETIRED}/{uuid.uuid4().hex}"
        renames = [
            (
                name,
                f"{trash_dir if self._own_files.issuperset(files) else retired_dir}/{name}",
            )
            for name, files in replaced.items()
        ]
        self._publish(
            staging, renames + [(f"{staging}/{name}", name) for name in staged_paths]
        )
        self._folder.discard(staging)

    def _publish(self, staging: str, renames: list[tuple[str, str]]) -> None:
        manifest_path = f"{staging}/{_UNFINISHED}"
        self._folder.write(
            manifest_path, json.dumps([*renames, (_UNFINISHED, manifest_path)])
        )
        self._folder.rename(manifest_path, _UNFINISHED)
        self._finish_swap()

    def _settle(self) -> None:
        """Wait for another job's swap. On timeout, assume that job failed and complete the swap."""
        deadline = time.monotonic() + SWAP_SECONDS
        while self._folder.exists(_UNFINISHED):
            time.sleep(0.1)
            if time.monotonic() > deadline:
                self._finish_swap()

    def _finish_swap(self) -> None:
        for source, target in json.loads(self._folder.read(_UNFINISHED)):
            if not self._folder.exists(target):
                self._folder.rename(source, target)
