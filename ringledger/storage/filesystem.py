"""Directory listings and small-file I/O on any file system Spark supports (local, HDFS, S3...)."""

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers do not expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._new_path = self._class("fs.Path")
        self._fs = self._at("").getFileSystem(self._conf)

    def absolute(self) -> str:
        """Return the fully qualified path, which is valid from any working directory."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the given file or directory exists."""
        return self._fs.exists(self._at(name))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return self._fs.isFile(self._at(""))

    def matching(self, pattern: str, subdir: str = "") -> list[str]:
        """Return the sorted names that match a glob pattern, relative to ``subdir``."""
        glob = self._new_path(f"{literal_path(self.path)}/{subdir}/{pattern}")
        paths = self._class("fs.FileUtil").stat2Paths(self._fs.globStatus(glob))
        # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
        scala_runtime = getattr(self._jvm, "scala.runtime.ScalaRunTime")
        joined = scala_runtime.genericWrapArray(paths).mkString("\0")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined.split("\0") if path
        )

    def file_sizes(self) -> dict[str, int]:
        """Return the stored size in bytes of each file in the directory (non-recursive)."""
        if not self.exists():
            raise FileNotFoundError(f"no such folder: {self.path}")
        entries = self._fs.listStatus(self._at(""))
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def read(self, name: str) -> bytes:
        """Read a small file into memory, decompressing it based on its extension."""
        path = self._at(name)
        codec = self._codecs.getCodec(path)
        stream = self._fs.open(path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Create a new text file."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Fails if the target exists."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    @cached_property
    def _codecs(self):
        return self._class("io.compress.CompressionCodecFactory")(self._conf)

    def _class(self, name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{name}")

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class OutputFolder(Folder):
    """A directory that tracks the subdirectories it allocates and can delete only those."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._created: set[str] = set()

    def new_name(self, prefix: str) -> str:
        """Allocate a unique name for a subdirectory that this run is about to write."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._created.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a subdirectory if this instance allocated it; otherwise do nothing."""
        if name in self._created:
            self._created.discard(name)
            self._fs.delete(self._at(name), True)
