"""Work directories, checkpointing and materialization on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ringledger.storage.filesystem import OutputFolder, literal_path

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="ringledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, path: str) -> DataFrame:
    """Materialize a DataFrame by writing it to a new Parquet directory and reading it back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics and allows column pruning.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup derived from a large table so that joins are planned on its real size.

    If it is small, Spark then broadcasts it before shuffling the other side. See :func:`written`.
    """
    return written(lookup_df, work_folder(lookup_df.sparkSession, "lookup"))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate DataFrames with :func:`written`.

    The files are deleted on exit, so results needed later must be written elsewhere before then.
    """
    root = OutputFolder(spark, get_checkpoint_root(spark))
    scratch_dir = root.new_name(f"{purpose}-")
    try:
        yield lambda df: written(df, f"{root.path}/{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        root.discard(scratch_dir)
