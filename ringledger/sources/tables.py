"""Readers for Parquet tables, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringledger.schemas import INPUT_TABLES, SNAPSHOTS
from ringledger.storage.exports import CSV_OPTIONS
from ringledger.storage.filesystem import Folder, literal_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return a table's path in a data directory or warehouse, or None if it does not exist."""
    folder = Folder(spark, str(data_dir))
    matches = (entry for entry in (f"{name}.parquet", name) if folder.exists(entry))
    return next((f"{folder.path}/{entry}" for entry in matches), None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a directory of Parquet tables or the warehouse that maintains it."""
    path = find_table(spark, data_dir, name) or table_path(data_dir, name)
    return read_file(spark, path, INPUT_TABLES[name])


def read_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet, or CSV if the path ends in ``.csv``. A CSV header must match the schema."""
    reader = spark.read.schema(schema)
    if not path.endswith(".csv"):
        return reader.parquet(literal_path(path)).to(StructType.fromDDL(schema))
    strict_reader = reader.options(
        **CSV_OPTIONS, mode="FAILFAST", enforceSchema="false"
    )
    return strict_reader.csv(literal_path(path))


def read_external_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read a subscriber lake written by another tool, with one ``cdrtime=`` partition per day.

    The schema is explicit rather than inferred from an arbitrary file, so columns missing from
    older partitions are null. Uncommitted output under ``_temporary`` is ignored.
    """
    return spark.read.schema(SNAPSHOTS).parquet(literal_path(path))
