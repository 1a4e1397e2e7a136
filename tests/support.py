"""Helpers for building input rows and comparing results."""

import csv
import gzip
from collections import Counter
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ringledger.schemas import INPUT_TABLES, SNAPSHOTS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def make_subscriber_entry(mscid: str, **attributes: str) -> str:
    """Build an LDIF entry for a subscriber export."""
    lines = [f"{name}: {value}" for name, value in attributes.items()]
    return "\n".join([f"dn: serv=CSPS,mscId={mscid},dc=example", *lines])


def make_porting_export(*records: tuple[str, str]) -> str:
    """Build a porting export from (MSISDN, code) pairs, padded to pass the minimum size check."""
    entries = [f"MSISDN: {msisdn}\nNPREFIX:: {code}=" for msisdn, code in records]
    return "\n\n".join(["#" * 100, *entries])


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write the files, gzipping those ending in .gz, and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        raw = content.encode() if isinstance(content, str) else content
        (output_dir / name).write_bytes(
            gzip.compress(raw) if name.endswith(".gz") else raw
        )
    return str(output_dir)


def make_snapshot_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a snapshot DataFrame with defaults for the non-nullable columns."""
    defaults = {"cdrtime": date(2026, 1, 3), "source_file": "export.ldif"}
    rows_with_defaults = (
        {"mscid": f"m{n}", "msisdn": f"2011{n}"} | defaults | row
        for n, row in enumerate(rows)
    )
    return make_df(spark, SNAPSHOTS, rows_with_defaults)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table with a DDL schema. Columns missing from a dict row are null."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{v:.9f}" if isinstance(v, float) else v for v in row) for row in rows
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in data_dir and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the DataFrame matches the query's columns and rows, and return the row count."""
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == (
        [],
        [],
    ), data_dir
    return len(rows)


def read_csv(export_dir: str | Path) -> list[dict[str, str]]:
    """Read the rows of a CSV export in part-file order."""
    rows = []
    for part_file in sorted(Path(export_dir).rglob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows
