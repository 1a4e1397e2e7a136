"""Test that table copies and serving writes scale in task count rather than task size."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ringledger.operators import partitioning
from ringledger.operators.partitioning import repartition_for_write
from ringledger.queries import loading, streams
from ringledger.queries.plain_sql import load_query_sql
from ringledger.schemas import SNAPSHOTS
from ringledger.storage.table import Table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_subscriber_entry,
    write_tables,
)

EXPIRED = date(2025, 12, 1)
YESTERDAY = date(2026, 1, 3)


def max_rows_per_file(table: Table) -> int:
    return max(
        pq.read_metadata(path).num_rows
        for path in Path(table.path).glob("*=*/*.parquet")
    )


@pytest.fixture
def small_tasks(monkeypatch, settings):
    """Target 100 subscriber rows or 800 porting rows per task, with two shuffle partitions."""
    monkeypatch.setattr(partitioning, "_CELLS_PER_TASK", 5600)
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def large_days(small_tasks, tmp_path) -> str:
    """Write synthetic tables that need several tasks per date and a resent export for one date."""
    keys = [(day, f"2011{n}") for day in (EXPIRED, YESTERDAY) for n in range(2000)]
    snapshots = [
        {
            "cdrtime": day,
            "mscid": f"m{msisdn}",
            "msisdn": msisdn,
            "source_file": "export.ldif",
        }
        for day, msisdn in keys[::5]
    ]
    porting_defaults = {"prefix": "2011", "nprefix": "QPI", "source_file": "MNP.ldif"}
    details = [
        porting_defaults | {"mnp_date": day, "msisdn": msisdn} for day, msisdn in keys
    ]
    body = make_subscriber_entry("m", MSISDN="20111")
    blocks = [{"file_name": f"UDC_{EXPIRED:%Y%m%d}.ldif", "block_no": 1, "body": body}]
    return write_tables(
        tmp_path,
        {"udc_snapshots": snapshots, "mnp_details": details, "ldif_blocks": blocks},
    )


def test_repartition_for_write_preserves_rows_with_one_date_per_task(
    spark, small_tasks
):
    df = spark.range(12_000, numPartitions=2).selectExpr(
        "date_from_unix_date(int(nullif(id % 3, 0))) AS day",
        "nullif(id % 500, 0) AS repeated",
    )
    repartitioned_df = repartition_for_write(df, "day")
    partition_dates = (
        repartitioned_df.select(F.spark_partition_id(), "day").distinct().collect()
    )
    assert sorted(partition_id for partition_id, _ in partition_dates) == list(range(6))
    assert to_multiset(repartitioned_df) == to_multiset(df)
    assert repartition_for_write(df.limit(0), "day").isEmpty()


def test_catch_up_splits_large_partitions(spark, warehouse, large_days, monkeypatch):
    monkeypatch.setattr(streams, "new_warehouse", lambda spark, purpose: warehouse)
    status_df = streams.drop_folder_catch_up(spark, large_days)
    assert_matches_sql(status_df, large_days, load_query_sql("drop_folder_catch_up"))
    assert max_rows_per_file(warehouse.served) < 150
    assert len(warehouse.lake.read([YESTERDAY]).inputFiles()) == 4


def test_retention_keeps_or_expires_entire_multi_file_partition(
    spark, warehouse, large_days, monkeypatch
):
    monkeypatch.setattr(loading, "new_warehouse", lambda spark, purpose: warehouse)
    assert to_multiset(loading.retention_prune(spark, large_days)) == to_multiset(
        [
            ("udc", EXPIRED, 400, 0),
            ("udc", YESTERDAY, 400, 400),
            ("mnp", EXPIRED, 2000, 0),
            ("mnp", YESTERDAY, 2000, 2000),
        ]
    )
    assert max_rows_per_file(warehouse.lake) < 150
    assert max_rows_per_file(warehouse.porting_details) < 800


def test_backfill_replaces_entire_multi_file_partition(
    spark, warehouse, large_days, monkeypatch
):
    monkeypatch.setattr(loading, "new_warehouse", lambda spark, purpose: warehouse)
    record_counts_df = loading.udc_backfill(spark, large_days).select(
        "cdrtime", "source_file", "records"
    )
    assert to_multiset(record_counts_df) == to_multiset(
        [(EXPIRED, "UDC_20251201.ldif", 1), (YESTERDAY, "export.ldif", 400)]
    )
    assert max_rows_per_file(warehouse.lake) < 150
