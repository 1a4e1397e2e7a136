"""Shared helpers for the built-in queries."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators.partitioning import sort_by_skewed_key
from ringledger.operators.timeline import filter_latest_days
from ringledger.plans.porting import import_details
from ringledger.plans.subscribers import import_snapshots
from ringledger.schemas import SNAPSHOTS
from ringledger.sources.folders import LandedFiles
from ringledger.sources.tables import find_table, read_file, read_table
from ringledger.storage.exports import export_csv
from ringledger.storage.warehouse import Warehouse
from ringledger.storage.workspace import checkpoint_reliably, work_folder

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = date(2026, 1, 4)


def read_snapshots(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Read subscriber snapshots, optionally for one day, preferring the served table if present."""
    served_path = find_table(spark, data_dir, "udc_served")
    if served_path:
        snapshots = read_file(spark, served_path, SNAPSHOTS)
    else:
        snapshots = read_table(spark, data_dir, "udc_snapshots")
    return snapshots.filter(F.col("cdrtime") == day) if day else snapshots


def latest_day(
    spark: SparkSession, data_dir: str, instead: date | None = None
) -> DataFrame:
    """Read the latest subscriber snapshot, or the snapshot for the date ``instead`` if given."""
    snapshots = read_snapshots(spark, data_dir, instead)
    return snapshots if instead else filter_latest_days(snapshots, "cdrtime")


def read_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the routing records from the latest run."""
    return filter_latest_days(
        read_table(spark, data_dir, "ipw_records"), "process_date"
    )


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """Create an empty warehouse for a single job run."""
    warehouse = Warehouse(spark, work_folder(spark, purpose))
    log.info("writing to %s", warehouse.root)
    return warehouse


def seed_lake(warehouse: Warehouse, data_dir: str) -> None:
    """Seed the warehouse's lake with a copy of the snapshot table."""
    import_snapshots(warehouse, read_table(warehouse.spark, data_dir, "udc_snapshots"))


def seed_porting_details(warehouse: Warehouse, data_dir: str) -> None:
    """Seed the warehouse's porting details with a copy of the source table."""
    import_details(warehouse, read_table(warehouse.spark, data_dir, "mnp_details"))


def read_ldif_exports(spark: SparkSession, data_dir: str) -> LandedFiles:
    """Read the LDIF exports from the ``ldif_blocks`` table."""
    return LandedFiles(read_table(spark, data_dir, "ldif_blocks"))


def exported(rows: DataFrame, name: str, order_by: str | None = None) -> DataFrame:
    """Export the rows as CSV and return them, checkpointing first to avoid recomputation."""
    rows = checkpoint_reliably(rows)
    export_df = sort_by_skewed_key(rows, order_by) if order_by else rows
    export_csv(export_df, work_folder(rows.sparkSession, name))
    return rows
