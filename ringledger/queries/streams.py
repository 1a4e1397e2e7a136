"""Streaming queries that each run until all available input has been processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators.register import parse_audit_sheet
from ringledger.operators.store_checks import summarize_by_file
from ringledger.plans.history import read_history
from ringledger.plans.porting import fill_gaps
from ringledger.plans.steps import side_by_side
from ringledger.plans.subscribers import ingest_day
from ringledger.queries.common import (
    DEFAULT_RUN_DATE,
    read_ldif_exports,
    seed_lake,
    seed_porting_details,
    new_warehouse,
)
from ringledger.schemas import INPUT_TABLES
from ringledger.sources.tables import find_table, read_table, table_path
from ringledger.streaming import catch_up, porting, reservations, routing, subscribers
from ringledger.streaming.feeds import Feed, table_feed


def udc_stream_ingest(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Stream all subscriber exports into a lake and return the key attributes of each record."""
    warehouse = new_warehouse(spark, "subscriber-stream")
    ldif_feed = _build_input_feed(spark, data_dir, "ldif_blocks")
    subscribers.ingest_subscriber_exports(
        warehouse, ldif_feed, run_date
    ).awaitTermination()
    return warehouse.lake.read().select(
        "source_file",
        "mscid",
        "cdrtime",
        "msisdn",
        "imsi",
        "tick",
        "epsprofileid",
        "epsindmappingcontextid",
        "impi",
        "cfut10fnum",
        "schar",
    )


def mnp_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all porting exports into empty porting tables and return the counts table."""
    warehouse = new_warehouse(spark, "porting-stream")
    ldif_feed = _build_input_feed(spark, data_dir, "ldif_blocks")
    porting.ingest_porting_exports(warehouse, ldif_feed).awaitTermination()
    return warehouse.porting_counts.read()


def drop_folder_catch_up(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Batch-load the tables, stream the full drop folder into them and summarize by source file.

    The profile history is summarized by ``valid_from`` date.
    """
    warehouse = new_warehouse(spark, "catch-up")
    drop_folder = read_ldif_exports(spark, data_dir)

    def load_subscribers() -> None:
        seed_lake(warehouse, data_dir)
        ingest_day(warehouse, drop_folder, run_date)
        catch_up.sync_from_lake(warehouse)

    def load_porting() -> None:
        seed_porting_details(warehouse, data_dir)
        fill_gaps(warehouse, drop_folder)

    side_by_side(spark, load_subscribers, load_porting)
    catch_up.run_ingest_streams(
        warehouse, _build_input_feed(spark, data_dir, "ldif_blocks"), run_date
    )
    profile_history = read_history(warehouse).withColumn("source_file", F.lit(""))
    return (
        summarize_by_file("udc", warehouse.served.read(), "cdrtime")
        .union(summarize_by_file("mnp", warehouse.porting_details.read(), "mnp_date"))
        .union(summarize_by_file("history", profile_history, "valid_from"))
    )


def ipw_stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the routing records and return the numbers that are still inconsistent."""
    warehouse = new_warehouse(spark, "routing-stream")
    routing_feed = _build_input_feed(spark, data_dir, "ipw_records")
    routing.track_inconsistencies(warehouse, routing_feed).awaitTermination()
    return warehouse.routing_issues.read()


def kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and return the daily headline KPIs."""
    warehouse = new_warehouse(spark, "headline-stream")
    snapshot_feed = _build_input_feed(spark, data_dir, "udc_snapshots")
    subscribers.track_headlines(warehouse, snapshot_feed).awaitTermination()
    return warehouse.headlines.read()


def current_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and return the latest profile for each subscription."""
    warehouse = new_warehouse(spark, "profile-stream")
    snapshot_feed = _build_input_feed(spark, data_dir, "udc_snapshots")
    subscribers.track_profiles(warehouse, snapshot_feed).awaitTermination()
    return warehouse.current_profiles.read()


def reservation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reserve and undo requests and return the active reservations."""
    warehouse = new_warehouse(spark, "reservation-stream")
    register = parse_audit_sheet(read_table(spark, data_dir, "audit_sheet"))
    request_feed = _build_input_feed(spark, data_dir, "reservation_log")
    reservations.track_reservations(
        warehouse, request_feed, register
    ).awaitTermination()
    return warehouse.reservations.read().select(
        "kind", "code", "request_id", "assigned_name", "remark", "requested_by"
    )


def _build_input_feed(spark: SparkSession, data_dir: str, name: str) -> Feed:
    path = find_table(spark, data_dir, name) or table_path(data_dir, name)
    return table_feed(spark, path, INPUT_TABLES[name])
