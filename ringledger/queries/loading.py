"""Queries for ingesting the drop folder, maintaining the tables, and auditing both."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ringledger.operators import deliveries, porting_ldif, store_checks, subscriber_ldif
from ringledger.plans import nightly, porting, retention, subscribers
from ringledger.plans.steps import side_by_side
from ringledger.queries.common import (
    DEFAULT_RUN_DATE,
    read_ldif_exports,
    exported,
    seed_lake,
    seed_porting_details,
    new_warehouse,
    read_snapshots,
)
from ringledger.sources.tables import read_table
from ringledger.storage.workspace import checkpoint_reliably

DEFAULT_BACKFILL_DATE = DEFAULT_RUN_DATE + timedelta(days=1)
DEFAULT_CLEANUP_DATE = DEFAULT_RUN_DATE + timedelta(days=2)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Seed a warehouse from the input tables, run the daily pipeline and summarize by date."""
    warehouse = new_warehouse(spark, "daily-run")

    def seed_subscriber_tables() -> None:
        seed_lake(warehouse, data_dir)
        subscribers.migrate(warehouse)

    side_by_side(
        spark, seed_subscriber_tables, lambda: seed_porting_details(warehouse, data_dir)
    )
    vlr_rules = read_table(spark, data_dir, "vlr_prefixes")
    return nightly.run_daily_pipeline(
        warehouse, read_ldif_exports(spark, data_dir), vlr_rules, run_date
    )


def first_load_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load the drop folder into an empty warehouse and return the load statistics."""
    warehouse = new_warehouse(spark, "first-load")
    return nightly.run_initial_load(
        warehouse, read_ldif_exports(spark, data_dir), run_date
    )


def udc_ingest_day(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Ingest one day's subscriber exports into a lake and return the ingested records."""
    warehouse = new_warehouse(spark, "ingest-day")
    ingested_dates = subscribers.ingest_day(
        warehouse, read_ldif_exports(spark, data_dir), run_date
    )
    return warehouse.lake.read(ingested_dates).drop("processing_time")


def udc_backfill(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_BACKFILL_DATE
) -> DataFrame:
    """Backfill all subscriber exports over the snapshots and summarize the lake by source file."""
    warehouse = new_warehouse(spark, "backfill")
    seed_lake(warehouse, data_dir)
    subscribers.backfill(warehouse, read_ldif_exports(spark, data_dir), run_date)
    return store_checks.summarize_source_files(warehouse.lake.read())


def mnp_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dates missing from the porting table and return the added records."""
    warehouse = new_warehouse(spark, "gap-fill")
    seed_porting_details(warehouse, data_dir)
    added_dates = porting.fill_gaps(warehouse, read_ldif_exports(spark, data_dir))
    return warehouse.porting_details.read(added_dates).drop("processing_time")


def mnp_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all porting exports over the existing records and return the counts table."""
    warehouse = new_warehouse(spark, "porting-reload")
    seed_porting_details(warehouse, data_dir)
    porting.reload(warehouse, read_ldif_exports(spark, data_dir))
    return warehouse.porting_counts.read()


def served_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the full lake to a new serving table, then verify and return that table."""
    warehouse = new_warehouse(spark, "migration")
    snapshots = read_table(spark, data_dir, "udc_snapshots")
    warehouse.served.create()
    subscribers.migrate(warehouse, snapshots)
    subscribers.verify_migration(warehouse, snapshots)
    return warehouse.served.read().drop("processing_time")


def retention_prune(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    subscriber_days: int = retention.SUBSCRIBER_RETENTION_DAYS,
    porting_days: int = retention.PORTING_RETENTION_DAYS,
) -> DataFrame:
    """Apply retention to a copy of the tables and return row counts by date, before and after."""
    warehouse = new_warehouse(spark, "retention")
    side_by_side(
        spark,
        lambda: seed_lake(warehouse, data_dir),
        lambda: seed_porting_details(warehouse, data_dir),
    )

    def count_stored_rows(count_col: str) -> DataFrame:
        lake_counts = store_checks.count_rows_by_date(
            "udc", warehouse.lake.read(), "cdrtime"
        )
        porting_counts = store_checks.count_rows_by_date(
            "mnp", warehouse.porting_details.read(), "mnp_date"
        )
        return lake_counts.union(porting_counts).withColumnRenamed("count", count_col)

    counts_before = checkpoint_reliably(count_stored_rows("rows_before"))
    retention.prune_subscribers(warehouse, run_date, subscriber_days)
    retention.prune_porting(warehouse, run_date, porting_days)
    return counts_before.join(
        count_stored_rows("rows_after"), ["dataset", "data_date"], "left"
    ).fillna(0)


def drop_folder_inventory(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report whether the nightly job loads each drop folder file, or why it skips it."""
    porting_details = read_table(spark, data_dir, "mnp_details")
    listing = read_ldif_exports(spark, data_dir).listing()
    return porting_ldif.classify_drop_folder_files(listing, porting_details, run_date)


def expired_input_files(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_CLEANUP_DATE,
    subscriber_days: int = retention.SUBSCRIBER_RETENTION_DAYS,
    porting_days: int = retention.PORTING_RETENTION_DAYS,
) -> DataFrame:
    """Return the drop folder files past their retention period and export them as CSV."""
    listing = read_ldif_exports(spark, data_dir).listing()
    expired_files = deliveries.find_expired_files(
        listing, run_date, subscriber_days, porting_days
    )
    return exported(expired_files, "expired-files")


def feed_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    subscriber_days: int = retention.SUBSCRIBER_RETENTION_DAYS,
    porting_days: int = retention.PORTING_RETENTION_DAYS,
) -> DataFrame:
    """Return the status (loaded, pending or missing) and load delay per feed and retained day."""
    tables = (
        read_table(spark, data_dir, name) for name in ("udc_snapshots", "mnp_details")
    )
    drop_folder = read_ldif_exports(spark, data_dir)
    return nightly.audit_deliveries(
        *tables, drop_folder, run_date, subscriber_days, porting_days
    )


def udc_entry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all subscriber exports into entries with their subscription and key values."""
    return subscriber_ldif.summarize_entries(read_table(spark, data_dir, "ldif_blocks"))


def udc_binary_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the base64 forwarding numbers and charging classes in the exports where possible."""
    return subscriber_ldif.summarize_binary_values(
        read_table(spark, data_dir, "ldif_blocks")
    )


def udc_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input entries, drops by reason and output records for each subscriber export."""
    return subscriber_ldif.file_statistics(read_table(spark, data_dir, "ldif_blocks"))


def udc_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record, subscriber and file statistics per snapshot date, with table totals."""
    return store_checks.load_statistics(read_snapshots(spark, data_dir))
