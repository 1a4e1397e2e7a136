"""End-to-end pipelines from the drop folder to the served tables.

Each step atomically replaces whole date partitions and derives its pending work from table state,
so a job can be safely rerun after an interruption at any point.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame

from ringledger.functions.file_names import IS_LDIF_FILE
from ringledger.operators import deliveries, store_checks
from ringledger.operators.porting_balances import store_totals
from ringledger.plans import porting, retention, subscribers
from ringledger.plans.reports import write_served_reports
from ringledger.plans.steps import side_by_side
from ringledger.sources.folders import FileSet
from ringledger.storage.warehouse import Warehouse
from ringledger.storage.workspace import checkpoint_reliably

log = logging.getLogger(__name__)


def run_daily_pipeline(
    warehouse: Warehouse,
    drop_folder: FileSet,
    rules: DataFrame,
    run_date: date,
    subscriber_retention_days: int = retention.SUBSCRIBER_RETENTION_DAYS,
    porting_retention_days: int = retention.PORTING_RETENTION_DAYS,
) -> DataFrame:
    """Apply retention, load the day's subscribers and missing porting dates, sync and report.

    Returns the result of :func:`get_store_status`. Report failures are logged and do not fail
    the run.
    """

    def update_subscribers() -> None:
        retention.prune_subscribers(warehouse, run_date, subscriber_retention_days)
        subscribers.ingest_day(warehouse, drop_folder, run_date)
        subscribers.sync_served(warehouse)
        try:
            write_served_reports(warehouse, rules, run_date)
        except Exception:
            log.exception(
                "the reports could not be written; the loaded data is not affected"
            )

    def update_porting() -> None:
        porting.fill_gaps(warehouse, drop_folder)
        retention.prune_porting(warehouse, run_date, porting_retention_days)

    side_by_side(warehouse.spark, update_subscribers, update_porting)
    return get_store_status(warehouse)


def run_initial_load(
    warehouse: Warehouse, drop_folder: FileSet, run_date: date
) -> DataFrame:
    """Create missing tables, load the drop folder, sync and return :func:`get_load_totals`."""
    if drop_folder.listing().filter(IS_LDIF_FILE).isEmpty():
        raise FileNotFoundError("the drop folder holds no .ldif or .ldif.gz file")
    porting_tables = (warehouse.porting_details, warehouse.porting_counts)
    for table in (warehouse.lake, warehouse.served, *porting_tables):
        table.create()

    def load_subscribers() -> None:
        subscribers.ingest_day(warehouse, drop_folder, run_date)
        subscribers.sync_served(warehouse)

    side_by_side(
        warehouse.spark,
        load_subscribers,
        lambda: porting.fill_gaps(warehouse, drop_folder),
    )
    return get_load_totals(warehouse)


def audit_deliveries(
    snapshots: DataFrame,
    porting_details: DataFrame,
    drop_folder: FileSet,
    run_date: date,
    subscriber_retention_days: int = retention.SUBSCRIBER_RETENTION_DAYS,
    porting_retention_days: int = retention.PORTING_RETENTION_DAYS,
) -> DataFrame:
    """Return delivery status per feed and retained date; warn of feeds missing on ``run_date``."""
    datasets = (
        (snapshots, "cdrtime", deliveries.SUBSCRIBER_FEEDS, subscriber_retention_days),
        (porting_details, "mnp_date", deliveries.PORTING_FEEDS, porting_retention_days),
    )
    listing = checkpoint_reliably(drop_folder.listing().select("file_name"))
    subscriber_status, porting_status = (
        deliveries.get_feed_delivery_status(
            df,
            date_col,
            listing,
            feeds,
            retention.get_retention_cutoff(run_date, retention_days),
            run_date,
        )
        for df, date_col, feeds, retention_days in datasets
    )
    audit = checkpoint_reliably(subscriber_status.union(porting_status))
    for row in audit.filter(
        f"data_date = DATE '{run_date}' AND status = 'missing'"
    ).collect():
        log.warning("the export %s of %s is missing", row.feed, run_date)
    return audit


def get_store_status(warehouse: Warehouse) -> DataFrame:
    """Count records, numbers and files per date in the served ('udc') and porting ('mnp') tables."""
    served_status = store_checks.summarize_by_date(
        "udc", warehouse.served.read(), "cdrtime"
    )
    porting_status = store_checks.summarize_by_date(
        "mnp", warehouse.porting_details.read(), "mnp_date"
    )
    return served_status.union(porting_status)


def get_load_totals(warehouse: Warehouse) -> DataFrame:
    """Return totals for the served and porting tables, unpivoted to ``metric`` and ``amount``."""
    served_totals = store_checks.summarize_store(warehouse.served.read()).selectExpr(
        "records AS udc_records",
        "subscribers AS udc_subscribers",
        f"{len(warehouse.served.partitions())}L AS udc_dates",
        "volte_users",
        "vowifi_users",
    )
    porting_totals = store_totals(warehouse.porting_counts.read())
    porting_totals = porting_totals.toDF(
        *(f"mnp_{name}" for name in porting_totals.columns)
    )
    served_totals, porting_totals = (
        df.unpivot([], None, "metric", "amount")
        for df in (served_totals, porting_totals)
    )
    return served_totals.union(porting_totals)
