"""Queries for VoLTE routing nodes and VoLTE subscriber health."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ringledger.operators import routing, volte
from ringledger.plans import routing as jobs
from ringledger.queries.common import (
    DEFAULT_RUN_DATE,
    exported,
    latest_day,
    read_latest_run,
    new_warehouse,
    read_snapshots,
)
from ringledger.sources.folders import LandedFiles
from ringledger.sources.tables import read_table
from ringledger.storage.workspace import work_folder

DEFAULT_AUDIT_DATE = DEFAULT_RUN_DATE - timedelta(days=1)


def ipw_audit_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_AUDIT_DATE
) -> DataFrame:
    """Run the routing audit on the node exports and return its summary counts."""
    warehouse = new_warehouse(spark, "routing-audit")
    return jobs.audit(
        warehouse,
        _read_node_exports(spark, data_dir),
        read_snapshots(spark, data_dir),
        run_date,
    )


def ipw_ingest(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_AUDIT_DATE
) -> DataFrame:
    """Ingest the three nodes' exports into a routing lake and return the ingested records."""
    warehouse = new_warehouse(spark, "routing-ingest")
    jobs.ingest(warehouse, _read_node_exports(spark, data_dir), run_date)
    return warehouse.routing_lake.read([run_date])


def ipw_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the routing serving table from the lake and return it."""
    warehouse = new_warehouse(spark, "routing-sync")
    jobs.sync(warehouse, _read_routing_records(spark, data_dir))
    synced_records = warehouse.routing_served.read()
    return synced_records.select("process_date", "source_file", "msisdn", "naptrtxt")


def ipw_rows_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per run and node as a quick check for truncated exports."""
    return routing.count_rows_per_node(_read_routing_records(spark, data_dir))


def ipw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each number's presence and routing pattern across the three nodes."""
    return routing.reconcile(_read_routing_records(spark, data_dir))


def ipw_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per node and consistent, missing and mismatched numbers for each run."""
    return routing.summarize_runs(_read_routing_records(spark, data_dir))


def ipw_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive runs to track repairs and regressions."""
    return routing.count_status_changes(_read_routing_records(spark, data_dir))


def volte_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the VoLTE fault counts for the latest routing run."""
    warehouse = new_warehouse(spark, "volte-summary")
    jobs.store_volte_summary(
        warehouse,
        read_snapshots(spark, data_dir),
        _read_routing_records(spark, data_dir),
    )
    return warehouse.volte_summary.read().drop("computed_at")


def volte_health(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count daily VoLTE rows by status (healthy or first failed check), using the latest run."""
    return volte.health_waterfall(
        read_snapshots(spark, data_dir, day), read_latest_run(spark, data_dir)
    )


def volte_issue_list(
    spark: SparkSession,
    data_dir: str,
    issue: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return misconfigured VoLTE subscribers, optionally filtered by issue; export as CSV."""
    issues = volte.issue_list(
        latest_day(spark, data_dir, day), read_latest_run(spark, data_dir), issue
    )
    return exported(issues, "volte-issues", order_by="msisdn")


def wrong_apn_values(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the 10 most common incorrect APN mappings among VoLTE subscribers per day."""
    return volte.wrong_apn_values(read_snapshots(spark, data_dir, day))


def volte_fault_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each VoLTE subscription's faults and whether they are still open."""
    return volte.fault_spells(read_snapshots(spark, data_dir))


def ipw_drift(spark: SparkSession, data_dir: str, day: date | None = None) -> DataFrame:
    """Count daily drift cases: numbers routed in the latest run that have no VoLTE service."""
    return volte.drift_counts(
        read_snapshots(spark, data_dir, day), read_latest_run(spark, data_dir)
    )


def ipw_drift_list(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the numbers that are routed but not provisioned for VoLTE and export them as CSV."""
    drifted_numbers = volte.drift_list(
        latest_day(spark, data_dir, day), read_latest_run(spark, data_dir)
    )
    return exported(drifted_numbers, "routing-drift", order_by="msisdn")


def ipw_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records to add, replace, remove or review on each node; export them per node."""
    latest_run = read_latest_run(spark, data_dir)
    latest_snapshot = latest_day(spark, data_dir)
    return jobs.plan_repairs(
        latest_run, latest_snapshot, work_folder(spark, "repair-orders")
    )


def number_health_lookup(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Check each listed number's VoLTE provisioning in the directory and presence on the nodes."""
    lookup_lines = read_table(spark, data_dir, "lookup_lines")
    return volte.number_health(
        lookup_lines, latest_day(spark, data_dir, day), read_latest_run(spark, data_dir)
    )


def _read_routing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ipw_records")


def _read_node_exports(spark: SparkSession, data_dir: str) -> LandedFiles:
    return LandedFiles(read_table(spark, data_dir, "ipw_lines"))
