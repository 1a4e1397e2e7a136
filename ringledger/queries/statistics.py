"""Queries for daily subscriber statistics, reports and trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators import (
    kpis,
    porting_balances,
    report,
    roaming,
    sketches,
    trends,
)
from ringledger.operators.timeline import Period
from ringledger.plans import dashboard, routing, subscribers
from ringledger.plans.history import store_sketches
from ringledger.plans.reports import write_reports
from ringledger.plans.retention import REPORT_RETENTION_DAYS
from ringledger.plans.steps import side_by_side
from ringledger.queries.common import DEFAULT_RUN_DATE, new_warehouse, read_snapshots
from ringledger.sources.tables import read_table
from ringledger.storage.exports import export_csv
from ringledger.storage.workspace import checkpoint_reliably, work_folder


def voice_metrics(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count total, VoLTE, VoWiFi, 5G, roaming, local and fixed-line subscribers per day."""
    return kpis.voice_metrics(read_snapshots(spark, data_dir, day))


def cs_service_distribution(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the daily distribution of circuit-switched subscribers by service."""
    return kpis.breakdown(
        read_snapshots(spark, data_dir, day), kpis.CS_SERVICES, "service_type"
    )


def network_distribution(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the daily distribution of subscribers by network technology."""
    return kpis.breakdown(
        read_snapshots(spark, data_dir, day), kpis.NETWORK_TYPES, "network_type"
    )


def vowifi_distribution(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the daily distribution of subscribers by VoWiFi status."""
    return kpis.breakdown(
        read_snapshots(spark, data_dir, day), kpis.VOWIFI_STATUSES, "vowifi_status"
    )


def schar_distribution(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count subscribers per day and charging class."""
    distribution = kpis.breakdown(
        read_snapshots(spark, data_dir, day), kpis.CHARGING_CLASSES, "schar_type"
    )
    return distribution.drop("pct")


def call_feature_adoption(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return daily subscriber counts for each of the seven call features."""
    return kpis.call_feature_adoption(read_snapshots(spark, data_dir, day))


def data_sim_metrics(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return daily counts of data-only SIMs by technology and of corporate data lines."""
    return kpis.data_sim_metrics(read_snapshots(spark, data_dir, day))


def data_sim_top_profiles(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the 10 most common data profiles among data-only SIMs per day."""
    return kpis.data_sim_top_profiles(read_snapshots(spark, data_dir, day))


def roaming_top_countries(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the top 10 countries by roaming subscribers per day."""
    return roaming.top_countries(
        read_snapshots(spark, data_dir, day), _read_vlr_rules(spark, data_dir)
    )


def roaming_top_operators(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the top 10 visited networks by roaming subscribers per day."""
    return roaming.top_networks(
        read_snapshots(spark, data_dir, day), _read_vlr_rules(spark, data_dir)
    )


def roaming_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscribers per visited country and network across all days."""
    return roaming.estimated_reach(
        read_snapshots(spark, data_dir), _read_vlr_rules(spark, data_dir)
    )


def dashboard_run(
    spark: SparkSession,
    data_dir: str,
    day: date | None = date(2026, 1, 2),
    start: date | None = date(2025, 12, 10),
    end: date | None = date(2025, 12, 31),
) -> DataFrame:
    """Build the serving tables and run the dashboard panel queries for a day and a period."""
    warehouse = new_warehouse(spark, "dashboard")
    counts = porting_balances.porting_counts(read_table(spark, data_dir, "mnp_details"))
    side_by_side(
        spark,
        lambda: subscribers.migrate(warehouse, read_snapshots(spark, data_dir)),
        lambda: warehouse.porting_counts.overwrite(counts),
        lambda: routing.sync(warehouse, read_table(spark, data_dir, "ipw_records")),
    )
    vlr_rules = _read_vlr_rules(spark, data_dir)
    export_dir = f"{warehouse.root}/exports"
    return dashboard.serve(warehouse, vlr_rules, export_dir, day, Period(start, end))


def kpi_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    keep_days: int = REPORT_RETENTION_DAYS,
) -> DataFrame:
    """Write daily reports for the latest snapshot dates and return the 12 KPIs for each date."""
    snapshots = read_snapshots(spark, data_dir)
    reports = new_warehouse(spark, "reports").reports
    report_run = write_reports(
        reports, snapshots, _read_vlr_rules(spark, data_dir), run_date, keep_days
    )
    unreported = snapshots.filter(
        F.col("cdrtime").isin(set(report_run.days) - set(reports.partitions()))
    )
    return report.extract_kpi_summary(reports.read()).union(
        report.kpi_summary(unreported)
    )


def kpi_report_sheets(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return all daily report lines (the KPIs and six breakdowns) as a single table."""
    report_lines = report.build_report_lines(
        read_snapshots(spark, data_dir, day), _read_vlr_rules(spark, data_dir)
    )
    return report_lines.drop("line_no")


def historical_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily counts by service, technology and VoLTE health for the last week."""
    return trends.daily_trends(read_snapshots(spark, data_dir))


def historical_trends_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fast, approximate daily counts for the last week."""
    return trends.approx_daily_trends(read_snapshots(spark, data_dir))


def trend_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day changes in subscriber counts for the last week."""
    return trends.trend_deltas(historical_trends(spark, data_dir))


def trend_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's adoption rates, health rates and technology shares; export as CSV."""
    rates = checkpoint_reliably(trends.trend_rates(historical_trends(spark, data_dir)))
    export_csv(trends.format_rates(rates), work_folder(spark, "trend-rates"))
    return rates


def rolling_subscribers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate weekly and all-time distinct subscribers."""
    warehouse = new_warehouse(spark, "sketches")
    store_sketches(warehouse, read_snapshots(spark, data_dir))
    return sketches.estimate_rolling_subscribers(warehouse.daily_sketches.read())


def _read_vlr_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vlr_prefixes")
