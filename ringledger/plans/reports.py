"""Maintain one statistics report for each recent snapshot date."""

import logging
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.report import build_report_lines
from ringledger.plans.retention import REPORT_RETENTION_DAYS, expire_partitions
from ringledger.storage.table import Table
from ringledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORTED_DAYS = 15


class ReportRun(NamedTuple):
    """Result of a report run: the snapshot dates considered, written and failed."""

    days: list[date]
    written: list[date]
    failed: list[date]


def write_reports(
    reports: Table,
    snapshots: DataFrame,
    rules: DataFrame,
    run_date: date,
    keep_days: int = REPORT_RETENTION_DAYS,
    num_days: int = REPORTED_DAYS,
    versions: Mapping[date, str] | None = None,
) -> ReportRun:
    """Write reports for the latest ``num_days`` snapshot dates, then expire old reports.

    The report for ``run_date`` is always rewritten. Older reports are written only if missing or if
    their snapshot has been reloaded. Pass the partition ``versions`` to detect this without a scan.
    """
    recent_versions = dict(
        sorted((versions or _get_day_fingerprints(snapshots)).items(), reverse=True)[
            :num_days
        ]
    )
    stale_days = reports.outdated(recent_versions)
    pending_days = {
        day: version
        for day, version in recent_versions.items()
        if day in stale_days or day == run_date
    }
    failed_days = (
        _write_daily_reports(reports, snapshots, rules, pending_days)
        if pending_days
        else []
    )
    expire_partitions(reports, run_date, keep_days)
    return ReportRun(
        sorted(recent_versions),
        sorted(pending_days.keys() - failed_days),
        sorted(failed_days),
    )


def write_served_reports(
    warehouse: Warehouse,
    rules: DataFrame,
    run_date: date,
    keep_days: int = REPORT_RETENTION_DAYS,
) -> ReportRun:
    """Run :func:`write_reports` on the warehouse's served table."""
    snapshots = warehouse.served.read()
    versions = warehouse.served.versions()
    return write_reports(
        warehouse.reports, snapshots, rules, run_date, keep_days, versions=versions
    )


def _get_day_fingerprints(snapshots: DataFrame) -> dict[date, str]:
    """Return a fingerprint per date that changes whenever the date is reloaded."""
    fingerprint = F.expr("concat_ws(' rows until ', count(*), max(processing_time))")
    return dict(snapshots.groupBy("cdrtime").agg(fingerprint).collect())


def _write_daily_reports(
    reports: Table,
    snapshots: DataFrame,
    rules: DataFrame,
    pending_days: Mapping[date, str],
) -> list[date]:
    """Write pending reports in one job, retrying per date on failure. Return the failed dates."""
    try:
        lines = build_report_lines(
            snapshots.filter(F.col("cdrtime").isin(*pending_days)), rules
        )
        reports.replace(lines, origins=pending_days)
    except Exception:
        log.exception("the reports of %s failed", ", ".join(map(str, pending_days)))
        if len(pending_days) == 1:
            return list(pending_days)
        return [
            day
            for day in pending_days
            if _write_daily_reports(reports, snapshots, rules, {day: pending_days[day]})
        ]
    for location in reports.locations(pending_days):
        log.info("wrote the report %s", location)
    return []
