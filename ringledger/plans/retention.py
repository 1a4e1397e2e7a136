"""Drop date partitions older than a table's retention period."""

import logging
from datetime import date, timedelta

from ringledger.storage.table import Table
from ringledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SUBSCRIBER_RETENTION_DAYS = 7
PORTING_RETENTION_DAYS = 30
REPORT_RETENTION_DAYS = 15


def get_retention_cutoff(run_date: date, keep_days: int) -> date:
    """Return the earliest date to retain as of ``run_date``."""
    if keep_days < 0:
        raise ValueError("a retention period cannot be negative")
    return run_date - timedelta(days=keep_days)


def expire_partitions(table: Table, run_date: date, keep_days: int) -> list[date]:
    """Drop expired partitions and return their dates, without reading or rewriting the others.

    Expired directories are deleted if this run wrote them and marked obsolete otherwise.
    """
    cutoff = get_retention_cutoff(run_date, keep_days)
    expired = [day for day in table.partitions() if day < cutoff]
    if expired:
        table.drop(expired)
        log.info(
            "%s: %d days expired; obsolete: %s",
            table.path,
            len(expired),
            table.obsolete(),
        )
    return expired


def prune_subscribers(
    warehouse: Warehouse, run_date: date, keep_days: int = SUBSCRIBER_RETENTION_DAYS
) -> None:
    """Apply retention to the lake, its upstream streaming state and the served table."""
    for table in (warehouse.record_fragments, warehouse.lake, warehouse.served):
        expire_partitions(table, run_date, keep_days)


def prune_porting(
    warehouse: Warehouse, run_date: date, keep_days: int = PORTING_RETENTION_DAYS
) -> None:
    """Apply retention to the porting details, their upstream streaming state and the counts."""
    for table in (
        warehouse.porting_arrivals,
        warehouse.porting_details,
        warehouse.porting_counts,
    ):
        expire_partitions(table, run_date, keep_days)
