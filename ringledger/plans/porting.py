"""Load number portability exports into the details and counts tables.

Details for all dates are written first, in a single step. Counts are then refreshed for any changed
partitions, so if a job fails between the two writes, the next run completes the work.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from ringledger.functions.clock import utc_now
from ringledger.functions.file_names import IS_PORTING_FILE, parse_file_date
from ringledger.operators.partitioning import repartition_for_write
from ringledger.operators.porting_balances import porting_counts
from ringledger.operators.porting_ldif import (
    MIN_PORTING_FILE_BYTES,
    parse_porting_records,
)
from ringledger.sources.folders import FileSet
from ringledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_details(warehouse: Warehouse, details: DataFrame) -> None:
    """Copy existing porting records into the details table. Counts refresh on the next load."""
    warehouse.porting_details.replace(repartition_for_write(details, "mnp_date"))


def fill_gaps(warehouse: Warehouse, drop: FileSet) -> list[date]:
    """Backfill dates missing from the details table and return the dates loaded."""
    return _load_porting_exports(
        warehouse, drop, warehouse.porting_details.partitions()
    )


def reload(warehouse: Warehouse, drop: FileSet) -> list[date]:
    """Reload all exports, overwriting their date partitions, and return the dates loaded."""
    return _load_porting_exports(warehouse, drop, stored=())


def refresh_counts(warehouse: Warehouse) -> None:
    """Sync the counts table with the details table, recomputing only changed partitions."""
    details = warehouse.porting_details
    counts = warehouse.porting_counts
    counts.drop(set(counts.partitions()) - set(details.partitions()))
    counts.refresh_from(details, porting_counts)


def _load_porting_exports(
    warehouse: Warehouse, drop: FileSet, stored: Collection[date]
) -> list[date]:
    exports = (
        drop.listing()
        .filter(IS_PORTING_FILE)
        .select("file_name", parse_file_date(), "size_bytes")
    )
    files_to_load = {}
    for file_name, file_date, size_bytes in exports.collect():
        if file_date is None:
            log.warning("skipped %s: its name holds no date", file_name)
        elif size_bytes < MIN_PORTING_FILE_BYTES:
            log.warning("skipped %s: it has only %d bytes", file_name, size_bytes)
        elif file_date in stored:
            log.info("skipped %s: %s is already stored", file_name, file_date)
        else:
            files_to_load[file_name] = file_date
    if files_to_load:
        records = parse_porting_records(drop.read(files_to_load)).withColumn(
            "processing_time", utc_now()
        )
        warehouse.porting_details.replace(records, also=files_to_load.values())
        log.info("loaded %s into the porting tables", sorted(files_to_load))
    refresh_counts(warehouse)
    return sorted(set(files_to_load.values()))
