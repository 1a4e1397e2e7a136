"""Maintain compact tables kept beyond snapshot retention: profile history and daily sketches."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators import history, sketches
from ringledger.storage.table import Table
from ringledger.storage.warehouse import Warehouse

# Versions are partitioned by end date, so a merge does not rewrite those that closed earlier.
_OPEN_END_DATE = date.max


def build_history(warehouse: Warehouse, snapshots: DataFrame, through: date) -> None:
    """Rebuild the profile history from the snapshots up to and including ``through``."""
    selected_snapshots = snapshots.filter(F.col("cdrtime") <= through)
    day_versions = dict.fromkeys(
        map(str, warehouse.lake.partitions_of(selected_snapshots))
    )
    warehouse.profile_history.overwrite(
        _partition_by_end_date(history.build_profile_versions(selected_snapshots)),
        days=day_versions,
    )


def merge_into_history(warehouse: Warehouse, snapshots: DataFrame, day: date) -> None:
    """Merge one new, late-arriving or reprocessed daily snapshot into the history."""
    snapshot = snapshots.filter(F.col("cdrtime") == day)
    if snapshot.isEmpty():
        raise ValueError(
            f"there is no snapshot of {day}; merging it would close every version"
        )
    _apply_day_changes(warehouse.profile_history, snapshot, {day: None}, ())


def update_history(warehouse: Warehouse, deleted_days: Collection[date] = ()) -> None:
    """Merge new or changed lake partitions, including late arrivals, and remove ``deleted_days``."""
    table = warehouse.profile_history
    merged_days = _get_merged_day_versions(table)
    changed_days = dict(warehouse.lake.versions().items() - merged_days.items())
    if changed_days or merged_days.keys() & set(deleted_days):
        _apply_day_changes(
            table, warehouse.lake.read(changed_days), changed_days, deleted_days
        )


def sync_history_and_sketches(warehouse: Warehouse) -> None:
    """Sync the history and sketches with the lake. Run this before lake partitions expire."""
    update_history(warehouse)
    warehouse.daily_sketches.refresh_from(warehouse.lake, sketches.daily_sketches)


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read all profile versions for every subscription."""
    return warehouse.profile_history.read().drop("closed_on")


def store_sketches(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Overwrite the sketches for the dates in ``snapshots``, leaving other partitions unchanged."""
    warehouse.daily_sketches.replace(sketches.daily_sketches(snapshots))


def _get_merged_day_versions(table: Table) -> dict[date, str | None]:
    """Map each date merged into the history to the version of its source lake partition."""
    day_versions = table.notes().get("days", {})
    return {
        date.fromisoformat(day): source_version
        for day, source_version in day_versions.items()
    }


def _apply_day_changes(
    table: Table,
    snapshots: DataFrame,
    changed_days: Mapping[date, str | None],
    deleted_days: Collection[date],
) -> None:
    start_date = min([*changed_days, *deleted_days])
    merged_days = _get_merged_day_versions(table)
    unchanged_days = {
        day: merged_days[day]
        for day in merged_days.keys() - {*changed_days, *deleted_days}
    }
    affected_partitions = [
        closed_on for closed_on in table.partitions() if closed_on >= start_date
    ]
    profile_versions = history.merge_profile_versions(
        table.read(affected_partitions),
        snapshots,
        start_date,
        unchanged_days,
        changed_days,
    )
    day_versions = {
        str(day): source_version
        for day, source_version in {**unchanged_days, **changed_days}.items()
    }
    table.replace(
        _partition_by_end_date(profile_versions),
        also=affected_partitions,
        days=day_versions,
    )


def _partition_by_end_date(profile_versions: DataFrame) -> DataFrame:
    closed_on = F.coalesce("valid_to", F.lit(_OPEN_END_DATE))
    return profile_versions.withColumn("closed_on", closed_on).hint(
        "rebalance", "closed_on"
    )
