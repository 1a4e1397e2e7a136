"""Subscriber-level queries: lookups, searches, profile history, identity links and models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators import campaigns, history, identities, profiles, search
from ringledger.plans import models
from ringledger.plans.history import build_history, merge_into_history, read_history
from ringledger.queries.common import (
    exported,
    latest_day,
    new_warehouse,
    read_snapshots,
)
from ringledger.sources.tables import read_table
from ringledger.storage.workspace import work_folder

DEFAULT_TRAINING_DAY = date(2025, 12, 25)


def subscriber_lookup(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return one current profile per listed number or IMSI and export the result as CSV."""
    lookup_lines = read_table(spark, data_dir, "lookup_lines")
    return exported(
        profiles.lookup_profiles(latest_day(spark, data_dir, day), lookup_lines),
        "lookup",
    )


def bulk_lookup(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return all current profiles for the numbers in each uploaded list and export them as CSV."""
    lookup_lines = read_table(spark, data_dir, "lookup_lines")
    return exported(
        profiles.get_bulk_profiles(latest_day(spark, data_dir, day), lookup_lines),
        "bulk-lookup",
    )


def profile_decode(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Decode each profile's raw values into labels, flags, an APN code and an IP address."""
    return profiles.decode_profiles(read_snapshots(spark, data_dir, day))


def forwarding_destinations(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return each configured call-forwarding destination with its type."""
    return profiles.forwarding_destinations(read_snapshots(spark, data_dir, day))


def advanced_search(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return all saved search matches in the latest snapshot and export them as CSV."""
    matches = search.search(latest_day(spark, data_dir, day), search.SAVED_SEARCHES)
    return exported(matches, "search")


def search_summary(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return summary counts for each saved search's matches in the latest snapshot."""
    return search.summarize(latest_day(spark, data_dir, day), search.SAVED_SEARCHES)


def subscriber_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily subscription additions, removals, VoLTE gains and losses, and SIM swaps."""
    return history.compute_daily_changes(read_snapshots(spark, data_dir))


def subscriber_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile history from earlier days, merge in the latest and return the result."""
    warehouse = new_warehouse(spark, "history")
    snapshots = read_snapshots(spark, data_dir)
    latest_date = snapshots.agg(F.max("cdrtime")).first()[0]
    if latest_date is not None:
        build_history(warehouse, snapshots, through=latest_date - timedelta(days=1))
        merge_into_history(warehouse, snapshots, latest_date)
    return read_history(warehouse)


def identifier_conflicts(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Find numbers, SIMs and static IPs assigned to multiple subscriptions on the same day."""
    return identities.find_identifier_conflicts(read_snapshots(spark, data_dir, day))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscriptions into connected components by shared numbers, SIMs and handsets."""
    return identities.build_identity_clusters(read_snapshots(spark, data_dir))


def forwarding_chains(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Resolve unconditional call-forwarding chains to their final destinations and flag cycles."""
    return identities.resolve_forwarding_chains(latest_day(spark, data_dir, day))


def volte_upgrade_candidates(
    spark: SparkSession, data_dir: str, day: date | None = None, min_peers: int = 1
) -> DataFrame:
    """Find circuit-switched 4G subscriptions that share a handset model with healthy VoLTE users."""
    return campaigns.find_volte_upgrade_candidates(
        latest_day(spark, data_dir, day), min_peers
    )


def dormant_subscriptions(
    spark: SparkSession, data_dir: str, min_idle_days: int = 90
) -> DataFrame:
    """Find provisioned subscriptions with no 4G or IMS activity for ``min_idle_days``."""
    snapshots = read_snapshots(spark, data_dir)
    latest_snapshot = latest_day(spark, data_dir)
    return campaigns.find_dormant_subscriptions(
        snapshots, latest_snapshot, min_idle_days
    )


def port_out_risk(
    spark: SparkSession, data_dir: str, base_day: date = DEFAULT_TRAINING_DAY
) -> DataFrame:
    """Train and save the port-out model, then return risk scores for the holdout set."""
    details = read_table(spark, data_dir, "mnp_details")
    model_path = work_folder(spark, "port-out-model")
    return models.train_port_out_model(
        read_snapshots(spark, data_dir), details, base_day, model_path
    )


def service_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the latest snapshot's voice subscriptions into five segments by call features."""
    return models.segment_subscriptions(
        latest_day(spark, data_dir), work_folder(spark, "segments")
    )
