"""Track subscription changes between consecutive daily snapshots."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions import profile
from ringledger.functions.rules import build_conditional_sums
from ringledger.operators.timeline import (
    build_calendar,
    get_state_transitions,
    collapse_consecutive_days,
)

PROFILE_COLUMNS = (
    "msisdn",
    "imsi",
    "tick",
    "pdpcp",
    "epsprofileid",
    "epsindmappingcontextid",
)
_CURRENT_STATE_COLUMNS = (
    "last_seen",
    "source_file",
    "msisdn",
    "imsi",
    "tick",
    "pdpcp",
    "vlradd",
)


def compute_daily_changes(snapshots: DataFrame) -> DataFrame:
    """Count subscriptions per day that joined, left, stayed, gained or lost VoLTE, or changed SIM."""
    states = snapshots.groupBy("mscid", "cdrtime").agg(
        F.expr(
            f"struct(count_if({profile.IS_VOLTE}) > 0 AS volte, max(imsi) AS sim) AS state"
        )
    )
    change_conditions = {
        "joined": "old IS NULL",
        "departed": "new IS NULL",
        "stayed": "old IS NOT NULL AND new IS NOT NULL",
        "volte_gained": "new.volte AND NOT old.volte",
        "volte_lost": "old.volte AND NOT new.volte",
        "sim_changed": "old.sim <> '' AND new.sim <> '' AND old.sim <> new.sim",
    }
    transitions = get_state_transitions(
        states, "mscid", "cdrtime", build_calendar(snapshots, "cdrtime")
    )
    return transitions.groupBy("cdrtime", "prev_day").agg(
        *build_conditional_sums(change_conditions)
    )


def build_profile_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per run of snapshot days with the same profile.

    ``valid_to`` is exclusive.
    """
    calendar = build_calendar(snapshots, "cdrtime")
    intervals = collapse_consecutive_days(
        _get_daily_profiles(snapshots), "mscid", "cdrtime", ["profile"], calendar
    )
    return intervals.selectExpr(
        "mscid", "first_day AS valid_from", "day_after AS valid_to", "profile.*"
    )


def merge_profile_versions(
    versions: DataFrame,
    snapshots: DataFrame,
    start_day: date,
    existing_days: Collection[date],
    new_days: Collection[date],
) -> DataFrame:
    """Merge the snapshots for ``new_days`` and return versions ending on or after ``start_day``.

    Profiles for ``existing_days`` are reconstructed from ``versions``, so their snapshots are no
    longer required. Of the days before ``start_day``, only the latest is needed.
    """
    anchor_days = sorted(day for day in existing_days if day < start_day)[-1:]
    replay_days = [*anchor_days, *(day for day in existing_days if day > start_day)]
    reconstructed_profiles = (
        versions.withColumn("cdrtime", F.explode(_to_date_array(replay_days)))
        .filter("valid_from <= cdrtime AND (cdrtime < valid_to OR valid_to IS NULL)")
        .select(
            "mscid",
            "cdrtime",
            F.struct(*PROFILE_COLUMNS).alias("profile"),
            F.when(F.col("cdrtime") < start_day, F.col("valid_from")).alias("since"),
        )
    )
    profiles = reconstructed_profiles.unionByName(
        _get_daily_profiles(snapshots), allowMissingColumns=True
    )
    calendar = versions.sparkSession.tvf.explode(
        _to_date_array([*replay_days, *new_days])
    ).toDF("cdrtime")
    calendar = build_calendar(calendar, "cdrtime")
    original_valid_from = F.min("since").alias("since")
    intervals = collapse_consecutive_days(
        profiles, "mscid", "cdrtime", ["profile"], calendar, original_valid_from
    )
    return intervals.selectExpr(
        "mscid",
        "coalesce(since, first_day) AS valid_from",
        "day_after AS valid_to",
        "profile.*",
    )


def sightings(snapshots: DataFrame) -> DataFrame:
    """Return one profile per snapshot row, with ``first_seen`` and ``last_seen`` set to its date."""
    renamed_df = snapshots.withColumnRenamed("cdrtime", "last_seen")
    return renamed_df.selectExpr(
        "mscid", "last_seen AS first_seen", *_CURRENT_STATE_COLUMNS
    ).fillna("")


def newest_profiles(seen: DataFrame) -> DataFrame:
    """Reduce :func:`sightings` to the latest profile and earliest ``first_seen`` per subscription.

    The result can be re-aggregated.
    """
    return (
        seen.groupBy("mscid")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct(*_CURRENT_STATE_COLUMNS)).alias("newest"),
        )
        .select("mscid", "first_seen", "newest.*")
    )


def _get_daily_profiles(snapshots: DataFrame) -> DataFrame:
    profiles = snapshots.select("mscid", "cdrtime", *PROFILE_COLUMNS).fillna(
        "", list(PROFILE_COLUMNS)
    )
    return profiles.groupBy("mscid", "cdrtime").agg(
        F.max(F.struct(*PROFILE_COLUMNS)).alias("profile")
    )


def _to_date_array(days: list[date]) -> Column:
    return F.lit(days).cast("array<date>")
