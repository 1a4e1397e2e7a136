"""Campaign targeting: VoLTE upgrade candidates and dormant subscriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions import profile
from ringledger.functions.text import extract_first_group
from ringledger.operators.partitioning import join_lookup

# The first eight digits of an IMEI are its type allocation code, which identifies the handset model.
_HANDSET_MODEL_EXPR = "nullif(regexp_extract(epsimeisv, '^[0-9]{8}', 0), '')"
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)([0-9]{8})(?:[01][0-9]|2[0-3])(?:[0-5][0-9]){2}Z\z"


def find_volte_upgrade_candidates(snapshot: DataFrame, min_peers: int = 1) -> DataFrame:
    """Return circuit-switched 4G subscriptions whose handset model is known to support VoLTE.

    ``volte_peers`` counts the correctly provisioned VoLTE subscriptions that use the same model.
    """
    with_model = snapshot.withColumn(
        "handset_model", F.expr(_HANDSET_MODEL_EXPR)
    ).filter("handset_model <> ''")
    peer_counts = (
        with_model.filter(f"{profile.IS_VOLTE} AND {profile.IS_VOLTE_READY}")
        .groupBy("handset_model")
        .agg(F.count_distinct("mscid").alias("volte_peers"))
    )
    columns = ("mscid", "msisdn", "handset_model")
    volte_ids = snapshot.filter(profile.IS_VOLTE).select("mscid").distinct()
    circuit_switched = (
        with_model.filter(profile.IS_CIRCUIT_SWITCHED_4G).select(*columns).distinct()
    )
    candidates = join_lookup(circuit_switched, volte_ids, ["mscid"], "left_anti")
    return (
        join_lookup(candidates, peer_counts, ["handset_model"])
        .select(*columns, F.coalesce("volte_peers", F.lit(0)).alias("volte_peers"))
        .filter(F.col("volte_peers") >= min_peers)
    )


def find_dormant_subscriptions(
    snapshots: DataFrame, current_snapshot: DataFrame, min_idle_days: int = 90
) -> DataFrame:
    """Return current subscriptions with no 4G or IMS activity for at least ``min_idle_days``.

    The latest activity is taken across all snapshots. Subscriptions with no valid activity
    timestamp are treated as unknown rather than dormant, and are excluded.
    """
    date_strings = (
        extract_first_group(name, _UTC_TIMESTAMP_PATTERN)
        for name in profile.ACTIVITY_TIME_COLUMNS
    )
    dates = (F.try_to_date(date_string, "yyyyMMdd") for date_string in date_strings)
    last_activity = snapshots.groupBy("mscid").agg(
        F.max(F.greatest(*dates)).alias("last_active")
    )
    subscriptions = current_snapshot.groupBy("mscid").agg(
        F.max("msisdn").alias("msisdn"),
        F.expr(f"count_if({profile.IS_VOLTE}) > 0 AS is_volte"),
        F.max("cdrtime").alias("cdrtime"),
    )
    return (
        subscriptions.join(last_activity, "mscid")
        .withColumn("idle_days", F.datediff("cdrtime", "last_active"))
        .filter(F.col("idle_days") >= min_idle_days)
        .drop("cdrtime")
    )
