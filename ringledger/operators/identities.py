"""Link subscriptions through shared identifiers and call forwarding."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.rules import is_set, quoted, build_stack_expr
from ringledger.operators.graph import connected_components, resolve_chains
from ringledger.operators.partitioning import join_lookup, join_salted
from ringledger.storage.workspace import checkpoint_reliably, materialize_lookup

_UNIQUE_IDS = {"MSISDN": "msisdn", "IMSI": "imsi", "IP": "epsuseripv4address"}
# The last two digits of an IMEISV are the software version, not part of the handset's identity.
_LINKING_IDS = {"MSISDN": "msisdn", "IMSI": "imsi", "IMEI": "left(epsimeisv, 14)"}


def find_identifier_conflicts(snapshots: DataFrame) -> DataFrame:
    """Find MSISDNs, IMSIs and static IPs assigned to multiple subscriptions on the same day."""
    key_cols = ["cdrtime", "id_type", "id_value"]
    identifiers = _unpivot_identifiers(snapshots, _UNIQUE_IDS, "cdrtime", "mscid")
    # Nearly all identifiers occur once; a plain count excludes them far faster than count_distinct.
    duplicate_ids = identifiers.groupBy(*key_cols).count().filter("count > 1")
    return (
        join_lookup(identifiers, duplicate_ids, key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(
            F.count_distinct("mscid").alias("subscriptions"),
            F.count("*").alias("records"),
            F.min("mscid").alias("first_mscid"),
            F.max("mscid").alias("last_mscid"),
        )
        .filter("subscriptions > 1")
    )


def build_identity_clusters(snapshots: DataFrame) -> DataFrame:
    """Assign each subscription to a cluster connected by shared MSISDNs, IMSIs or IMEIs.

    Subscriptions sharing an identifier are linked to their smallest ``mscid`` rather than
    pairwise, so an identifier shared by n subscriptions produces O(n) edges.
    """
    key_cols = ["id_type", "id_value"]
    distinct_identities = checkpoint_reliably(
        snapshots.select("mscid", "msisdn", "imsi", "epsimeisv").distinct()
    )
    identifiers = _unpivot_identifiers(distinct_identities, _LINKING_IDS, "mscid")
    shared_ids = (
        identifiers.groupBy(*key_cols)
        .agg(F.min("mscid").alias("first"), F.max("mscid").alias("last"))
        .filter("first <> last")
        .drop("last")
    )
    matched_df = join_salted(
        identifiers, materialize_lookup(shared_ids), key_cols, "mscid", "inner"
    )
    edges = matched_df.filter("mscid <> first").selectExpr("mscid AS a", "first AS b")
    members = connected_components(edges).withColumnRenamed("node", "mscid")
    cluster_sizes = members.groupBy("component").agg(F.count("*").alias("cluster_size"))
    cluster_assignments = join_salted(members, cluster_sizes, ["component"], "mscid")
    return (
        distinct_identities.select("mscid")
        .distinct()
        .join(cluster_assignments, "mscid", "left")
        .selectExpr(
            "mscid",
            "coalesce(component, mscid) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def resolve_forwarding_chains(snapshot: DataFrame) -> DataFrame:
    """Resolve the final destination, if any, of each MSISDN with unconditional call forwarding."""
    edges = (
        snapshot.filter(f"cfu = '1' AND {is_set('cfut10fnum')}")
        .groupBy(F.col("msisdn").alias("node"))
        .agg(F.min("cfut10fnum").alias("target"))
    )
    return resolve_chains(edges).selectExpr(
        "node AS msisdn",
        "target AS next_number",
        "end AS final_number",
        "int(hops) AS hops",
        "end IS NULL AS endless",
    )


def _unpivot_identifiers(
    snapshots: DataFrame, id_exprs: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    stack_expr = build_stack_expr(
        "id_type, id_value",
        ((quoted(id_type), expr) for id_type, expr in id_exprs.items()),
    )
    return snapshots.selectExpr(*passthrough_cols, stack_expr).filter(
        is_set("id_value")
    )
