"""MSISDN-level queries on the porting register, which holds a full snapshot for each date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.carriers import (
    IS_PORTED_IN,
    HOME_OPERATOR,
    IS_PORTED_OUT,
    OPERATOR_BY_PREFIX,
    PORTING_STATUSES,
    COMPETITOR_BY_CODE,
    COMPETITOR_BY_PREFIX,
    IS_ROUTED_TO_HOME,
    IS_ROUTED_TO_COMPETITOR,
)
from ringledger.functions.rules import (
    first_matching_label,
    map_code_to_label,
    is_in,
    build_stack_expr,
)
from ringledger.operators.groups import top_per_group
from ringledger.operators.partitioning import semi_join_prefiltered
from ringledger.operators.profiles import parse_msisdn_lists
from ringledger.operators.routing import NODES
from ringledger.operators.sampling import sample_per_group
from ringledger.operators.timeline import (
    build_calendar,
    filter_latest_days,
    get_state_transitions,
)


def lookup_status(
    lines: DataFrame, details: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the original operator, current porting status and latest profile per listed MSISDN."""
    msisdns = parse_msisdn_lists(lines)
    details = semi_join_prefiltered(details, msisdns)
    snapshots = semi_join_prefiltered(snapshots, msisdns)
    latest_portings = details.groupBy("msisdn").agg(
        F.expr("max(struct(mnp_date, nprefix)) AS porting")
    )
    latest_first = F.struct(
        -F.unix_date("cdrtime"), "mscid", "imsi", "tick", "pdpcp", "cdrtime"
    )
    latest_profiles = (
        snapshots.fillna("").groupBy("msisdn").agg(F.min(latest_first).alias("newest"))
    )
    original_operator = map_code_to_label(
        "left(msisdn, 4)", OPERATOR_BY_PREFIX, "'Unknown'"
    )
    status = map_code_to_label("porting.nprefix", PORTING_STATUSES, "porting.nprefix")
    return (
        msisdns.join(latest_portings, "msisdn", "left")
        .join(latest_profiles, "msisdn", "left")
        .select(
            "msisdn",
            original_operator.alias("original_operator"),
            F.expr("porting IS NOT NULL AS ported"),
            F.expr("porting.mnp_date AS last_mnp_date"),
            F.coalesce(status, F.concat(F.lit("With "), original_operator)).alias(
                "current_status"
            ),
            "newest.cdrtime",
            "newest.imsi",
            "newest.tick",
            "newest.pdpcp",
        )
    )


def lookup_history(lines: DataFrame, details: DataFrame, size: int = 10) -> DataFrame:
    """Return the latest ``size`` porting records per listed MSISDN, including duplicates."""
    matched_records = semi_join_prefiltered(details, parse_msisdn_lists(lines))
    record_counts = matched_records.groupBy(
        "msisdn", F.struct("mnp_date", "nprefix").alias("record")
    ).count()
    latest_records = top_per_group(record_counts, ["msisdn"], "record", size)
    exploded_records = latest_records.select(
        "*", F.explode(F.sequence(F.lit(1), F.least("count", F.lit(size))))
    )
    return top_per_group(exploded_records, ["msisdn"], "record", size).select(
        "msisdn",
        "place",
        "record.mnp_date",
        "record.nprefix",
        map_code_to_label("record.nprefix", PORTING_STATUSES, "record.nprefix").alias(
            "porting_status"
        ),
    )


def sample_porting_records(
    details: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of port-out and port-in records for each operator."""
    home_operator = F.lit(HOME_OPERATOR.name)
    portings = details.filter(f"({IS_PORTED_OUT}) OR ({IS_PORTED_IN})").select(
        "msisdn",
        "mnp_date",
        F.when(F.expr(IS_PORTED_OUT), home_operator)
        .otherwise(map_code_to_label("prefix", COMPETITOR_BY_PREFIX, "'Unknown'"))
        .alias("origin"),
        F.coalesce(
            map_code_to_label("nprefix", COMPETITOR_BY_CODE), home_operator
        ).alias("target"),
    )
    directions = [("origin", "'out'", "target"), ("target", "'in'", "origin")]
    operator_records = portings.selectExpr(
        build_stack_expr("operator_name, direction, other_operator", directions),
        "msisdn",
        "mnp_date",
    ).filter(is_in("operator_name", OPERATOR_BY_PREFIX.values()))
    group_cols = ["operator_name", "direction"]
    return sample_per_group(operator_records, group_cols, size, seed).select(
        *group_cols, "sample_no", "population", "msisdn", "mnp_date", "other_operator"
    )


def detect_porting_events(details: DataFrame) -> DataFrame:
    """Detect added or removed MSISDNs and routing code changes between consecutive snapshots."""
    routing_codes = details.groupBy("msisdn", "mnp_date").agg(
        F.max("nprefix").alias("state")
    )
    event_conditions = {"added": "old IS NULL", "removed": "new IS NULL"}
    return (
        get_state_transitions(
            routing_codes, "msisdn", "mnp_date", build_calendar(details, "mnp_date")
        )
        .filter("NOT old <=> new")
        .select(
            "mnp_date",
            "msisdn",
            F.col("prev_day").alias("prev_date"),
            first_matching_label(event_conditions, "'changed'").alias("event_type"),
            F.col("old").alias("old_code"),
            F.col("new").alias("new_code"),
        )
    )


def audit_provisioning(
    details: DataFrame, snapshots: DataFrame, routing: DataFrame
) -> DataFrame:
    """Find ported-out MSISDNs still provisioned or routed, and ported-in MSISDNs with no profile.

    Unions the latest day of each of the three sources and aggregates once by MSISDN to avoid joins.
    """
    combined_df = (
        filter_latest_days(details, "mnp_date")
        .selectExpr("msisdn", "nprefix", "false AS in_udc", "false AS in_ipw")
        .union(
            filter_latest_days(snapshots, "cdrtime").selectExpr(
                "msisdn", "NULL", "true", "false"
            )
        )
        .union(
            filter_latest_days(routing, "process_date")
            .filter(is_in("source_file", NODES))
            .selectExpr("msisdn", "NULL", "false", "true")
        )
    )
    is_home_msisdn = f"startswith(msisdn, '{HOME_OPERATOR.prefix}')"
    audit_rules = {
        "ported_out_still_active": f"{is_home_msisdn} AND {IS_ROUTED_TO_COMPETITOR} AND (in_udc OR in_ipw)",
        "ported_in_not_provisioned": f"NOT {is_home_msisdn} AND {IS_ROUTED_TO_HOME} AND NOT in_udc",
    }
    return (
        combined_df.groupBy("msisdn")
        .agg(*(F.max(name).alias(name) for name in ("nprefix", "in_udc", "in_ipw")))
        .withColumn("finding", first_matching_label(audit_rules))
        .filter("finding IS NOT NULL")
    )
