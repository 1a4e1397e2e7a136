"""Decode subscriber profiles and look them up for uploaded MSISDN lists."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions import profile
from ringledger.functions.rules import (
    is_set,
    map_code_to_label,
    quoted,
    build_stack_expr,
)
from ringledger.functions.text import trim_whitespace
from ringledger.operators.partitioning import join_lookup, semi_join_prefiltered

_MAX_PUSHDOWN_VALUES = 200
_FEATURE_COLUMNS = ("cfu", "cfb", "hold", "caw", "ts11", "ts21", "ts22")
_BULK_COLUMNS = (
    "msisdn",
    "imsi",
    "tick",
    "pdpcp",
    *_FEATURE_COLUMNS,
    "epsaccessrestriction",
)
_LOOKUP_COLUMNS = (
    "msisdn",
    "imsi",
    "tick",
    "pdpcp",
    "epsprofileid",
    "epsinddefcontextid",
    "epsstnsr",
    "epsuseripv4address",
    *_FEATURE_COLUMNS,
    "dcf",
    "epsaccessrestriction",
    "cdrtime",
    *profile.FORWARDING_LABELS,
)


def parse_msisdn_lists(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the trimmed, non-empty lines as ``msisdn``, deduplicated within ``group_cols``."""
    msisdns = lines.select(*group_cols, trim_whitespace("line_text").alias("msisdn"))
    return msisdns.filter("msisdn <> ''").distinct()


def build_pushdown_filter(lines: DataFrame, *columns: str) -> Column:
    """Build a predicate matching rows that have a listed value in any of ``columns``.

    Unlike a join, it is pushed down to the Parquet reader, where statistics and Bloom filters skip
    most of the table. A long list touches most files anyway, so it yields an always-true predicate.
    """
    values = [
        row.msisdn for row in parse_msisdn_lists(lines).take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return F.lit(True)
    return reduce(operator.or_, (F.col(name).isin(values) for name in columns))


def lookup_profiles(day: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one profile from the daily snapshot for each listed value matching an MSISDN or IMSI."""
    stack_expr = build_stack_expr(
        "search_value, search_field", [("msisdn", "'MSISDN'"), ("imsi", "'IMSI'")]
    )
    keyed_profiles = day.fillna("").selectExpr(stack_expr, "mscid", *_LOOKUP_COLUMNS)
    matched_profiles = (
        semi_join_prefiltered(
            keyed_profiles, parse_msisdn_lists(lines).toDF("search_value")
        )
        .groupBy("search_value", "search_field")
        .agg(F.expr(f"min(struct(mscid, {', '.join(_LOOKUP_COLUMNS)})) AS first"))
    )
    return matched_profiles.select("search_value", "search_field", "first.*").drop(
        "mscid"
    )


def get_bulk_profiles(day: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each list's distinct matching profiles from the daily snapshot, with row counts."""
    matched_profiles = semi_join_prefiltered(day, parse_msisdn_lists(lines))
    profile_counts = (
        matched_profiles.fillna("")
        .groupBy(*_BULK_COLUMNS)
        .agg(F.count("*").alias("record_count"))
    )
    profiles_by_list = join_lookup(
        profile_counts, parse_msisdn_lists(lines, "list_name"), ["msisdn"], "inner"
    )
    return profiles_by_list.selectExpr("list_name", *_BULK_COLUMNS, "record_count")


def decode_profiles(snapshots: DataFrame) -> DataFrame:
    """Decode profile codes into labels and flags, and static addresses into APN code and IP."""
    unknown_access_expr = "'Unknown (' || epsaccessrestriction || ')'"
    access_label = map_code_to_label(
        "epsaccessrestriction", profile.ACCESS_LABELS, unknown_access_expr
    )
    return snapshots.fillna("").select(
        "cdrtime",
        "mscid",
        "msisdn",
        map_code_to_label("tick", profile.SERVICE_LABELS, "'TICK ' || tick").alias(
            "service_type"
        ),
        map_code_to_label("left(pdpcp, 1)", profile.NETWORK_LABELS, "'Other'").alias(
            "network_type"
        ),
        access_label.alias("vowifi_status"),
        F.expr(f"{profile.IS_VOLTE_WITHOUT_APN} AS missing_apn"),
        *(F.expr(f"{feature} = '1' AS {feature}_on") for feature in _FEATURE_COLUMNS),
        F.expr(f"{profile.APN_CODE_EXPR} AS apn_code"),
        F.expr(f"{profile.IP_ADDRESS_EXPR} AS ip_address"),
    )


def forwarding_destinations(snapshots: DataFrame) -> DataFrame:
    """Return one row per configured forwarding number, whether or not forwarding is enabled."""
    label_column_pairs = (
        (quoted(label), name) for name, label in profile.FORWARDING_LABELS.items()
    )
    stack_expr = build_stack_expr("forward_type, destination", label_column_pairs)
    return snapshots.selectExpr("cdrtime", "mscid", "msisdn", stack_expr).filter(
        is_set("destination")
    )
