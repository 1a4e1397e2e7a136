"""Exact distinct MSISDN counts for many conditions, using one scan and one large shuffle.

Multiple ``count(DISTINCT ...)`` aggregates would duplicate every row once per count. Instead, each
row's conditions are encoded as a bitmask and partially aggregated per MSISDN with a bitwise OR
before the shuffle, so hot keys do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.rules import Conditions, build_bitmask_expr
from ringledger.operators.partitioning import prefilter_by_keys


def encode_condition_flags(snapshots: DataFrame, conditions: Conditions) -> DataFrame:
    """Return ``cdrtime``, ``msisdn``, ``records`` = 1 and a ``flags`` bitmask of conditions met."""
    bitmask_expr = build_bitmask_expr(conditions.values())
    return snapshots.selectExpr(
        "cdrtime", "msisdn", "1L AS records", f"{bitmask_expr} AS flags"
    )


def merge_flags(flags_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum record counts and OR flags per group and MSISDN. The result can be re-aggregated."""
    return flags_df.groupBy(*group_cols, "msisdn").agg(
        F.expr("sum(records) AS records"), F.expr("bit_or(flags) AS flags")
    )


def subtract_known_flags(merged_flags: DataFrame, known_flags: DataFrame) -> DataFrame:
    """Clear the bits already set in ``known_flags`` for the same day and MSISDN."""
    join_keys = ["cdrtime", "msisdn"]
    known_masks = (
        prefilter_by_keys(known_flags, merged_flags, join_keys)
        .groupBy(join_keys)
        .agg(F.bit_or("flags").alias("known"))
    )
    return merged_flags.join(known_masks, join_keys, "left").selectExpr(
        *join_keys, "records", "flags & ~coalesce(known, 0) AS flags"
    )


def build_flag_counts(conditions: Conditions) -> list[Column]:
    """Build aggregate expressions that count the merged rows matching each condition."""
    return [
        F.expr(f"count_if(bit_get(flags, {bit}) = 1) AS `{name}`")
        for bit, name in enumerate(conditions)
    ]


def count_daily_subscribers(snapshots: DataFrame, conditions: Conditions) -> DataFrame:
    """Count distinct MSISDNs with at least one matching row per day, one column per condition."""
    daily_flags = merge_flags(encode_condition_flags(snapshots, conditions), "cdrtime")
    return daily_flags.groupBy("cdrtime").agg(*build_flag_counts(conditions))
