"""Profile the subscriber stores and reconcile the serving table with the data lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions import profile
from ringledger.functions.rules import (
    build_bitmask_expr,
    first_matching_label,
    build_conditional_sums,
)
from ringledger.operators.distinct_counts import (
    build_flag_counts,
    encode_condition_flags,
    merge_flags,
)
from ringledger.schemas import ATTRIBUTES

_SUBSCRIBER_CONDITIONS = {
    "subscribers": profile.ALWAYS_TRUE,
    "volte_users": profile.IS_VOLTE,
    "vowifi_users": profile.IS_VOWIFI,
}
_NON_EMPTY_CONDITIONS = {name: f"octet_length({name}) > 0" for name in ATTRIBUTES}


def load_statistics(snapshots: DataFrame) -> DataFrame:
    """Count records, subscribers, VoLTE and VoWiFi users, files and dates, daily and overall ('all')."""
    daily_flags = merge_flags(
        encode_condition_flags(snapshots, _SUBSCRIBER_CONDITIONS), "cdrtime"
    )
    count_aggs = [
        F.expr("coalesce(sum(records), 0) AS records"),
        *build_flag_counts(_SUBSCRIBER_CONDITIONS),
    ]
    per_day = daily_flags.groupBy(F.expr("string(cdrtime) AS data_date")).agg(
        *count_aggs
    )
    overall = merge_flags(daily_flags).agg(F.lit("all").alias("data_date"), *count_aggs)
    file_counts = (
        snapshots.select("cdrtime", "source_file")
        .distinct()
        .selectExpr("explode(array(string(cdrtime), 'all')) AS data_date", "*")
        .groupBy("data_date")
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("cdrtime").alias("dates"),
        )
    )
    return per_day.unionByName(overall).join(file_counts, "data_date", "left").fillna(0)


def summarize_source_files(snapshots: DataFrame) -> DataFrame:
    """Count records, distinct numbers, VoLTE rows and non-empty values per day and source file."""
    # Count in a separate projection to keep rows narrow from the scan onwards.
    non_empty_count = F.expr(
        f"bit_count({build_bitmask_expr(_NON_EMPTY_CONDITIONS.values())}) AS filled"
    )
    projected = snapshots.select(
        "cdrtime", "source_file", "msisdn", "tick", non_empty_count
    )
    return projected.groupBy("cdrtime", "source_file").agg(
        F.count("*").alias("records"),
        F.count_distinct("msisdn").alias("numbers"),
        F.expr(f"count_if({profile.IS_VOLTE}) AS volte_rows"),
        F.sum("filled").alias("filled_values"),
    )


def attribute_completeness(snapshots: DataFrame) -> DataFrame:
    """Count the rows with a non-empty value per day and attribute."""
    non_empty_counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _NON_EMPTY_CONDITIONS.items()
    )
    return (
        snapshots.groupBy("cdrtime")
        .agg(F.count("*").alias("records"), *non_empty_counts)
        .unpivot(["cdrtime", "records"], None, "attr", "filled_rows")
        .select("cdrtime", "attr", "records", "filled_rows")
    )


def count_by_day(snapshots: DataFrame, prefix: str) -> DataFrame:
    """Count rows and distinct subscribers per day as ``<prefix>_rows`` and ``<prefix>_subscribers``."""
    return snapshots.groupBy("cdrtime").agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.count_distinct("msisdn").alias(f"{prefix}_subscribers"),
    )


def compare_daily_counts(lake: DataFrame, served: DataFrame) -> DataFrame:
    """Compare row and subscriber counts for each day in either the lake or the serving table."""
    verdict_conditions = {
        "lake_only": "served_rows = 0",
        "served_only": "lake_rows = 0",
        "equal": "lake_rows = served_rows AND lake_subscribers = served_subscribers",
    }
    joined = count_by_day(lake, "lake").join(
        count_by_day(served, "served"), "cdrtime", "full"
    )
    return joined.fillna(0).select(
        "cdrtime",
        "lake_rows",
        "served_rows",
        "lake_subscribers",
        "served_subscribers",
        first_matching_label(verdict_conditions, "'different'").alias("verdict"),
    )


def summarize_store(snapshots: DataFrame) -> DataFrame:
    """Return one row with a store's record, subscriber, VoLTE and VoWiFi user counts and date range."""
    subscriber_counts = (
        F.expr(f"count(DISTINCT msisdn) FILTER (WHERE {condition}) AS {name}")
        for name, condition in _SUBSCRIBER_CONDITIONS.items()
    )
    return snapshots.agg(
        F.count("*").alias("records"),
        *subscriber_counts,
        F.min("cdrtime").alias("first_day"),
        F.max("cdrtime").alias("last_day"),
    )


def summarize_sync(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count rows before and after a sync, subscribers and rows without voice service, per served day."""
    before_counts = before.groupBy("cdrtime").agg(F.count("*").alias("rows_before"))
    after_counts = after.groupBy("cdrtime").agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("msisdn").alias("subscribers"),
        F.expr("count_if(tick = '') AS empty_ticks"),
    )
    return before_counts.join(after_counts, "cdrtime", "right").fillna(0)


def summarize_by_date(dataset: str, df: DataFrame, date_col: str) -> DataFrame:
    """Count records, distinct numbers and source files per date in a subscriber or porting store."""
    exploded = df.selectExpr(
        f"{date_col} AS data_date", "posexplode(array(msisdn, source_file))"
    )
    counts = exploded.groupBy("data_date", "pos", "col").count()
    return counts.groupBy(F.lit(dataset).alias("dataset"), "data_date").agg(
        *build_conditional_sums({"records": "pos = 0"}, "count"),
        *build_conditional_sums({"numbers": "pos = 0", "files": "pos = 1"}),
    )


def summarize_by_file(dataset: str, df: DataFrame, date_col: str) -> DataFrame:
    """Count a store's records and distinct numbers per date and source file."""
    group_cols = (
        F.lit(dataset).alias("dataset"),
        F.col(date_col).alias("data_date"),
        "source_file",
    )
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("records"), F.count_distinct("msisdn").alias("numbers")
    )


def count_rows_by_date(dataset: str, df: DataFrame, date_col: str) -> DataFrame:
    """Count a store's rows per date, returning ``dataset``, ``data_date`` and ``count``."""
    return df.groupBy(
        F.lit(dataset).alias("dataset"), F.col(date_col).alias("data_date")
    ).count()
