"""Estimate distinct subscriber counts with HyperLogLog sketches, without shuffling the MSISDNs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions import profile

# 2^14 registers: about 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def subscriber_sketch(condition: str = profile.ALWAYS_TRUE) -> Column:
    """Aggregate the MSISDNs of the rows matching the condition into a mergeable HLL sketch."""
    return F.expr(
        f"hll_sketch_agg(if({condition}, xxhash64(msisdn), NULL), {SKETCH_PRECISION})"
    )


def approx_subscriber_count(condition: str = profile.ALWAYS_TRUE) -> Column:
    """Build an aggregate that estimates the distinct MSISDNs in the rows matching the condition."""
    return F.hll_sketch_estimate(subscriber_sketch(condition))


def daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Return one bounded-size row per day with sketches of all subscribers and VoLTE subscribers."""
    return snapshots.groupBy("cdrtime").agg(
        subscriber_sketch().alias("subscribers"),
        subscriber_sketch(profile.IS_VOLTE).alias("volte_subscribers"),
    )


def estimate_rolling_subscribers(
    sketches: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Estimate the rolling weekly and cumulative distinct subscriber counts for each day."""
    date_window = Window.orderBy(F.unix_date("cdrtime"))
    rolling_window = date_window.rangeBetween(-lookback_days, Window.currentRow)
    cumulative_window = date_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged_sketches = {
        "week_subs": F.hll_union_agg("subscribers").over(rolling_window),
        "week_volte_subs": F.hll_union_agg("volte_subscribers").over(rolling_window),
        "subs_to_date": F.hll_union_agg("subscribers").over(cumulative_window),
    }
    return sketches.select(
        "cdrtime",
        F.count("*").over(rolling_window).cast("int").alias("week_days"),
        *(
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in merged_sketches.items()
        ),
    )
