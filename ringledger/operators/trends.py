"""Subscriber counts, day-over-day deltas and rates for the latest week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions import profile
from ringledger.operators.distinct_counts import count_daily_subscribers
from ringledger.operators.sketches import approx_subscriber_count
from ringledger.operators.timeline import filter_latest_days

TREND_METRICS = {
    "total_subs": profile.ALWAYS_TRUE,
    "volte_subs": profile.IS_VOLTE,
    "vowifi_subs": profile.IS_VOWIFI,
    "fiveg_subs": profile.IS_5G,
    "fourg_cs_subs": profile.IS_CIRCUIT_SWITCHED_4G,
    "twog3g_subs": profile.IS_CIRCUIT_SWITCHED_2G3G,
    "healthy_volte": f"{profile.IS_VOLTE} AND {profile.IS_VOLTE_READY}",
    "unhealthy_volte": f"{profile.IS_VOLTE} AND NOT {profile.IS_VOLTE_READY}",
}
_DELTA_METRICS = (
    "total_subs",
    "volte_subs",
    "vowifi_subs",
    "fiveg_subs",
    "healthy_volte",
    "unhealthy_volte",
)
_ALL_TECHNOLOGIES = "fiveg_subs + volte_subs + fourg_cs_subs + twog3g_subs"
_RATES = {
    "volte_pct": ("volte_subs", "total_subs"),
    "vowifi_pct": ("vowifi_subs", "total_subs"),
    "fiveg_pct": ("fiveg_subs", "total_subs"),
    "health_rate_pct": ("healthy_volte", "volte_subs"),
    "fiveg_share": ("fiveg_subs", _ALL_TECHNOLOGIES),
    "volte_share": ("volte_subs", _ALL_TECHNOLOGIES),
    "fourg_cs_share": ("fourg_cs_subs", _ALL_TECHNOLOGIES),
    "twog3g_share": ("twog3g_subs", _ALL_TECHNOLOGIES),
}


def daily_trends(snapshots: DataFrame, days_back: int = 7) -> DataFrame:
    """Compute exact subscriber counts by service, technology and VoLTE health for recent days."""
    return count_daily_subscribers(
        filter_latest_days(snapshots, "cdrtime", days_back), TREND_METRICS
    )


def approx_daily_trends(snapshots: DataFrame, days_back: int = 7) -> DataFrame:
    """Approximate the :func:`daily_trends` counts to about 1% for only the cost of the scan."""
    estimates = (
        approx_subscriber_count(condition).alias(name)
        for name, condition in TREND_METRICS.items()
    )
    recent_snapshots = filter_latest_days(snapshots, "cdrtime", days_back)
    return recent_snapshots.groupBy("cdrtime").agg(
        F.count("*").alias("records"), *estimates
    )


def trend_deltas(trends: DataFrame) -> DataFrame:
    """Compute day-over-day changes in the counts, using 0 for the first day."""
    date_window = Window.orderBy("cdrtime")
    deltas = (
        F.coalesce(F.col(name) - F.lag(name).over(date_window), F.lit(0)).alias(
            f"{name}_delta"
        )
        for name in _DELTA_METRICS
    )
    return trends.select("cdrtime", *deltas)


def trend_rates(trends: DataFrame) -> DataFrame:
    """Compute adoption rates, the VoLTE health rate and technology shares as percentages."""
    rate_exprs = (
        f"100D * {numerator} / greatest({denominator}, 1) AS {name}"
        for name, (numerator, denominator) in _RATES.items()
    )
    return trends.selectExpr("cdrtime", "total_subs", *rate_exprs)


def format_rates(rates: DataFrame) -> DataFrame:
    """Round the rates to two decimal places and sort by date descending."""
    rounded_cols = {name: F.bround(name, 2).cast("decimal(5,2)") for name in _RATES}
    return rates.withColumns(rounded_cols).orderBy(F.desc("cdrtime"))
