"""Build the daily statistics report: twelve KPIs and six breakdown sheets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.rules import Conditions, map_code_to_label, quoted
from ringledger.operators import kpis, roaming
from ringledger.operators.distinct_counts import count_daily_subscribers

_SUMMARY_SHEET = "Summary"
_KPI_CONDITIONS = kpis.VOICE_METRICS | kpis.DATA_SIM_METRICS
_KPI_CATEGORIES = {
    "Voice": ("total_subs", "volte_subs", "vowifi_subs", "fiveg_subs"),
    "Roaming": ("roaming_subs", "local_subs", "fvno_subs"),
    "Data SIMs": (
        "data_sims_total",
        "data_2g3g",
        "data_4g",
        "data_5g",
        "corporate_data",
    ),
}
_KPI_BASES = dict.fromkeys(("data_2g3g", "data_4g", "data_5g"), "data_sims_total")
_BREAKDOWN_SHEETS = {
    "CS Services": kpis.CS_SERVICES,
    "Network": kpis.NETWORK_TYPES,
    "VoWiFi": kpis.VOWIFI_STATUSES,
}
_FEATURE_SHEET = "Call Features"
_ROAMING_SHEETS = {"country": "Roaming Countries", "operator": "Roaming Operators"}
_SHEETS = [
    _SUMMARY_SHEET,
    *_BREAKDOWN_SHEETS,
    _FEATURE_SHEET,
    *_ROAMING_SHEETS.values(),
]


def build_report_lines(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the numbered report lines for each day.

    All counts except those on the roaming sheets are computed in a single scan of the snapshots.
    """
    roaming_lines = roaming.top_destinations(
        snapshots, rules.filter(F.col("rule_kind").isin(*_ROAMING_SHEETS))
    ).select(
        "cdrtime",
        "place",
        map_code_to_label("rule_kind", _ROAMING_SHEETS).alias("sheet"),
        F.col("rule_label").alias("item"),
        "subscribers",
        "pct",
    )
    lines = _build_count_lines(snapshots).unionByName(
        roaming_lines, allowMissingColumns=True
    )
    line_window = Window.partitionBy("cdrtime").orderBy(
        F.array_position(F.lit(_SHEETS), F.col("sheet")), "place"
    )
    return lines.select(
        F.col("cdrtime").alias("report_date"),
        F.row_number().over(line_window).alias("line_no"),
        "sheet",
        "category",
        "item",
        "subscribers",
        "pct",
    )


def kpi_summary(snapshots: DataFrame) -> DataFrame:
    """Compute the twelve daily KPIs, each as a count and a percentage of its base metric."""
    return _aggregate_lines(snapshots, _KPI_CONDITIONS, _kpi_line_exprs()).selectExpr(
        "cdrtime AS report_date", "category", "item AS metric", "subscribers", "pct"
    )


def extract_kpi_summary(lines: DataFrame) -> DataFrame:
    """Extract the :func:`kpi_summary` rows from existing report lines instead of the snapshots."""
    return lines.filter(F.col("sheet") == _SUMMARY_SHEET).selectExpr(
        "report_date", "category", "item AS metric", "subscribers", "pct"
    )


def _build_count_lines(snapshots: DataFrame) -> DataFrame:
    conditions = _KPI_CONDITIONS | kpis.CALL_FEATURES
    line_exprs = _kpi_line_exprs()
    line_exprs += [
        _line_expr(_FEATURE_SHEET, name, "total_subs") for name in kpis.CALL_FEATURES
    ]
    for sheet, sheet_conditions in _BREAKDOWN_SHEETS.items():
        conditions |= sheet_conditions
        line_exprs += [
            _line_expr(sheet, label, kpis.sum_of(sheet_conditions))
            for label in sheet_conditions
        ]
    include_line = (F.col("subscribers") > 0) | ~F.col("sheet").isin(*_BREAKDOWN_SHEETS)
    return _aggregate_lines(snapshots, conditions, line_exprs).filter(include_line)


def _aggregate_lines(
    snapshots: DataFrame, conditions: Conditions, line_exprs: list[str]
) -> DataFrame:
    return (
        count_daily_subscribers(snapshots, conditions)
        .withColumn("data_4g", F.expr(kpis.DATA_4G))
        .selectExpr(
            "cdrtime", f"posexplode(array({', '.join(line_exprs)})) AS (place, line)"
        )
        .select("cdrtime", "place", "line.*")
        .withColumn("pct", F.expr("try_divide(100D * subscribers, base)"))
        .drop("base")
    )


def _kpi_line_exprs() -> list[str]:
    return [
        _line_expr(
            _SUMMARY_SHEET, metric, _KPI_BASES.get(metric, "total_subs"), category
        )
        for category, metrics in _KPI_CATEGORIES.items()
        for metric in metrics
    ]


def _line_expr(
    sheet: str, item: str, denominator: str, category: str | None = None
) -> str:
    return (
        f"struct({quoted(sheet)} AS sheet, {quoted(category) if category else 'NULL'} AS category, "
        f"{quoted(item)} AS item, `{item}` AS subscribers, {denominator} AS base)"
    )
