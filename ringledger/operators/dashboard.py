"""Dashboard panels as one long-format table of ``panel``, ``item``, ``measure`` and ``amount``."""

from functools import reduce

from pyspark.sql import DataFrame

from ringledger.functions.rules import quoted, build_stack_expr
from ringledger.operators import kpis, porting_balances, roaming, volte
from ringledger.operators.distinct_counts import count_daily_subscribers
from ringledger.operators.timeline import Period

_BREAKDOWNS = {
    "cs_service_distribution": kpis.CS_SERVICES,
    "network_distribution": kpis.NETWORK_TYPES,
    "vowifi_distribution": kpis.VOWIFI_STATUSES,
    "schar_distribution": kpis.CHARGING_CLASSES,
}
_METRICS = {
    "voice_metrics": list(kpis.VOICE_METRICS),
    "data_sim_metrics": [*kpis.DATA_SIM_METRICS, "data_4g"],
}


def build_subscriber_panels(
    snapshot: DataFrame, routing_run: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build the statistics and VoLTE health panels for one daily snapshot and one routing run."""
    roaming_rules = rules.filter("rule_kind IN ('country', 'operator')")
    destinations = roaming.top_destinations(snapshot, roaming_rules).selectExpr(
        "if(rule_kind = 'country', 'roaming_top_countries', 'roaming_top_operators')",
        "rule_label",
        "'subscribers'",
        "subscribers",
    )
    panels = [
        _build_distinct_count_panels(snapshot),
        destinations,
        _build_panel(
            "data_sim_top_profiles", kpis.data_sim_top_profiles(snapshot), "eps_profile"
        ),
        _build_panel(
            "wrong_apn_values",
            volte.wrong_apn_values(snapshot),
            "epsindmappingcontextid",
        ),
        _build_panel("volte_health", volte.health_waterfall(snapshot, routing_run)),
        _build_panel("ipw_drift", volte.drift_counts(snapshot, routing_run)),
    ]
    return reduce(DataFrame.union, panels)


def build_porting_panels(counts: DataFrame, period: Period) -> DataFrame:
    """Build the porting balance summary and daily delta panels for a period."""
    summary = porting_balances.period_summary(counts, period)
    series_expr = "concat_ws('/', operator_name, direction, mnp_date)"
    return _build_panel("mnp_period_summary", summary, "operator_name").union(
        _build_panel(
            "mnp_daily_delta", porting_balances.daily_delta(counts, period), series_expr
        )
    )


def _build_distinct_count_panels(snapshot: DataFrame) -> DataFrame:
    """Build the seven panels that count distinct phone numbers in one scan and one large shuffle."""
    breakdowns = _BREAKDOWNS | {"call_feature_adoption": kpis.CALL_FEATURES}
    conditions = reduce(
        dict.__or__, breakdowns.values(), kpis.VOICE_METRICS | kpis.DATA_SIM_METRICS
    )
    cells = [
        (panel, "", name, name) for panel, names in _METRICS.items() for name in names
    ]
    cells += [
        (panel, name, "subscribers", name)
        for panel in breakdowns
        for name in breakdowns[panel]
    ]
    stack_rows = ([*map(quoted, labels), f"`{column}`"] for *labels, column in cells)
    counts = count_daily_subscribers(snapshot, conditions).selectExpr(
        "*", f"{kpis.DATA_4G} AS data_4g"
    )
    panels = counts.selectExpr(
        build_stack_expr("panel, item, measure, amount", stack_rows)
    )
    return panels.filter((panels["amount"] > 0) | ~panels["panel"].isin(*_BREAKDOWNS))


def _build_panel(name: str, df: DataFrame, item_expr: str = "''") -> DataFrame:
    measures = (
        (quoted(column), column) for column, dtype in df.dtypes if dtype == "bigint"
    )
    id_exprs = f"{quoted(name)} AS panel", f"{item_expr} AS item"
    return df.selectExpr(*id_exprs, build_stack_expr("measure, amount", measures))
