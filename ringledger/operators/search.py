"""Search subscribers by any combination of service, network, feature, SIM and APN criteria."""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions import profile
from ringledger.functions.rules import is_blank, is_set, build_conditional_sums
from ringledger.operators.groups import with_empty_groups

CALL_FEATURES = ("cfu", "cfb", "hold", "caw", "clir", "colp")
NETWORKS = {
    label: f"startswith(pdpcp, '{digit}')"
    for digit, label in profile.NETWORK_LABELS.items()
}
FILTER_OPTIONS = {
    "vowifi": {
        "enabled": profile.IS_VOWIFI,
        "disabled": f"({profile.IS_VOWIFI}) IS NOT TRUE",
    },
    "apn": {
        "present": is_set("epsinddefcontextid"),
        "missing_on_volte": profile.IS_VOLTE_WITHOUT_APN,
    },
    "stnsr": {
        "default": f"startswith(epsstnsr, '{profile.DEFAULT_STNSR_PREFIX}')",
        "present": is_set("epsstnsr"),
        "absent": is_blank("epsstnsr"),
    },
    "static_ip": {
        "present": is_set("epsuseripv4address"),
        "absent": is_blank("epsuseripv4address"),
    },
}


@dataclass(frozen=True)
class SearchCriteria:
    """Search filters combined with AND. Fields left at their default are ignored.

    ``networks`` takes keys of :data:`NETWORKS`, ``features`` maps call features to on or off, and
    the fields named in :data:`FILTER_OPTIONS` take one of their options. Text is matched literally.
    """

    ticks: Sequence[str] = ()
    networks: Sequence[str] = ()
    features: Mapping[str, bool] = field(default_factory=dict)
    imsi_prefix: str | None = None
    apn_code: str | None = None
    vowifi: str | None = None
    apn: str | None = None
    stnsr: str | None = None
    static_ip: str | None = None

    def __post_init__(self) -> None:
        unknown = [network for network in self.networks if network not in NETWORKS]
        unknown += [
            feature for feature in self.features if feature not in CALL_FEATURES
        ]
        unknown += [
            option
            for name, option in self._choices()
            if option not in FILTER_OPTIONS[name]
        ]
        if unknown:
            raise ValueError(f"unknown search criteria: {unknown}")

    def condition(self) -> Column:
        """Build the filter predicate to apply to snapshot rows."""
        predicates = [
            F.expr(FILTER_OPTIONS[name][option]) for name, option in self._choices()
        ]
        predicates += [
            F.col(name) == ("1" if enabled else "0")
            for name, enabled in self.features.items()
        ]
        if self.ticks:
            predicates.append(F.col("tick").isin(*self.ticks))
        if self.networks:
            predicates.append(
                F.expr(" OR ".join(NETWORKS[network] for network in self.networks))
            )
        if self.imsi_prefix:
            predicates.append(F.col("imsi").startswith(self.imsi_prefix))
        if self.apn_code:
            predicates.append(F.col("epsuseripv4address").contains(f"{self.apn_code}$"))
        return reduce(operator.and_, predicates, F.lit(True))

    def _choices(self) -> Iterator[tuple[str, str]]:
        return (
            (name, getattr(self, name))
            for name in FILTER_OPTIONS
            if getattr(self, name) is not None
        )


# Searches that the operations team runs daily.
SAVED_SEARCHES = {
    "missing_apn": SearchCriteria(networks=("5G", "4G+"), apn="missing_on_volte"),
    "static_ip": SearchCriteria(apn_code="145", vowifi="enabled", imsi_prefix="001011"),
    "legacy_voice": SearchCriteria(
        ticks=("201", "203", "205"),
        vowifi="disabled",
        features={"hold": True, "cfu": False},
        stnsr="absent",
    ),
}


def search(day: DataFrame, searches: Mapping[str, SearchCriteria]) -> DataFrame:
    """Run all named searches in a single scan, returning each row once per matching search."""
    return _match_searches(day, searches).selectExpr(
        "search_name",
        "msisdn",
        "imsi",
        "epsprofileid",
        "tick",
        "pdpcp",
        "epsinddefcontextid",
        "epsstnsr",
        f"{profile.APN_CODE_EXPR} AS apn_code",
        f"{profile.IP_ADDRESS_EXPR} AS ip_address",
        "epsaccessrestriction",
        "cfu",
        "cfb",
        "hold",
        "caw",
    )


def summarize(day: DataFrame, searches: Mapping[str, SearchCriteria]) -> DataFrame:
    """Count each search's matches, with VoLTE, APN, STN-SR, static IP and VoWiFi breakdowns."""
    metric_conditions = {
        "matches": profile.ALWAYS_TRUE,
        "volte": profile.IS_VOLTE,
        "volte_missing_apn": profile.IS_VOLTE_WITHOUT_APN,
        "with_stnsr": FILTER_OPTIONS["stnsr"]["present"],
        "special_stnsr": FILTER_OPTIONS["stnsr"]["default"],
        "with_ip": FILTER_OPTIONS["static_ip"]["present"],
        "vowifi": profile.IS_VOWIFI,
    }
    apn_code_count = F.expr(
        f"count(DISTINCT nullif({profile.APN_CODE_EXPR}, '')) AS apn_codes"
    )
    summary = (
        _match_searches(day, searches)
        .groupBy("search_name")
        .agg(*build_conditional_sums(metric_conditions), apn_code_count)
    )
    return with_empty_groups(summary, "search_name", searches)


def _match_searches(
    day: DataFrame, searches: Mapping[str, SearchCriteria]
) -> DataFrame:
    if not searches:
        raise ValueError("give at least one search")
    predicates = {name: criteria.condition() for name, criteria in searches.items()}
    matched_names = F.array(
        *(F.when(predicate, name) for name, predicate in predicates.items())
    )
    return (
        day.filter(reduce(operator.or_, predicates.values()))
        .withColumn("search_name", F.explode(matched_names))
        .filter("search_name IS NOT NULL")
        .fillna("")
    )
