"""Reference data for mobile operators: number prefixes and porting codes."""

from typing import NamedTuple

from ringledger.functions.rules import is_in


class Operator(NamedTuple):
    """A mobile operator, its allocated number prefix and its routing code for ported-in numbers."""

    name: str
    prefix: str
    code: str


HOME_OPERATOR = Operator("Home", "2011", "QPM")
COMPETITORS = (
    Operator("Vodafone", "2010", "QPI"),
    Operator("Orange", "2012", "QPE"),
    Operator("WE", "2015", "QPQ"),
)

# Prefixes of the country's mobile numbers and of the home network's global titles.
MOBILE_NUMBER_PREFIX = "201"
HOME_GLOBAL_TITLE_PREFIX = "201179"

OPERATOR_BY_PREFIX = {
    operator.prefix: operator.name for operator in (HOME_OPERATOR, *COMPETITORS)
}
COMPETITOR_BY_PREFIX = {
    competitor.prefix: competitor.name for competitor in COMPETITORS
}
COMPETITOR_BY_CODE = {competitor.code: competitor.name for competitor in COMPETITORS}

PORTING_TYPES = {HOME_OPERATOR.code: "Ported In"} | {
    competitor.code: f"Ported to {competitor.name}" for competitor in COMPETITORS
}
PORTING_STATUSES = {HOME_OPERATOR.code: f"Ported IN to {HOME_OPERATOR.name}"} | {
    competitor.code: f"Ported OUT to {competitor.name}" for competitor in COMPETITORS
}

# SQL predicates that classify porting records.
IS_ROUTED_TO_HOME = f"nprefix = '{HOME_OPERATOR.code}'"
IS_ROUTED_TO_COMPETITOR = is_in("nprefix", COMPETITOR_BY_CODE)
IS_PORTED_IN = f"prefix <> '{HOME_OPERATOR.prefix}' AND {IS_ROUTED_TO_HOME}"
IS_PORTED_OUT = f"prefix = '{HOME_OPERATOR.prefix}' AND {IS_ROUTED_TO_COMPETITOR}"
