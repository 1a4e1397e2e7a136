"""Test search criteria and report filters."""

import pytest

from ringledger.operators import search
from ringledger.operators.search import SearchCriteria
from tests.support import to_multiset, make_snapshot_df

SUBSCRIBERS = [
    {"msisdn": "bare"},
    {
        "msisdn": "volte",
        "tick": "215",
        "pdpcp": "501",
        "epsaccessrestriction": "0",
        "clir": "1",
    },
    {
        "msisdn": "legacy",
        "tick": "201",
        "pdpcp": "101",
        "clir": "0",
        "epsstnsr": "2019",
        "imsi": "6_%",
    },
    {
        "msisdn": "static",
        "imsi": "60203",
        "epsuseripv4address": "2145$10.0.0.1",
        "epsinddefcontextid": "7",
        "epsstnsr": "20110000000012",
    },
]
SEARCH_CASES = {
    "nothing asked": (SearchCriteria(), "bare volte legacy static"),
    "services": (SearchCriteria(ticks=["215", "201"]), "volte legacy"),
    "networks": (SearchCriteria(networks=["5G", "4G"]), "volte"),
    "no VoWiFi includes unset": (
        SearchCriteria(vowifi="disabled"),
        "bare legacy static",
    ),
    "feature off excludes unset": (SearchCriteria(features={"clir": False}), "legacy"),
    "APN present": (SearchCriteria(apn="present"), "static"),
    "APN missing": (SearchCriteria(apn="missing_on_volte"), "volte"),
    "default STN-SR": (SearchCriteria(stnsr="default"), "static"),
    "all must hold": (SearchCriteria(stnsr="present", static_ip="absent"), "legacy"),
    "APN code": (SearchCriteria(apn_code="145"), "static"),
    "wildcards are literal": (SearchCriteria(imsi_prefix="6_"), "legacy"),
    "quotes are literal": (SearchCriteria(apn_code="' OR ''='"), ""),
}


def test_each_criterion_matches_expected_subscribers(spark):
    criteria = {name: criterion for name, (criterion, _) in SEARCH_CASES.items()}
    matched_df = search.search(make_snapshot_df(spark, SUBSCRIBERS), criteria)
    assert to_multiset(matched_df.select("search_name", "msisdn")) == to_multiset(
        (name, msisdn)
        for name, (_, msisdns) in SEARCH_CASES.items()
        for msisdn in msisdns.split()
    )


@pytest.mark.parametrize(
    "wrong", [{"networks": ["6G"]}, {"features": {"x": True}}, {"apn": "yes"}]
)
def test_rejects_unknown_criteria(wrong):
    with pytest.raises(ValueError, match="unknown search criteria"):
        SearchCriteria(**wrong)
