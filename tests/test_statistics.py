"""Test daily statistics and porting balances on synthetic rows with hand-computed results."""

from datetime import date

import pytest

from ringledger.operators import ported_numbers, trends
from ringledger.schemas import PORTING_COUNTS, PORTING_DETAILS
from tests.support import to_multiset, make_df, make_snapshot_df

OLD = date(2025, 12, 26)
FIRST = date(2026, 1, 1)
THIRD = date(2026, 1, 3)
COUNTS = [
    (OLD, "2010", "QPM", 100),
    (FIRST, "2010", "QPM", 3),
    (THIRD, "2010", "QPM", 2),
    (THIRD, "2011", "QPE", 12),
    (THIRD, "2010", "QPE", 50),
]


@pytest.fixture(scope="module")
def day(spark):
    """Return a snapshot with MSISDN 1 in two files (different services) and MSISDN 2 duplicated."""
    rows = [
        {
            "msisdn": "1",
            "tick": "215",
            "epsprofileid": "512",
            "pdpcp": "512",
            "cfu": "1",
        },
        {"msisdn": "1", "tick": "201", "cfu": "1", "schar": "9"},
        *[{"msisdn": "2", "tick": "215", "epsaccessrestriction": "0", "pdpcp": "401"}]
        * 2,
        {
            "msisdn": "3",
            "tick": "190",
            "epsprofileid": "401",
            "epsaccessrestriction": "63",
        },
        {"msisdn": "4", "pdpcp": "503", "epsprofileid": "503", "schar": "2"},
    ]
    return make_snapshot_df(spark, rows)


@pytest.fixture(scope="module")
def counts(spark):
    return make_df(spark, PORTING_COUNTS, COUNTS)


def test_trends_use_eight_day_window_and_skip_missing_dates(spark):
    dates = [OLD, FIRST, THIRD, THIRD, THIRD]
    snapshots_df = make_snapshot_df(
        spark,
        [{"cdrtime": snapshot_date, "tick": "215"} for snapshot_date in dates] + [{}],
    )
    trends_df = trends.daily_trends(snapshots_df)
    assert to_multiset(row[:3] for row in trends_df.collect()) == to_multiset(
        [(FIRST, 1, 1), (THIRD, 4, 3)]
    )
    deltas = trends.trend_deltas(trends_df).collect()
    assert to_multiset(row[:3] for row in deltas) == to_multiset(
        [(FIRST, 0, 0), (THIRD, 3, 2)]
    )
    rates_df = trends.trend_rates(trends_df).select("cdrtime", "volte_pct")
    assert to_multiset(rates_df) == to_multiset([(FIRST, 100.0), (THIRD, 75.0)])


def test_detects_porting_events_between_consecutive_snapshots(spark):
    snapshots = {
        OLD: {"1": "QPI", "2": "QPI"},
        FIRST: {"1": "QPE"},
        THIRD: {"1": "QPE", "2": "QPM"},
    }
    rows = [
        (mnp_date, msisdn, "", code)
        for mnp_date in snapshots
        for msisdn, code in snapshots[mnp_date].items()
    ]
    assert to_multiset(
        ported_numbers.detect_porting_events(make_df(spark, PORTING_DETAILS, rows * 2))
    ) == to_multiset(
        [
            (FIRST, "1", OLD, "changed", "QPI", "QPE"),
            (FIRST, "2", OLD, "removed", "QPI", None),
            (THIRD, "2", FIRST, "added", None, "QPM"),
        ]
    )
