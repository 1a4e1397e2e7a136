"""Test VoLTE health checks on a small set of subscribers with known results."""

from datetime import date

import pytest

from ringledger.operators import routing
from ringledger.schemas import ROUTING_RECORDS
from tests.support import to_multiset, make_df

DAY = date(2026, 1, 3)
VOLTE_READY_PROFILE = {
    "tick": "215",
    "epsprofileid": "5",
    "epsindmappingcontextid": "15$2008300586",
    "impi": "a",
}

# MSISDN -> routing patterns on (SIPW, KIPW, YIPW). Each letter represents one record.
PATTERNS = {
    "201 fine": ("a", "a", "a"),
    "201 repaired": ("ab", "b", "bb"),
    "201 mismatch": ("a", "A", "a"),
    "201 partial": ("", "a", ""),
}


@pytest.fixture
def run(spark):
    records = [
        (DAY, msisdn, pattern, node)
        for msisdn, node_patterns in PATTERNS.items()
        for node, patterns in zip(routing.NODES, node_patterns)
        for pattern in patterns
    ]
    invalid_records = [(DAY, "201 elsewhere", "a", "XIPW"), (DAY, None, "a", "SIPW")]
    return make_df(spark, ROUTING_RECORDS, records + invalid_records)


def test_reconcile_compares_max_pattern_per_node(run):
    assert to_multiset(
        routing.reconcile(run).select("msisdn", "status", "missing_from")
    ) == to_multiset(
        [
            ("201 fine", "OK", ""),
            ("201 repaired", "OK", ""),
            ("201 mismatch", "PATTERN_MISMATCH", ""),
            ("201 partial", "MISSING", "Missing from SIPW, YIPW"),
            ("201 elsewhere", "MISSING", "Missing from all 3"),
        ]
    )
