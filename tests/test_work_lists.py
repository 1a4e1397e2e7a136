"""Tests for reservation outcomes, delivery checks and campaigns using synthetic data."""

from datetime import date, datetime, timedelta

from ringledger.operators import campaigns, deliveries, reservations
from ringledger.plans.nightly import audit_deliveries
from ringledger.schemas import (
    LDIF_BLOCKS,
    PORTING_DETAILS,
    REGISTER,
    RESERVATION_LOG,
    ROUTING_RECORDS,
)
from ringledger.sources.folders import LandedFiles
from tests.support import to_multiset, make_df, make_snapshot_df

DAY = date(2026, 1, 3)
HEALTHY_PROFILE = {
    "tick": "215",
    "epsprofileid": "1",
    "impi": "a",
    "epsindmappingcontextid": "15$2008300586",
}


def test_reservation_requests_are_evaluated_in_order_across_hours(spark):
    register_df = make_df(
        spark,
        REGISTER,
        [(1, "2-PC", "a", "Not defined", "", ""), (2, "2-PC", "b", "STP", "", "")],
    )
    steps = [
        ("undo", "a", None, "not_held", None),
        ("reserve", "a", "", "no_name", None),
        ("reserve", "a", " ", "reserved", None),
        ("reserve", "a", None, "already_held", 2),
        ("Undo", "a", None, "unknown_request", 2),
        ("undo", "a", None, "released", 2),
        ("reserve", "a", "y", "reserved", None),
        ("reserve", "b", "y", "not_free", None),
        ("reserve", "c", "y", "unknown_code", None),
    ]
    start = datetime(2026, 1, 1)
    requests = [
        (
            request_id,
            start + timedelta(hours=request_id // 2),
            request_type,
            "2-PC",
            code,
            name,
        )
        for request_id, (request_type, code, name, *_) in enumerate(steps)
    ]
    outcomes_df = reservations.evaluate_requests(
        register_df, make_df(spark, RESERVATION_LOG, requests * 2)
    )
    assert [row[-2:] for row in sorted(outcomes_df.collect())] == [
        step[-2:] for step in steps
    ]


def test_expired_files_are_identified_by_file_name(spark):
    retained_files = [
        "UDC_Details_20251228",
        "UDC_Details_20251201_20260103",
        "MNP_20251204",
        "MNP_x",
        "20200101",
    ]
    expired_files = [
        "UDC_Details_20251227.tmp",
        "UDC_Details_20260104",
        "UDC_Details_",
        "MNP_20251203",
    ]
    listing_df = make_df(
        spark,
        "file_name string, size_bytes bigint",
        [(name, 1) for name in retained_files + expired_files],
    )
    expired_df = deliveries.find_expired_files(listing_df, DAY, 7, 30)
    assert sorted(row.file_name for row in expired_df.collect()) == sorted(
        expired_files
    )


def test_audit_reports_feeds_as_loaded_waiting_or_missing(spark, caplog):
    file_names = [
        "UDC_Details_31_20260103.ldif",
        "UDC_Details_31_20260103b.ldif",
        "MNP_31_20260103.ldif",
    ]
    snapshot_df = make_snapshot_df(
        spark, [{"source_file": file_names[0], "processing_time": datetime(2026, 1, 5)}]
    )
    landed_files = LandedFiles(
        make_df(spark, LDIF_BLOCKS, [(name, 1, "") for name in file_names])
    )
    audit_df = audit_deliveries(
        snapshot_df, make_df(spark, PORTING_DETAILS, []), landed_files, DAY, 0, 0
    )
    assert to_multiset(audit_df.drop("data_date")) == to_multiset(
        [
            ("UDC_Details_31", "loaded", 1, 2, 1),
            ("UDC_Details_32", "missing", 0, None, 0),
            ("MNP_31", "waiting", 0, None, 1),
            ("MNP_32", "missing", 0, None, 0),
        ]
    )
    assert (
        "MNP_32 of 2026-01-03 is missing" in caplog.text and "MNP_31" not in caplog.text
    )


def test_upgrade_candidates_require_min_healthy_peers_and_no_volte_row(spark):
    non_volte_profile = {"tick": "201", "epsprofileid": "1"}
    rows = [
        *(
            HEALTHY_PROFILE | {"mscid": peer_id, "epsimeisv": "111111110"}
            for peer_id in "ppq"
        ),
        HEALTHY_PROFILE | {"mscid": "r", "epsimeisv": "22222222"},
        non_volte_profile | {"mscid": "a", "epsimeisv": "111111119"},
        non_volte_profile | {"mscid": "b", "epsimeisv": "22222222"},
        non_volte_profile | {"mscid": "c", "epsimeisv": "11111111"},
        {"mscid": "c", "tick": "215"},
    ]
    candidates_df = campaigns.find_volte_upgrade_candidates(
        make_snapshot_df(spark, rows), min_peers=2
    )
    assert to_multiset(candidates_df.drop("msisdn")) == to_multiset(
        [("a", "11111111", 2)]
    )


def test_dormancy_check_ignores_invalid_timestamps(spark):
    timestamps = {
        "a": "20251005235959Z",
        "b": "20251006000000Z",
        "c": "20250230000000Z",
    }
    timestamps |= {"d": "20250101240000Z", "e": "20250101000000Z"}
    rows = [
        {"mscid": mscid, "epslastactivitydate": ts} for mscid, ts in timestamps.items()
    ]
    earlier_row = {
        "mscid": "e",
        "cdrtime": date(2026, 1, 1),
        "imslastactivitydate": "20251231000000Z",
    }
    dormant_df = campaigns.find_dormant_subscriptions(
        *(make_snapshot_df(spark, records) for records in ([*rows, earlier_row], rows))
    )
    assert to_multiset(dormant_df.drop("msisdn")) == to_multiset(
        [("a", False, date(2025, 10, 5), 90)]
    )
