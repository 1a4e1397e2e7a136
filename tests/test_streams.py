"""Test that streaming results match batch results despite out-of-order input and restarts."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from ringledger.plans.porting import reload
from ringledger.plans.signalling import upload_sheet
from ringledger.queries import streams
from ringledger.sources.tables import read_table
from ringledger.streaming import catch_up, porting, reservations, routing, subscribers
from ringledger.streaming.feeds import drop_folder_feed, table_feed
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_subscriber_entry,
    write_files,
)

NUM_BATCHES = 3
ingest_subscribers = partial(
    subscribers.ingest_subscriber_exports, undated_day=date(2026, 1, 4)
)

# Query name -> (streaming job, source table, output tables with the result table last).
STREAMS = {
    "udc_stream_ingest": (
        ingest_subscribers,
        "ldif_blocks",
        ["udc_fragments", "udc_snapshots"],
    ),
    "mnp_stream_ingest": (
        porting.ingest_porting_exports,
        "ldif_blocks",
        ["mnp_arrivals", "mnp_details", "mnp_counts"],
    ),
    "ipw_stream_reconcile": (
        routing.track_inconsistencies,
        "ipw_records",
        ["ipw_patterns", "ipw_issues"],
    ),
    "kpi_stream": (
        subscribers.track_headlines,
        "udc_snapshots",
        ["udc_flags", "udc_headlines"],
    ),
    "current_profile_stream": (
        subscribers.track_profiles,
        "udc_snapshots",
        ["udc_current"],
    ),
    "reservation_stream": (
        reservations.track_reservations,
        "reservation_log",
        ["live_requests", "reservations"],
    ),
}


def test_file_stream_preserves_earlier_files_for_same_date(spark, warehouse, tmp_path):
    drop_dir = write_files(
        tmp_path / "drop", {"a 1_20260104.ldif": make_subscriber_entry("m", MSISDN="1")}
    )
    query = ingest_subscribers(
        warehouse, drop_folder_feed(spark, drop_dir, interval="1 second")
    )
    try:
        query.processAllAvailable()
        late_files = dict.fromkeys(
            ["b_20260104.ldif.gz", "c.ldif.tmp"], make_subscriber_entry("m", MSISDN="2")
        )
        for path in (tmp_path / write_files(tmp_path / "upload", late_files)).iterdir():
            path.rename(tmp_path / "drop" / path.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(
        warehouse.lake.read().select("source_file", "msisdn")
    ) == to_multiset([("a 1_20260104.ldif", "1"), ("b_20260104.ldif.gz", "2")])


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.kpi_stream(spark, str(tmp_path))
