"""Test the load jobs on a persistent warehouse: reruns, failures, late files and reports."""

import logging
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from ringledger.plans import nightly, porting, retention
from ringledger.plans.reports import write_reports
from ringledger.queries import loading, statistics
from ringledger.schemas import VLR_PREFIXES
from ringledger.sources.folders import LdifFolder
from ringledger.sources.tables import read_table
from tests.support import (
    to_multiset,
    make_df,
    make_porting_export,
    read_csv,
    make_snapshot_df,
    make_subscriber_entry,
    write_files,
)

EXPIRED = date(2025, 12, 27)
YESTERDAY = date(2026, 1, 3)
TODAY = date(2026, 1, 4)
EXPORTS = {
    "UDC_31_202601040541.ldif.gz": make_subscriber_entry(
        "a", MSISDN="20111", TICK="215"
    ),
    "UDC_32_202601040542.ldif": make_subscriber_entry(
        "a", MSISDN="20111", VLRADD="1955"
    ),
    "MNP_31_202601040451.ldif": make_porting_export(("20111", "QPI"), ("20102", "QPM")),
    "MNP_31_202511010451.ldif": make_porting_export(("20111", "QPI")),
    "MNP_31_202601020451.ldif": "# cut off",
    "MNP_undated.ldif": make_porting_export(("20111", "QPI")),
}
EXPECTED_STATUS = [
    ("udc", YESTERDAY, 1, 1, 1),
    ("udc", TODAY, 2, 1, 2),
    ("mnp", TODAY, 2, 2, 1),
]


@pytest.fixture
def drop(spark, tmp_path):
    return LdifFolder(spark, write_files(tmp_path / "drop", EXPORTS))


@pytest.fixture
def rules(spark):
    return make_df(
        spark,
        VLR_PREFIXES,
        [(1, "country", "195", "Land"), (2, "operator", "19", "Land - Net")],
    )


def test_daily_pipeline_tolerates_report_failures(warehouse, drop, rules):
    status_df = nightly.run_daily_pipeline(
        warehouse, drop, rules.drop("vlr_prefix"), TODAY
    )
    assert to_multiset(status_df) == to_multiset(EXPECTED_STATUS[1:])
    assert warehouse.reports.partitions() == []


def test_initial_load_is_idempotent(warehouse, drop):
    first_result = to_multiset(nightly.run_initial_load(warehouse, drop, TODAY))
    assert to_multiset(nightly.run_initial_load(warehouse, drop, TODAY)) == first_result
    assert {
        ("udc_records", 2),
        ("volte_users", 1),
        ("mnp_dates", 2),
    } <= first_result.keys()


def test_fill_gaps_logs_skip_reasons(warehouse, drop, caplog):
    assert porting.fill_gaps(warehouse, drop) == [date(2025, 11, 1), TODAY]
    with caplog.at_level(logging.INFO, "ringledger"):
        assert porting.fill_gaps(warehouse, drop) == []
    assert all(
        reason in caplog.text
        for reason in ("no date", "only 11 bytes", "already stored")
    )


def test_reloading_empty_export_clears_details_and_counts(
    spark, warehouse, drop, tmp_path
):
    porting.fill_gaps(warehouse, drop)
    retention.prune_porting(warehouse, TODAY)
    resent_dir = write_files(
        tmp_path / "resent", {"MNP_20260104.ldif": make_porting_export()}
    )
    porting.reload(warehouse, LdifFolder(spark, resent_dir))
    assert (
        warehouse.porting_details.partitions()
        == warehouse.porting_counts.partitions()
        == []
    )


def test_daily_run_writes_no_nulls_to_serving_table(
    spark, odd_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(loading, "new_warehouse", lambda spark, purpose: warehouse)
    loading.daily_run(spark, odd_dir)
    serving_table = pq.read_table(warehouse.served.path)
    assert len(serving_table) > 100 and not any(
        column.null_count for column in serving_table.columns
    )


def test_report_retention_does_not_change_the_returned_days(spark, odd_dir):
    assert statistics.kpi_report(spark, odd_dir, keep_days=3).count() == 15 * 12


def test_rewrites_missing_stale_and_run_date_reports(spark, warehouse, rules):
    expired_report_date = date(2025, 12, 1)
    rows = [
        {"cdrtime": day} for day in (expired_report_date, EXPIRED, YESTERDAY, TODAY)
    ]

    def run_reports(run_date: date) -> list[date]:
        return write_reports(
            warehouse.reports, make_snapshot_df(spark, rows), rules, run_date
        ).written

    assert run_reports(TODAY) == [expired_report_date, EXPIRED, YESTERDAY, TODAY]
    rows[1]["processing_time"] = datetime(2026, 1, 4, 9)
    assert run_reports(TODAY) == [expired_report_date, EXPIRED, TODAY]
    assert run_reports(date(2026, 1, 18)) == [expired_report_date]
    assert warehouse.reports.partitions() == [YESTERDAY, TODAY]


def test_report_failures_are_isolated_per_day(spark, warehouse, rules, tmp_path):
    rows = [{"cdrtime": YESTERDAY}, {"cdrtime": TODAY, "vlradd": "1955"}]
    make_snapshot_df(spark, rows).write.parquet(str(tmp_path / "lake"))
    snapshots_df = spark.read.parquet(str(tmp_path / "lake")).selectExpr(
        "* EXCEPT (tick)",
        f"if(cdrtime = '{YESTERDAY}', raise_error('damaged'), '201') AS tick",
    )

    result = write_reports(warehouse.reports, snapshots_df, rules, TODAY)

    assert (result.written, result.failed) == ([TODAY], [YESTERDAY])
    lines = read_csv(*warehouse.reports.locations())
    assert [int(line["line_no"]) for line in lines] == list(range(1, len(lines) + 1))
    assert [line["item"] for line in lines if line["subscribers"] == "1"] == [
        *("total_subs", "roaming_subs", "CS RPT", "2G/3G", "Land", "Land - Net")
    ]
