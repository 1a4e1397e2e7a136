"""Tests for the CSV files that the built-in queries export in addition to returning a result."""

from pathlib import Path

import pytest

from ringledger.queries import common, statistics
from ringledger.queries.catalog import get_all_queries
from tests.support import to_multiset, read_csv

UNORDERED_EXPORTS = (
    "subscriber_lookup",
    "bulk_lookup",
    "advanced_search",
    "mnp_period_summary",
    "mnp_lookup",
    "mnp_ported_sample",
)
EXPORTS_ORDERED_BY_NUMBER = ("volte_issue_list", "ipw_drift_list")


@pytest.fixture
def export_folder(monkeypatch, tmp_path) -> Path:
    export_dir = tmp_path / "export"
    for module in (common, statistics):
        monkeypatch.setattr(
            module, "work_folder", lambda spark, purpose: str(export_dir)
        )
    return export_dir


def as_cell(value: object) -> str:
    if isinstance(value, bool):
        return str(value).lower()
    return "" if value is None else str(value)


@pytest.mark.parametrize("name", UNORDERED_EXPORTS + EXPORTS_ORDERED_BY_NUMBER)
def test_export_matches_query_result(spark, odd_dir, export_folder, name):
    result_df = get_all_queries()[name](spark, odd_dir)
    csv_rows = read_csv(export_folder)

    assert list(csv_rows[0]) == result_df.columns
    assert to_multiset(csv_row.values() for csv_row in csv_rows) == to_multiset(
        map(as_cell, row) for row in result_df.collect()
    )
    if name in EXPORTS_ORDERED_BY_NUMBER:
        assert csv_rows == sorted(csv_rows, key=lambda csv_row: csv_row["msisdn"])


def test_rates_are_exported_newest_first_with_two_decimals(
    spark, odd_dir, export_folder
):
    rates = sorted(statistics.trend_rates(spark, odd_dir).collect(), reverse=True)
    assert [
        (csv_row["cdrtime"], csv_row["volte_pct"])
        for csv_row in read_csv(export_folder)
    ] == [(str(row.cdrtime), f"{row.volte_pct:.2f}") for row in rates]
