"""Queries for point codes, global titles and prefix routes in the register and on the switches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ringledger.operators import (
    register,
    reservations,
    switch_config,
    switch_logs,
    title_audit,
)
from ringledger.plans import signalling as jobs
from ringledger.queries.common import new_warehouse
from ringledger.sources.tables import read_table
from ringledger.storage.workspace import work_folder

SAVED_TERMS = ("stp", "FREE TO", "rs_ka", "SÜD", "2.1")


def gt_audit_run(
    spark: SparkSession,
    data_dir: str,
    issue: str | None = None,
    text: str | None = None,
) -> DataFrame:
    """Ingest the audit sheet, exports and logs, then write and return their discrepancies."""
    warehouse = new_warehouse(spark, "title-audit")
    return jobs.audit_titles(
        warehouse,
        f"{warehouse.root}/report",
        sheet=read_table(spark, data_dir, "audit_sheet"),
        exports=read_table(spark, data_dir, "mml_lines"),
        logs=read_table(spark, data_dir, "switch_logs"),
        issue=issue,
        text=text,
    )


def gt_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the global titles that match across all three sources and those with each issue."""
    return title_audit.summarize_report(
        title_audit.reconcile_titles(*_read_title_sources(spark, data_dir))
    )


def point_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find point codes in use on a switch that are marked free or missing in the register."""
    return title_audit.find_point_code_conflicts(*_read_title_sources(spark, data_dir))


def mml_gt_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract home global titles with their node and point codes from the config exports."""
    return switch_config.configured_titles(read_table(spark, data_dir, "mml_lines"))


def log_routing_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the point codes of each routing case from the switch logs."""
    return switch_logs.parse_routing_cases(read_table(spark, data_dir, "switch_logs"))


def log_gt_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract home global titles with routing case, point codes and nodes from the switch logs."""
    return switch_logs.logged_titles(read_table(spark, data_dir, "switch_logs"))


def cnacld_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract dialled prefixes and their routes, and export one CSV per source file."""
    mml_lines = read_table(spark, data_dir, "mml_lines")
    return jobs.export_prefix_routes(mml_lines, work_folder(spark, "prefix-routes"))


def cnacld_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prefix entries, distinct prefixes and distinct routes per export."""
    mml_lines = read_table(spark, data_dir, "mml_lines")
    return switch_config.route_statistics(
        mml_lines, switch_config.parse_prefix_routes(mml_lines)
    )


def audit_sheet_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the audit sheet into point codes and global titles, then store and return them."""
    sheet = read_table(spark, data_dir, "audit_sheet")
    return jobs.upload_sheet(new_warehouse(spark, "register"), sheet)


def audit_sheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty global title cells without a number, for the sheet's owner to correct."""
    return register.get_invalid_titles(read_table(spark, data_dir, "audit_sheet"))


def audit_resource_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, defined and free point codes and global titles in the register."""
    return register.resource_metrics(_read_register(spark, data_dir))


def audit_text_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SAVED_TERMS
) -> DataFrame:
    """Search the register and prefix routes for each term as a case-insensitive substring."""
    routes = switch_config.parse_prefix_routes(read_table(spark, data_dir, "mml_lines"))
    return register.search_text(_read_register(spark, data_dir), routes, terms)


def free_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point codes and global titles currently available for reservation."""
    return reservations.get_available_codes(
        _read_register(spark, data_dir), _read_requests(spark, data_dir)
    )


def standing_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active reservations with requester, timestamp and the values an undo would restore."""
    return reservations.get_active_reservations(
        _read_register(spark, data_dir), _read_requests(spark, data_dir)
    )


def reservation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each reserve or undo request, with the reason for any rejection."""
    return reservations.evaluate_requests(
        _read_register(spark, data_dir), _read_requests(spark, data_dir)
    )


def reservation_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all reserve and undo requests, then store and return the updated register."""
    warehouse = new_warehouse(spark, "reservations")
    return jobs.apply_requests(
        warehouse, _read_register(spark, data_dir), _read_requests(spark, data_dir)
    )


def audit_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register with its reservations in the sheet's wide format and export it as CSV."""
    active_reservations = standing_reservations(spark, data_dir)
    updated_register = reservations.apply_reservations(
        _read_register(spark, data_dir), active_reservations
    )
    return jobs.export_sheet(updated_register, work_folder(spark, "sheet"))


def _read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.parse_audit_sheet(read_table(spark, data_dir, "audit_sheet"))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reservation_log")


def _read_title_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    configured = mml_gt_extract(spark, data_dir)
    logged = log_gt_routes(spark, data_dir)
    return _read_register(spark, data_dir), configured, logged
