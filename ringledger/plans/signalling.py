"""Jobs that load, audit and export the register of point codes and global titles."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.clock import utc_now
from ringledger.operators import register, reservations, title_audit
from ringledger.operators.switch_config import configured_titles, parse_prefix_routes
from ringledger.operators.switch_logs import logged_titles
from ringledger.plans.steps import side_by_side
from ringledger.sources.sheet import SHEET_LAYOUT
from ringledger.storage.exports import export_csv
from ringledger.storage.warehouse import Warehouse
from ringledger.storage.workspace import checkpoint_reliably

log = logging.getLogger(__name__)


def upload_sheet(warehouse: Warehouse, sheet: DataFrame) -> DataFrame:
    """Overwrite the register from the sheet and return it. Invalid titles go to a rejects table."""

    def write_rejects() -> None:
        rejects = warehouse.rejected_titles
        rejects.overwrite(register.get_invalid_titles(sheet))
        if reject_count := rejects.read().count():
            log.warning(
                "%d title cells hold no number; they are listed in %s",
                reject_count,
                rejects.path,
            )

    write_register = partial(
        warehouse.register.overwrite, register.parse_audit_sheet(sheet)
    )
    side_by_side(warehouse.spark, write_register, write_rejects)
    return warehouse.register.read()


def upload_exports(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse global titles from configuration exports, overwrite their table and return them."""
    warehouse.configured_titles.overwrite(configured_titles(lines))
    return warehouse.configured_titles.read()


def upload_logs(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Parse global titles from switch logs, overwrite their table and return them."""
    warehouse.logged_titles.overwrite(logged_titles(logs))
    return warehouse.logged_titles.read()


def audit_titles(
    warehouse: Warehouse,
    report_path: str,
    sheet: DataFrame | None = None,
    exports: DataFrame | None = None,
    logs: DataFrame | None = None,
    issue: str | None = None,
    text: str | None = None,
) -> DataFrame:
    """Load the given sources, reconcile all three, then write and return the report.

    An omitted source uses its most recent upload, or is empty if it has never been uploaded.
    """
    uploads = {
        "sheet": (upload_sheet, sheet),
        "exports": (upload_exports, exports),
        "logs": (upload_logs, logs),
    }
    steps = [
        partial(_upload_with_row_counts, warehouse, source, upload, raw)
        for source, (upload, raw) in uploads.items()
        if raw is not None
    ]
    if steps:
        warehouse.uploads.append(
            reduce(DataFrame.union, side_by_side(warehouse.spark, *steps))
        )

    source_tables = (
        warehouse.register,
        warehouse.configured_titles,
        warehouse.logged_titles,
    )
    report = title_audit.reconcile_titles(*(table.read() for table in source_tables))
    report = checkpoint_reliably(title_audit.filter_report(report, issue, text))
    export_csv(report.orderBy("gt"), report_path)
    return report


def export_prefix_routes(lines: DataFrame, path: str) -> DataFrame:
    """Write prefix routes as CSV, partitioned by source file, and return all routes.

    Source files without routes are listed in the ``<path>-none`` directory.
    """
    routes = checkpoint_reliably(parse_prefix_routes(lines))
    # Directory creation dominates the write cost, so use all cores even for small outputs.
    num_partitions = max(
        routes.rdd.getNumPartitions(),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    sort_cols = ("file_name", "line_no")
    sorted_routes = routes.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    export_csv(sorted_routes.drop("line_no"), path, folder_per="file_name")
    all_files, files_with_routes = (
        df.select("file_name").distinct() for df in (lines, routes)
    )
    files_without_routes = checkpoint_reliably(
        all_files.join(files_with_routes, "file_name", "left_anti")
    )
    if file_count := files_without_routes.count():
        no_routes_path = f"{path.rstrip('/')}-none"
        export_csv(files_without_routes, no_routes_path)
        log.warning(
            "%d exports have no prefix routes; they are listed in %s",
            file_count,
            no_routes_path,
        )
    return routes


def apply_requests(
    warehouse: Warehouse, register_df: DataFrame, requests: DataFrame
) -> DataFrame:
    """Write the active reservations and the updated register, then return that register.

    Both are derived from the uploaded register and the full request log, so replays are idempotent.
    """
    warehouse.reservations.overwrite(
        reservations.get_active_reservations(register_df, requests)
    )
    updated_register = reservations.apply_reservations(
        register_df, warehouse.reservations.read()
    )
    warehouse.reserved_register.overwrite(updated_register)
    return warehouse.reserved_register.read()


def export_sheet(register_df: DataFrame, path: str) -> DataFrame:
    """Export the register as CSV in the sheet's upload layout and return the sheet rows."""
    sheet = checkpoint_reliably(register.to_sheet_layout(register_df))
    select_exprs = (
        name if name in sheet.columns else f"string(NULL) AS {name}"
        for name in SHEET_LAYOUT
    )
    export_csv(sheet.orderBy("sheet_row").selectExpr(*select_exprs), path)
    return sheet


def _upload_with_row_counts(
    warehouse: Warehouse,
    source: str,
    upload: Callable[[Warehouse, DataFrame], DataFrame],
    raw: DataFrame,
) -> DataFrame:
    """Upload a source and return the number of rows loaded from each input file."""
    loaded_df = upload(warehouse, raw)
    if "file_name" in raw.columns:
        file_name = F.col("file_name")
    else:
        file_name = F.lit(
            ", ".join(path.rpartition("/")[2] for path in raw.inputFiles())
        )
    loaded_rows = loaded_df.select(file_name.alias("file_name"), F.lit(1).alias("rows"))
    return (
        loaded_rows.union(raw.select(file_name, F.lit(0)))
        .groupBy(F.lit(source).alias("source"), "file_name")
        .agg(F.sum("rows").alias("row_count"), utc_now().alias("uploaded_at"))
    )
