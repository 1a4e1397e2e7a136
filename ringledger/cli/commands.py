"""CLI commands, one per function. Parameters become options; a returned DataFrame is displayed."""

import inspect
from datetime import date

from pyspark.sql import DataFrame

from ringledger import schemas
from ringledger.operators import (
    deliveries,
    ported_numbers,
    profiles,
    sketches,
    store_checks,
    volte,
)
from ringledger.operators import search as searching
from ringledger.operators.partitioning import sort_by_skewed_key
from ringledger.operators.porting_ldif import classify_drop_folder_files
from ringledger.operators.switch_config import KEYWORDS
from ringledger.operators.timeline import Period
from ringledger.plans import history as history_jobs
from ringledger.plans import (
    models,
    nightly,
    porting,
    retention,
    routing,
    signalling,
    subscribers,
)
from ringledger.plans.dashboard import serve
from ringledger.plans.reports import write_served_reports
from ringledger.queries.catalog import get_all_queries
from ringledger.sources import folders
from ringledger.sources.folders import LdifFolder, TextFolder
from ringledger.sources.sheet import read_audit_sheet
from ringledger.sources.tables import read_file
from ringledger.storage.table import Table
from ringledger.storage.warehouse import Warehouse
from ringledger.storage.workspace import checkpoint_reliably
from ringledger.streaming import catch_up as late_exports
from ringledger.streaming import feeds
from ringledger.streaming.porting import ingest_porting_exports
from ringledger.streaming.reservations import track_reservations
from ringledger.streaming.routing import track_inconsistencies
from ringledger.streaming.subscribers import (
    ingest_subscriber_exports,
    track_headlines,
    track_profiles,
)

STREAMS = {
    "subscribers": (ingest_subscriber_exports, schemas.LDIF_BLOCKS),
    "porting": (ingest_porting_exports, schemas.LDIF_BLOCKS),
    "routing": (track_inconsistencies, schemas.ROUTING_RECORDS),
    "headlines": (track_headlines, schemas.SNAPSHOTS),
    "profiles": (track_profiles, schemas.SNAPSHOTS),
    "reservations": (track_reservations, schemas.RESERVATION_LOG),
}


def first_load(warehouse: Warehouse, drop: str, run_date: date) -> DataFrame:
    """Run the initial load of an empty warehouse from the drop folder."""
    return nightly.run_initial_load(
        warehouse, LdifFolder(warehouse.spark, drop), run_date
    )


def daily_run(
    warehouse: Warehouse,
    drop: str,
    rules: str,
    run_date: date,
    subscriber_days: int = retention.SUBSCRIBER_RETENTION_DAYS,
    porting_days: int = retention.PORTING_RETENTION_DAYS,
) -> DataFrame:
    """Run the nightly job: prune, load, sync, write reports and show table status."""
    spark = warehouse.spark
    inputs = LdifFolder(spark, drop), read_file(spark, rules, schemas.VLR_PREFIXES)
    return nightly.run_daily_pipeline(
        warehouse, *inputs, run_date, subscriber_days, porting_days
    )


def inventory(warehouse: Warehouse, drop: str, run_date: date) -> DataFrame:
    """Show what the nightly job would do with each file in the drop folder."""
    listing_df = LdifFolder(warehouse.spark, drop).listing()
    return classify_drop_folder_files(
        listing_df, warehouse.porting_details.read(), run_date
    )


def audit_feeds(
    warehouse: Warehouse,
    drop: str,
    run_date: date,
    subscriber_days: int = retention.SUBSCRIBER_RETENTION_DAYS,
    porting_days: int = retention.PORTING_RETENTION_DAYS,
) -> DataFrame:
    """Show which daily exports are loaded, pending or missing."""
    table_dfs = warehouse.lake.read(), warehouse.porting_details.read()
    folder = TextFolder(warehouse.spark, drop)
    return nightly.audit_deliveries(
        *table_dfs, folder, run_date, subscriber_days, porting_days
    )


def expired_files(
    warehouse: Warehouse,
    drop: str,
    run_date: date,
    subscriber_days: int = retention.SUBSCRIBER_RETENTION_DAYS,
    porting_days: int = retention.PORTING_RETENTION_DAYS,
) -> DataFrame:
    """List the drop folder files, as stored on disk, that are past their retention period."""
    listing_df = TextFolder(warehouse.spark, drop).listing()
    return deliveries.find_expired_files(
        listing_df, run_date, subscriber_days, porting_days
    )


def ingest_day(
    warehouse: Warehouse, drop: str, run_date: date, or_all: bool = False
) -> None:
    """Load the run date's subscriber exports into the lake."""
    subscribers.ingest_day(
        warehouse, LdifFolder(warehouse.spark, drop), run_date, or_all
    )


def backfill(warehouse: Warehouse, drop: str, run_date: date) -> None:
    """Load all subscriber exports, overwriting their date partitions."""
    subscribers.backfill(warehouse, LdifFolder(warehouse.spark, drop), run_date)


def load_porting(warehouse: Warehouse, drop: str, reload: bool = False) -> None:
    """Load porting exports for dates that have not been loaded yet."""
    load_fn = porting.reload if reload else porting.fill_gaps
    load_fn(warehouse, LdifFolder(warehouse.spark, drop))


def served(warehouse: Warehouse, action: str) -> DataFrame:
    """Create, migrate, sync or verify the serving table, and compare it with the lake."""
    actions = {
        "init": lambda target: target.served.create(),
        "migrate": subscribers.migrate,
        "sync": subscribers.sync_served,
        "verify": subscribers.verify_migration,
        "compare": lambda target: None,
    }
    actions[action](warehouse)
    return store_checks.compare_daily_counts(
        warehouse.lake.read(), warehouse.served.read()
    )


def import_table(warehouse: Warehouse, table: str, path: str) -> None:
    """Import Parquet data in any layout into a table, overwriting the matching date partitions."""
    target = warehouse.table(table)
    target.replace(read_file(warehouse.spark, path, target.schema))


def prune(
    warehouse: Warehouse,
    run_date: date,
    subscriber_days: int = retention.SUBSCRIBER_RETENTION_DAYS,
    porting_days: int = retention.PORTING_RETENTION_DAYS,
) -> None:
    """Drop expired date partitions from the subscriber and porting tables."""
    retention.prune_subscribers(warehouse, run_date, subscriber_days)
    retention.prune_porting(warehouse, run_date, porting_days)


def obsolete(warehouse: Warehouse) -> None:
    """Print paths no longer referenced by any table. Run only while no job is writing."""
    for table in warehouse.tables.values():
        for path in table.obsolete():
            print(path)


def status(warehouse: Warehouse) -> DataFrame:
    """Show record, phone number and file counts per stored date."""
    return nightly.get_store_status(warehouse)


def show(warehouse: Warehouse, table: str, day: date | None = None) -> DataFrame:
    """Show or export a table, or one of its date partitions."""
    return warehouse.table(table).read(day and [day])


def report(
    warehouse: Warehouse,
    rules: str,
    run_date: date,
    keep_days: int = retention.REPORT_RETENTION_DAYS,
) -> None:
    """Write the statistics reports that are missing or stale."""
    prefixes_df = read_file(warehouse.spark, rules, schemas.VLR_PREFIXES)
    result = write_served_reports(warehouse, prefixes_df, run_date, keep_days)
    if result.failed:
        raise SystemExit(f"no report for {', '.join(map(str, result.failed))}")


def dashboard(
    warehouse: Warehouse,
    rules: str,
    to: str,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Show all dashboard panels for a day and a porting period, and export their detail lists."""
    prefixes_df = read_file(warehouse.spark, rules, schemas.VLR_PREFIXES)
    return serve(warehouse, prefixes_df, to, day, Period(start, end))


def history(warehouse: Warehouse) -> DataFrame:
    """Sync new and late-arriving lake partitions to the profile history and daily sketches."""
    history_jobs.sync_history_and_sketches(warehouse)
    return sketches.estimate_rolling_subscribers(warehouse.daily_sketches.read())


def load_routing(warehouse: Warehouse, exports: str, run_date: date) -> None:
    """Load the three routing nodes' exports into the routing lake."""
    routing.ingest(warehouse, TextFolder(warehouse.spark, exports), run_date)


def sync_routing(warehouse: Warehouse) -> DataFrame:
    """Sync the full routing lake to its serving table and store the latest run's VoLTE summary."""
    routing.sync(warehouse, warehouse.routing_lake.read())
    routing.store_volte_summary(
        warehouse, warehouse.served.read(), warehouse.routing_served.read()
    )
    return warehouse.volte_summary.read()


def audit_routing(warehouse: Warehouse, exports: str, run_date: date) -> DataFrame:
    """Load one routing run, reconcile it and store its VoLTE summary."""
    folder = TextFolder(warehouse.spark, exports)
    return routing.audit(warehouse, folder, warehouse.served.read([run_date]), run_date)


def repair_routing(warehouse: Warehouse, to: str) -> DataFrame:
    """Write each routing node's work orders from the latest routing run and subscriber snapshot."""
    return routing.plan_repairs(
        _read_day(warehouse.routing_served), _read_day(warehouse.served), to
    )


def audit_titles(
    warehouse: Warehouse,
    to: str,
    sheet: str | None = None,
    exports: str | None = None,
    logs: str | None = None,
    issue: str | None = None,
    text: str | None = None,
) -> DataFrame:
    """Reconcile global titles, reusing the last upload for any omitted source."""
    spark = warehouse.spark
    return signalling.audit_titles(
        warehouse,
        to,
        sheet=read_audit_sheet(spark, sheet) if sheet else None,
        exports=folders.read_lines(spark, exports, KEYWORDS) if exports else None,
        logs=folders.read_switch_logs(spark, logs) if logs else None,
        issue=issue,
        text=text,
    )


def prefix_routes(warehouse: Warehouse, exports: str, to: str) -> DataFrame:
    """Extract the dialled-prefix routing table from each configuration export."""
    lines_df = folders.read_lines(warehouse.spark, exports, KEYWORDS)
    return signalling.export_prefix_routes(lines_df, to)


def reserve(warehouse: Warehouse, requests: str, to: str | None = None) -> DataFrame:
    """Apply all reserve and undo requests to the register, and optionally export the sheet."""
    requests_df = read_file(warehouse.spark, requests, schemas.RESERVATION_LOG)
    register_df = signalling.apply_requests(
        warehouse, warehouse.register.read(), requests_df
    )
    if to:
        signalling.export_sheet(register_df, to)
    return warehouse.reservations.read()


def lookup(
    warehouse: Warehouse, view: str, numbers: str, day: date | None = None
) -> DataFrame:
    """Look up the phone numbers or IMSIs listed in a text file."""
    lines_df = folders.read_number_lists(warehouse.spark, numbers)
    msisdn_filter = profiles.build_pushdown_filter(lines_df, "msisdn")
    key_filter = (
        profiles.build_pushdown_filter(lines_df, "msisdn", "imsi")
        if view == "profile"
        else msisdn_filter
    )
    snapshot_df = _read_day(warehouse.served, day).filter(key_filter)
    all_snapshots_df = warehouse.served.read().filter(key_filter)
    porting_df = warehouse.porting_details.read().filter(msisdn_filter)
    routing_df = _read_day(warehouse.routing_served).filter(msisdn_filter)
    views = {
        "profile": lambda: profiles.lookup_profiles(snapshot_df, lines_df),
        "bulk": lambda: profiles.get_bulk_profiles(snapshot_df, lines_df),
        "porting": lambda: ported_numbers.lookup_status(
            lines_df, porting_df, all_snapshots_df
        ),
        "porting-history": lambda: ported_numbers.lookup_history(lines_df, porting_df),
        "health": lambda: volte.number_health(lines_df, snapshot_df, routing_df),
    }
    return views[view]()


def search(
    warehouse: Warehouse,
    criteria: searching.SearchCriteria,
    day: date | None = None,
    summary: bool = False,
) -> DataFrame:
    """Find subscribers that match the search criteria."""
    search_fn = searching.summarize if summary else searching.search
    return search_fn(_read_day(warehouse.served, day), {"search": criteria}).drop(
        "search_name"
    )


def volte_issues(
    warehouse: Warehouse, day: date | None = None, issue: str | None = None
) -> DataFrame:
    """List misconfigured VoLTE subscribers, checked against the latest routing run."""
    snapshot_df = _read_day(warehouse.served, day)
    routing_df = _read_day(warehouse.routing_served)
    return sort_by_skewed_key(
        checkpoint_reliably(volte.issue_list(snapshot_df, routing_df, issue)), "msisdn"
    )


def train(warehouse: Warehouse, day: date, model: str) -> None:
    """Train the port-out model on one daily snapshot and save it to a new path."""
    models.train_port_out_model(
        warehouse.lake.read(), warehouse.porting_details.read(), day, model
    )


def score(warehouse: Warehouse, model: str, day: date | None = None) -> DataFrame:
    """Score the port-out risk of every home-network number."""
    return models.score_port_out_risk(_read_day(warehouse.lake, day), model)


def stream(
    warehouse: Warehouse, job: str, path: str, interval: str | None = None
) -> None:
    """Run a streaming job on a drop folder of LDIF files, or on a folder of Parquet files."""
    start_query, schema = STREAMS[job]
    if schema == schemas.LDIF_BLOCKS:
        feed = feeds.drop_folder_feed(warehouse.spark, path, interval=interval)
    else:
        feed = feeds.table_feed(warehouse.spark, path, schema, interval=interval)
    start_query(warehouse, feed).awaitTermination()


def catch_up(warehouse: Warehouse, drop: str, interval: str | None = None) -> DataFrame:
    """Stream late and re-sent exports into the lake, serving table, porting tables and history."""
    feed = feeds.drop_folder_feed(warehouse.spark, drop, interval=interval)
    late_exports.run_ingest_streams(warehouse, feed)
    return nightly.get_store_status(warehouse)


def query(
    warehouse: Warehouse,
    name: str,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Run a predefined query on the warehouse, or on any folder of Parquet tables."""
    query_fn = get_all_queries()[name]
    date_options = {"day": day, "start": start, "end": end}
    query_kwargs = {option: value for option, value in date_options.items() if value}
    if (
        unsupported := query_kwargs.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        raise SystemExit(f"{name} takes no --{min(unsupported)}")
    return query_fn(warehouse.spark, warehouse.root, **query_kwargs)


def _read_day(table: Table, day: date | None = None) -> DataFrame:
    """Read the partition for ``day``, defaulting to the table's latest partition."""
    return table.read([day] if day else table.partitions()[-1:])
