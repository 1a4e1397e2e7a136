"""Table catalog for a single deployment."""

from pyspark.sql import SparkSession

from ringledger import schemas
from ringledger.storage.exports import CSV_OPTIONS
from ringledger.storage.table import Table

_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#msisdn": "true",
    "parquet.bloom.filter.enabled#imsi": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
_BUCKET_BY_ID = {"bucket_by": ("mscid",)}
_BUCKET_BY_CODE = {"bucket_by": ("kind", "code")}
_SMALL_TABLE_OPTIONS = {"file_per_day": True}
_SMALL_CSV_TABLE_OPTIONS = _SMALL_TABLE_OPTIONS | {
    "file_format": "csv",
    "options": CSV_OPTIONS,
}


class Warehouse:
    """Catalog of the tables under one root directory. Nothing is created until a job writes.

    ``locations`` overrides the paths of individual tables by name: ``udc_served="s3a://..."``.
    """

    def __init__(self, spark: SparkSession, root: str, **locations: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, Table] = {}
        self._locations = locations

        self.lake = self._add("udc_snapshots", schemas.SNAPSHOTS, "cdrtime")
        self.served = self._add(
            "udc_served", schemas.SNAPSHOTS, "cdrtime", options=_BLOOM_FILTER_OPTIONS
        )
        self.profile_history = self._add(
            "udc_history", schemas.PROFILE_HISTORY, "closed_on"
        )
        self.daily_sketches = self._add(
            "udc_sketches", schemas.DAILY_SKETCHES, "cdrtime", **_SMALL_TABLE_OPTIONS
        )
        self.reports = self._add(
            "reports", schemas.REPORT_ROWS, "report_date", **_SMALL_CSV_TABLE_OPTIONS
        )

        self.porting_details = self._add(
            "mnp_details", schemas.PORTING_DETAILS, "mnp_date"
        )
        self.porting_counts = self._add(
            "mnp_counts", schemas.PORTING_COUNTS, "mnp_date", **_SMALL_TABLE_OPTIONS
        )

        self.routing_lake = self._add(
            "ipw_records", schemas.ROUTING_RECORDS, "process_date"
        )
        self.routing_served = self._add(
            "ipw_served", schemas.ROUTING_RECORDS, "process_date"
        )
        self.volte_summary = self._add("volte_summary", schemas.VOLTE_SUMMARY)

        self.register = self._add("register", schemas.REGISTER)
        self.rejected_titles = self._add("register_rejects", schemas.REJECTED_TITLES)
        self.reserved_register = self._add(
            "register_reserved", schemas.RESERVED_REGISTER
        )
        self.reservations = self._add(
            "reservations", schemas.STANDING_RESERVATIONS, **_BUCKET_BY_CODE
        )
        self.configured_titles = self._add(
            "titles_configured", schemas.CONFIGURED_TITLES
        )
        self.logged_titles = self._add("titles_logged", schemas.LOGGED_TITLES)
        self.uploads = self._add("uploads", schemas.UPLOADS)

        # Streaming output tables and the state persisted between micro-batches.
        self.headlines = self._add(
            "udc_headlines", schemas.HEADLINES, "cdrtime", **_SMALL_TABLE_OPTIONS
        )
        self.current_profiles = self._add(
            "udc_current", schemas.CURRENT_PROFILES, **_BUCKET_BY_ID
        )
        self.routing_issues = self._add(
            "ipw_issues", schemas.ROUTING_ISSUES, "process_date"
        )
        self.record_fragments = self._add(
            "udc_fragments", schemas.RECORD_FRAGMENTS, "cdrtime"
        )
        self.number_flags = self._add("udc_flags", schemas.NUMBER_FLAGS, "cdrtime")
        self.porting_arrivals = self._add(
            "mnp_arrivals", schemas.PORTING_ARRIVALS, "mnp_date"
        )
        self.routing_patterns = self._add(
            "ipw_patterns", schemas.ROUTING_PATTERNS, "process_date"
        )
        self.live_requests = self._add(
            "live_requests", schemas.RESERVATION_LOG, **_BUCKET_BY_CODE
        )

        for name in locations:
            self.table(name)

    def table(self, name: str) -> Table:
        """Look up a table by its directory name."""
        if name not in self.tables:
            raise ValueError(f"unknown table {name!r}; choose from {list(self.tables)}")
        return self.tables[name]

    def _add(
        self, name: str, schema: str, partition_by: str | None = None, **kwargs
    ) -> Table:
        path = self._locations.get(name, f"{self.root}/{name}")
        self.tables[name] = Table(self.spark, path, schema, partition_by, **kwargs)
        return self.tables[name]
