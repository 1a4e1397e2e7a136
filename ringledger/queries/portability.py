"""Number portability queries: porting balances between operators, lookups and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringledger.operators import ported_numbers, porting_balances
from ringledger.operators.timeline import Period
from ringledger.queries.common import exported, read_snapshots
from ringledger.schemas import PORTING_COUNTS
from ringledger.sources.tables import find_table, read_file, read_table


def mnp_operator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ported numbers by date, original operator and porting type."""
    return porting_balances.operator_summary(_get_porting_counts(spark, data_dir))


def mnp_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return porting totals per date and routing code, including dates with no data."""
    return porting_balances.load_statistics(_get_porting_counts(spark, data_dir))


def mnp_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ported-in and ported-out counts per competitor and the home operator's total."""
    return porting_balances.daily_overview(_get_porting_counts(spark, data_dir))


def mnp_daily_delta(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return daily ported-in and ported-out deltas per competitor, by default for the last week."""
    return porting_balances.daily_delta(
        _get_porting_counts(spark, data_dir), Period(start, end)
    )


def mnp_period_summary(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return totals and daily averages per operator (default: last week) and export them as CSV."""
    summary = porting_balances.period_summary(
        _get_porting_counts(spark, data_dir), Period(start, end)
    )
    return exported(summary, "porting-summary")


def mnp_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each listed number's operator, porting status and latest profile; export as CSV."""
    lookup_lines = read_table(spark, data_dir, "lookup_lines")
    statuses = ported_numbers.lookup_status(
        lookup_lines,
        _read_porting_details(spark, data_dir),
        read_snapshots(spark, data_dir),
    )
    return exported(statuses, "porting-lookup")


def mnp_lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 latest porting records for each listed number."""
    lookup_lines = read_table(spark, data_dir, "lookup_lines")
    return ported_numbers.lookup_history(
        lookup_lines, _read_porting_details(spark, data_dir)
    )


def mnp_ported_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample porting records per operator and direction for spot checks; export as CSV."""
    sample = ported_numbers.sample_porting_records(
        _read_porting_details(spark, data_dir), size, seed
    )
    return exported(sample, "porting-sample")


def porting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change events between consecutive snapshots of the porting register."""
    return ported_numbers.detect_porting_events(_read_porting_details(spark, data_dir))


def porting_provisioning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ported-out numbers that are still active and ported-in numbers without a profile."""
    details = _read_porting_details(spark, data_dir)
    routing = read_table(spark, data_dir, "ipw_records")
    return ported_numbers.audit_provisioning(
        details, read_snapshots(spark, data_dir), routing
    )


def _read_porting_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mnp_details")


def _get_porting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    if counts_path := find_table(spark, data_dir, "mnp_counts"):
        return read_file(spark, counts_path, PORTING_COUNTS)
    return porting_balances.porting_counts(_read_porting_details(spark, data_dir))
