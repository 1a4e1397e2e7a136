"""Delivery status and retention checks for the daily export files."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.file_names import IS_LDIF_FILE, parse_file_date
from ringledger.functions.rules import first_matching_label

# File name prefixes of the daily exports from the two directory nodes.
_SUBSCRIBER_PREFIX = "UDC_Details_"
_PORTING_PREFIX = "MNP_"
SUBSCRIBER_FEEDS = ("UDC_Details_31", "UDC_Details_32")
PORTING_FEEDS = ("MNP_31", "MNP_32")


def find_expired_files(
    listing: DataFrame,
    run_date: date,
    subscriber_retention_days: int,
    porting_retention_days: int,
) -> DataFrame:
    """Return the listed files that are past their retention period, regardless of extension.

    A subscriber export is retained while its name contains one of the ``subscriber_retention_days``
    dates ending on the run date, so retention for a re-sent file starts on the date it was re-sent.
    A porting export with no date in its name never expires.
    """
    recent_dates = [
        f"{run_date - timedelta(days_ago):%Y%m%d}"
        for days_ago in range(subscriber_retention_days)
    ]
    file_name = F.col("file_name")
    is_recent = F.exists(
        F.lit(recent_dates).cast("array<string>"), lambda day: file_name.contains(day)
    )
    is_expired = parse_file_date() < run_date - timedelta(porting_retention_days)
    dataset = F.when(file_name.startswith(_SUBSCRIBER_PREFIX) & ~is_recent, "udc").when(
        file_name.startswith(_PORTING_PREFIX) & is_expired, "mnp"
    )
    columns = (
        file_name,
        dataset.alias("dataset"),
        parse_file_date().alias("file_date"),
        "size_bytes",
    )
    return listing.select(*columns).filter("dataset IS NOT NULL")


def get_feed_delivery_status(
    table: DataFrame,
    date_col: str,
    listing: DataFrame,
    feeds: tuple[str, ...],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the status ('loaded', 'waiting' or 'missing') and load delay per feed and date.

    A file is waiting if it is in the landing folder but ``table`` has no rows from it for its date.
    """
    loaded = table.filter(F.col(date_col).between(start_date, end_date)).selectExpr(
        f"{date_col} AS data_date",
        "source_file AS file_name",
        "1 AS records",
        "processing_time",
    )
    landed = listing.filter(IS_LDIF_FILE).select(
        parse_file_date().alias("data_date"), "file_name"
    )
    file_stats = (
        loaded.unionByName(landed, allowMissingColumns=True)
        .groupBy("data_date", "file_name")
        .agg(
            F.sum("records").alias("records"),
            F.max("processing_time").alias("loaded_at"),
        )
    )
    received = file_stats.groupBy(_match_feed(feeds).alias("feed"), "data_date").agg(
        F.sum("records").alias("records"),
        F.expr("datediff(date(max(loaded_at)), data_date) AS days_late"),
        F.expr("count_if(records IS NULL) AS waiting_files"),
    )
    expected = table.sparkSession.tvf.explode(F.lit(list(feeds))).toDF("feed")
    expected = expected.withColumn(
        "data_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    status = first_matching_label(
        {"loaded": "records > 0", "waiting": "waiting_files > 0"}, "'missing'"
    )
    return (
        expected.join(received, ["feed", "data_date"], "left")
        .fillna(0, ["records", "waiting_files"])
        .withColumn("status", status)
        .select("feed", "data_date", "status", "records", "days_late", "waiting_files")
    )


def _match_feed(feeds: tuple[str, ...]) -> Column:
    return first_matching_label(
        {feed: f"startswith(file_name, '{feed}_')" for feed in feeds}
    )
