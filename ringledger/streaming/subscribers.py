"""Streaming queries that maintain the data lake, headline counts and current profiles."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringledger import schemas
from ringledger.functions.clock import utc_now
from ringledger.functions.file_names import IS_SUBSCRIBER_FILE, parse_file_date
from ringledger.operators import history, subscriber_ldif
from ringledger.operators.distinct_counts import (
    build_flag_counts,
    encode_condition_flags,
    merge_flags,
    subtract_known_flags,
)
from ringledger.operators.kpis import VOICE_METRICS
from ringledger.storage.warehouse import Warehouse
from ringledger.streaming.feeds import Feed
from ringledger.streaming.folding import (
    append_batch,
    merge_batch,
    replace_file_rows,
    read_rows_from_files,
    start,
)

_HEADLINE_METRICS = {name: VOICE_METRICS[name] for name in schemas.HEADLINE_COUNTS}


def ingest_subscriber_exports(
    warehouse: Warehouse,
    blocks: Feed,
    undated_day: date | None = None,
    after_loading: Callable[[set[date]], None] | None = None,
) -> StreamingQuery:
    """Ingest each streamed file into the lake exactly once, even if it spans micro-batches.

    The state stores each value's position in its file, so an earlier block takes precedence even
    if it arrives late. Each file overwrites only its own rows, so a batch job can safely load the
    same directory. Files without a date in their name are assigned to ``undated_day``, which
    defaults to today. ``after_loading`` is called with each batch's dates, including on replay.
    """
    state = warehouse.record_fragments

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_date = parse_file_date(undated_day or date.today())
        append_batch(
            state, subscriber_ldif.record_fragments(batch_df, file_date), batch_id
        )
        dates_by_file = dict(
            batch_df.select("file_name")
            .distinct()
            .select("file_name", file_date)
            .collect()
        )
        merged_df = subscriber_ldif.merge_fragments(
            read_rows_from_files(state, dates_by_file)
        )
        records_df = subscriber_ldif.finalize_records(merged_df).withColumn(
            "processing_time", utc_now()
        )
        replace_file_rows(warehouse.lake, records_df, dates_by_file)
        if after_loading:
            after_loading(set(dates_by_file.values()))

    return start(
        blocks.transform(lambda df: df.filter(IS_SUBSCRIBER_FILE)), process_batch, state
    )


def track_headlines(warehouse: Warehouse, snapshots: Feed) -> StreamingQuery:
    """Maintain daily record counts and exact subscriber counts, including arbitrarily late data.

    Each batch appends only the flags not yet recorded for a phone number, so the counts can be
    computed by summing the state table.
    """
    state = warehouse.number_flags

    def aggregate_headlines(number_flags_df: DataFrame) -> DataFrame:
        record_count = F.sum("records").alias("records")
        return number_flags_df.groupBy("cdrtime").agg(
            record_count, *build_flag_counts(_HEADLINE_METRICS)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        number_flags_df = merge_flags(batch_df, "cdrtime")
        if state.partitions():
            number_flags_df = subtract_known_flags(
                number_flags_df, state.read(state.partitions_of(batch_df))
            )
        append_batch(state, number_flags_df, batch_id)
        warehouse.headlines.refresh_from(state, aggregate_headlines)

    flags_feed = snapshots.transform(
        lambda df: encode_condition_flags(df, _HEADLINE_METRICS)
    )
    return start(flags_feed, process_batch, state)


def track_profiles(warehouse: Warehouse, snapshots: Feed) -> StreamingQuery:
    """Upsert each subscription's latest profile and its first-seen and last-seen dates.

    Each batch rewrites the hash buckets that contain its subscriptions.
    """
    state = warehouse.current_profiles

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(state, batch_df, history.newest_profiles, batch_id)

    return start(snapshots.transform(history.sightings), process_batch, state)
