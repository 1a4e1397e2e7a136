"""Streaming job that maintains the table of inconsistent routing records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.rules import is_set
from ringledger.operators import routing
from ringledger.operators.partitioning import semi_join_prefiltered
from ringledger.storage.warehouse import Warehouse
from ringledger.streaming.feeds import Feed
from ringledger.streaming.folding import append_batch, start

_NUMBER_KEY = ["process_date", "msisdn"]


def track_inconsistencies(warehouse: Warehouse, records: Feed) -> StreamingQuery:
    """Reconcile incoming records across nodes, clearing a number's issue once all nodes agree.

    Each batch appends its patterns to the state table, and only its own numbers are re-evaluated.
    """
    state = warehouse.routing_patterns
    issues = warehouse.routing_issues

    def process_batch(patterns: DataFrame, batch_id: int) -> None:
        append_batch(state, routing.merge_patterns(patterns), batch_id)
        days = state.partitions_of(patterns)
        batch_keys = patterns.select(_NUMBER_KEY).distinct()
        merged_df = routing.merge_patterns(
            semi_join_prefiltered(state.read(days), batch_keys)
        )
        retained_df = issues.read(days).join(batch_keys, _NUMBER_KEY, "left_anti")
        issues.replace(
            retained_df.unionByName(routing.find_inconsistent_numbers(merged_df)),
            also=days,
        )

    pattern_feed = records.transform(
        lambda df: routing.pivot_node_patterns(df.filter(is_set("msisdn")))
    )
    return start(pattern_feed, process_batch, state)
