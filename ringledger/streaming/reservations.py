"""Streaming job that maintains the active reservations table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringledger.operators.reservations import live_requests, get_active_reservations
from ringledger.storage.warehouse import Warehouse
from ringledger.streaming.feeds import Feed
from ringledger.streaming.folding import merge_batch, start


def track_reservations(
    warehouse: Warehouse, requests: Feed, register: DataFrame | None = None
) -> StreamingQuery:
    """Apply reserve and undo requests in event-time order, handling late and duplicate events.

    Rejected reserve requests stay in state until an undo follows them, because a late undo can make
    one of them the active reservation. A batch rewrites the hash buckets of its codes. If
    ``register`` is omitted, the latest upload is used, and all buckets are rewritten if it changes.
    """
    state = warehouse.live_requests
    reservations = warehouse.reservations

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(state, batch_df, lambda df: live_requests(df).distinct(), batch_id)
        register_df = warehouse.register.read() if register is None else register
        register_version = "".join(warehouse.register.versions().values())
        origins = {
            bucket: version + register_version
            for bucket, version in state.versions().items()
        }
        if stale := reservations.outdated(origins):
            reservations.replace(
                get_active_reservations(register_df, state.read(stale)), stale, stale
            )

    return start(requests, process_batch, state)
