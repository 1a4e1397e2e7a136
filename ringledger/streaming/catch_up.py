"""Streaming ingestion of late and redelivered exports into tables populated by batch loads."""

from collections.abc import Collection
from datetime import date

from ringledger.plans import history
from ringledger.plans.steps import side_by_side
from ringledger.plans.subscribers import sync_served
from ringledger.storage.warehouse import Warehouse
from ringledger.streaming.feeds import Feed
from ringledger.streaming.porting import ingest_porting_exports
from ringledger.streaming.subscribers import ingest_subscriber_exports


def sync_from_lake(warehouse: Warehouse, loaded_days: Collection[date] = ()) -> None:
    """Sync the serving table and the profile history with the lake.

    A day in ``loaded_days`` that is missing from the lake was emptied rather than expired, so it
    is removed from both tables as well.
    """
    emptied_days = set(loaded_days) - set(warehouse.lake.partitions())
    warehouse.served.drop(emptied_days)
    side_by_side(
        warehouse.spark,
        lambda: sync_served(warehouse),
        lambda: history.update_history(warehouse, emptied_days),
    )


def run_ingest_streams(
    warehouse: Warehouse, blocks: Feed, undated_day: date | None = None
) -> None:
    """Ingest subscriber and porting exports until the feed ends or either query fails.

    Each file replaces only its own rows. A batch is committed only after all data derived from
    its files has been updated, so the job can safely be stopped at any point.
    """
    sync_from_lake(warehouse)
    queries = [
        ingest_subscriber_exports(
            warehouse, blocks, undated_day, lambda days: sync_from_lake(warehouse, days)
        ),
        ingest_porting_exports(warehouse, blocks),
    ]
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
