"""Streaming jobs that track the first sightings of blocks, blobs and votes.

Taking a minimum is associative, so each micro-batch is aggregated independently and then compared
with the existing rows for its keys. The output table is the only state required.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotlake.columns import SENTRY, SENTRY_IDENTITY, SLOT, SLOT_TIME_COLUMNS, VOTER
from slotlake.functions import sentries
from slotlake.models.propagation import (
    BLOCK_ORDER,
    COMMITTEE_INDEX,
    FIRST_SIGHTING_FIELDS,
    SEEN_DELAY,
    VOTE_ORDER,
    rename_sighting_columns,
    filter_valid_blob_sightings,
)
from slotlake.models.votes import filter_unaggregated_votes
from slotlake.operators.grouping import min_by_per_slot
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from slotlake.storage.tables import DAILY, HOURLY, SlotTable
from slotlake.storage.warehouse import Warehouse
from slotlake.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    await_all,
    read_stream,
    start,
)

BLOCK_FIRST_SEEN = SlotTable(
    "live_block_first_seen",
    FIRST_SIGHTING_FIELDS | SENTRY_IDENTITY | {SENTRY: "string"},
    (SENTRY,),
    DAILY,
)
BLOB_FIRST_SEEN = SlotTable(
    "live_blob_first_seen",
    SLOT
    | {
        "block_root": "string",
        "blob_index": "bigint",
        SENTRY: "string",
        SEEN_DELAY: "bigint",
    },
    ("block_root", "blob_index", SENTRY),
    DAILY,
)
VOTE_FIRST_SEEN = SlotTable(
    "live_attestation_first_seen",
    FIRST_SIGHTING_FIELDS
    | {VOTER: "bigint", COMMITTEE_INDEX: "string", SENTRY: "string"},
    (VOTER,),
    HOURLY,
)


def upsert_first_seen(
    sources: Sources,
    sightings_df: DataFrame,
    table: SlotTable,
    order_by: Sequence[str],
    warehouse: Warehouse,
    options: StreamOptions,
) -> DataFrame:
    """Upsert the streamed sighting that sorts first by ``order_by`` for each table key."""

    def process_batch(batch_df: DataFrame) -> None:
        first_seen_df = min_by_per_slot(
            batch_df, table.unique_by, order_by
        ).withColumns(sentries.identity())
        warehouse.store(table).keep_lowest(first_seen_df, order_by)

    # Prune columns here because projections inside foreachBatch are not pushed down to the scan.
    projected_df = rename_sighting_columns(sightings_df).select(
        *table.key, *SLOT_TIME_COLUMNS, *order_by
    )
    await_all(
        start(
            projected_df,
            process_batch,
            warehouse,
            table.name,
            options,
            sources.check_streams,
        )
    )
    return warehouse.read(table)


def stream_block_first_seen(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the first block sighting per sentry and slot across all block feeds."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    blocks_df = read_stream(sources, feeds.BLOCK_SIGHTINGS, options)
    return upsert_first_seen(
        sources, blocks_df, BLOCK_FIRST_SEEN, BLOCK_ORDER, warehouse, options
    )


def stream_blob_first_seen(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the minimum propagation delay per sentry and blob."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    blobs_df = filter_valid_blob_sightings(
        read_stream(sources, feeds.BLOB_EVENTS, options)
    )
    return upsert_first_seen(
        sources, blobs_df, BLOB_FIRST_SEEN, [SEEN_DELAY], warehouse, options
    )


def stream_attestation_first_seen(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the first sighting of each validator's vote across both vote feeds."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    votes_df = filter_unaggregated_votes(
        read_stream(sources, feeds.VOTE_SIGHTINGS, options)
    )
    return upsert_first_seen(
        sources,
        votes_df,
        VOTE_FIRST_SEEN,
        [*VOTE_ORDER, COMMITTEE_INDEX],
        warehouse,
        options,
    )
