"""A rolling view of the sentries that were active in the last 24 hours.

The view is derived from a small state table of *reports*, which holds the latest value and
timestamp of each attribute per sentry. Each micro-batch is merged into the state table, and
expired data is dropped from both the state and the view.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds, when

from slotlake.columns import FEED, NETWORK, SENTRY, SENTRY_ATTRIBUTES, SLOT_TIME
from slotlake.functions import sentries
from slotlake.functions.picks import ordered_value
from slotlake.models.propagation import ACTIVE_WINDOW_SECONDS, ACTIVE_SENTRIES
from slotlake.operators.grouping import sorted_aggregate, union_by_name
from slotlake.scope import BY_SLOT_TIME
from slotlake.session import cached
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from slotlake.storage.tables import Snapshot
from slotlake.storage.warehouse import Warehouse
from slotlake.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    await_all,
    read_stream,
    start,
)

REPORT_FIELDS = {
    "newest_on_any_feed": "timestamp",
    "last_seen_date_time": "timestamp",
    **{
        c: f"struct<{SLOT_TIME}:timestamp,{c}:{dtype}>"
        for c, dtype in SENTRY_ATTRIBUTES.items()
    },
}
REPORTS = Snapshot("live_node_reports", {SENTRY: "string"} | REPORT_FIELDS, (SENTRY,))
ACTIVE_NODES = Snapshot(
    "live_node_active_last_24h", ACTIVE_SENTRIES.table.fields, (SENTRY,)
)


def to_node_reports(sightings_df: DataFrame) -> DataFrame:
    """Convert sightings to node reports.

    All feeds advance event time, but only block events mark a sentry as active.
    """
    is_block_event = col(FEED) == feeds.API_BLOCK
    return sightings_df.select(
        NETWORK,
        SENTRY,
        col(SLOT_TIME).alias("newest_on_any_feed"),
        when(is_block_event, col(SLOT_TIME)).alias("last_seen_date_time"),
        *(
            when(is_block_event, ordered_value(name, SLOT_TIME)).alias(name)
            for name in SENTRY_ATTRIBUTES
        ),
    )


def get_active_nodes(reports_df: DataFrame, cutoff: Column) -> DataFrame:
    """Return the sentries seen since the cutoff, with older attribute values set to null."""
    current_attributes = {
        c: when(col(c)[SLOT_TIME] >= cutoff, col(c)[c]) for c in SENTRY_ATTRIBUTES
    }
    active_df = reports_df.filter(col("last_seen_date_time") >= cutoff)
    return active_df.withColumns(current_attributes | sentries.identity())


def merge_reports(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Idempotently merge new reports into the state table and refresh the active nodes view."""
    reports_store = warehouse.store(REPORTS)
    reports_store.dataset.recover()
    reports_df = union_by_name(warehouse.read(REPORTS), batch_df)
    max_exprs = [F.max(name).alias(name) for name in REPORT_FIELDS]
    with cached(sorted_aggregate(reports_df, REPORTS.key, *max_exprs)) as merged_df:
        max_event_time = (
            merged_df.select(unix_seconds(F.max("newest_on_any_feed"))).first()[0] or 0
        )
        cutoff = BY_SLOT_TIME.value(max_event_time - ACTIVE_WINDOW_SECONDS)
        warehouse.store(ACTIVE_NODES).write(get_active_nodes(merged_df, cutoff))
        reports_store.write(merged_df.filter(col("newest_on_any_feed") >= cutoff))


def stream_active_nodes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Track the sentries active within 24 hours of the latest slot, with their latest attributes."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    reports_df = to_node_reports(read_stream(sources, feeds.BLOCK_SIGHTINGS, options))
    process_batch = partial(merge_reports, warehouse)
    await_all(
        start(
            reports_df,
            process_batch,
            warehouse,
            ACTIVE_NODES.name,
            options,
            sources.check_streams,
        )
    )
    return warehouse.read(ACTIVE_NODES)
