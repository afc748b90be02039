"""Watermarked aggregations that emit each slot once it has settled, for append-only sinks.

Unlike tables, alerts and message queues do not support updates or retractions. These aggregations
hold a slot in Spark's state store until the latest slot time is ``watermark_delay`` ahead of it,
then emit it once in append mode. Later rows are dropped here but included in the stored tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from slotlake.columns import NETWORK, SLOT, SLOT_TIME
from slotlake.functions.clock import SLOT_SECONDS
from slotlake.models.propagation import rename_sighting_columns

SLOT_DURATION = f"{SLOT_SECONDS} seconds"


def aggregate_first_seen(
    sightings_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    watermark_delay: str = SLOT_DURATION,
) -> DataFrame:
    """Return the ``order_by`` columns of the earliest streamed sighting per slot and key."""
    return (
        rename_sighting_columns(sightings_df)
        .withWatermark(SLOT_TIME, watermark_delay)
        .groupBy(NETWORK, *SLOT, *key)
        .agg(F.min(struct(*order_by)).alias("first"))
        .select(NETWORK, *SLOT, *key, "first.*")
    )


def aggregate_bid_counts(
    bids_df: DataFrame,
    group_col: str,
    distinct_cols: Sequence[str],
    watermark_delay: str = SLOT_DURATION,
) -> DataFrame:
    """Count streamed bids per slot and ``group_col``, deduplicated on ``distinct_cols``."""
    return (
        bids_df.select(NETWORK, *SLOT, group_col, *distinct_cols)
        .withWatermark(SLOT_TIME, watermark_delay)
        .dropDuplicates()
        .groupBy(NETWORK, *SLOT, group_col)
        .agg(count("*").alias("bid_total"))
    )
