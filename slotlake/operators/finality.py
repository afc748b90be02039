"""Operators for reconciling live observations with the finalized chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from slotlake.columns import NETWORK, SLOT_KEY
from slotlake.operators.grouping import repartition_by_slot, first_row
from slotlake.operators.joins import join_network_aggregates

CANONICAL = "canonical"
ORPHANED = "orphaned"
MISSED = "missed"


def with_finality(df: DataFrame, finalized_feed: DataFrame) -> DataFrame:
    """Add a ``decided`` flag: whether the slot is at or before the network's finality watermark.

    The watermark is the latest slot in ``finalized_feed``. Beyond it, a block's absence from
    that feed does not imply that it was orphaned.
    """
    watermarks = finalized_feed.groupBy(NETWORK).agg(F.max("slot").alias("_frontier"))
    is_decided = coalesce(col("slot") <= col("_frontier"), lit(False))
    return (
        join_network_aggregates(df, watermarks)
        .withColumn("decided", is_decided)
        .drop("_frontier")
    )


def reconcile_blocks(
    finalized: DataFrame, live: DataFrame, finalized_feed: DataFrame
) -> DataFrame:
    """Return one row per block with a ``status``, preferring finalized rows over live rows.

    Blocks only seen live are marked orphaned. Live blocks beyond the ``finalized_feed``
    watermark are excluded.
    """
    decided_live = with_finality(live, finalized_feed).filter("decided").drop("decided")
    combined = finalized.withColumn("status", lit(CANONICAL)).unionByName(
        decided_live.withColumn("status", lit(ORPHANED))
    )
    return first_row(
        repartition_by_slot(combined),
        [*SLOT_KEY, "block_root"],
        [col("status") != CANONICAL],
    )
