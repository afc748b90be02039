"""State expiry impact: accounts and storage keys accessed again after long inactivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from slotlake.columns import NETWORK
from slotlake.functions.clock import DAY
from slotlake.models.access import (
    normalize_account_accesses,
    normalize_storage_accesses,
)
from slotlake.models.expiry import EXPIRY_DAYS
from slotlake.operators.grouping import union_by_name
from slotlake.operators.joins import broadcast_or_salted_join
from slotlake.operators.scans import with_running_aggregate
from slotlake.scope import BY_SLOT_TIME
from slotlake.sources import feeds
from slotlake.sources.reader import Sources

STATE_KEY = (NETWORK, "kind", "address", "slot_key")

# Each state key has at most one row per block, so this caps the rows a task holds for a hot key.
BLOCKS_PER_BUCKET = 2**20


def state_revivals(
    spark: SparkSession, source_dir: str, days: int = EXPIRY_DAYS
) -> DataFrame:
    """Find blocks that accessed an account or storage key idle for more than ``days`` days.

    A block's timestamp comes from its finalized slot. Idle periods with a missing timestamp at
    either end cannot be measured and are excluded.
    """
    accounts, storage, blocks = Sources(spark, source_dir).read_all(
        feeds.ACCOUNT_ACCESSES, feeds.STORAGE_ACCESSES, feeds.FINALIZED_BLOCKS
    )
    accesses = union_by_name(
        normalize_account_accesses(accounts).withColumns(
            {"kind": lit("account"), "slot_key": lit("")}
        ),
        normalize_storage_accesses(storage).withColumn("kind", lit("storage")),
    )
    block_number = col("execution_payload_block_number").alias("block_number")
    block_times = blocks.groupBy(NETWORK, block_number).agg(
        F.min(BY_SLOT_TIME.position()).alias("time")
    )
    distinct_accesses = accesses.select(*STATE_KEY, "block_number").distinct()
    with_previous_access = with_running_aggregate(
        broadcast_or_salted_join(
            distinct_accesses,
            block_times,
            [NETWORK, "block_number"],
            ["address", "slot_key"],
        ),
        F.max,
        struct("block_number", "time"),
        "previous",
        group=("address", "slot_key", "kind", NETWORK),
        position="block_number",
        stretch=BLOCKS_PER_BUCKET,
    )
    return with_previous_access.select(
        *STATE_KEY,
        "block_number",
        col("previous.block_number").alias("previous_block_number"),
        (col("time") - col("previous.time")).alias("idle_seconds"),
    ).filter(col("idle_seconds") > days * DAY)
