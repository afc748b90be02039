"""Block auction analytics: builder market share and the value gained by proposers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, unix_millis

from slotlake.columns import NETWORK, SENTRY, SLOT_KEY, SLOT_TIME, WEI
from slotlake.functions.clock import utc_day
from slotlake.models.auctions import BLOCK_HASH_KEY
from slotlake.operators.grouping import aggregate_per_slot, union_by_name
from slotlake.operators.joins import salted_join
from slotlake.operators.scans import with_running_aggregate
from slotlake.sources import feeds
from slotlake.sources.reader import Sources


def daily_market_shares(
    blocks: DataFrame, deliveries: DataFrame, bids: DataFrame
) -> DataFrame:
    """Compute each builder's daily share. Undelivered blocks count only towards the day's total."""
    payloads = aggregate_per_slot(
        blocks, [col("execution_payload_block_hash").alias("block_hash")]
    )
    payloads = payloads.withColumn("day", utc_day(SLOT_TIME))
    builders = deliveries.groupBy(*BLOCK_HASH_KEY).agg(
        F.min("builder_pubkey").alias("builder_pubkey")
    )
    max_bids = bids.groupBy(*BLOCK_HASH_KEY).agg(F.max("value").alias("value"))
    delivered_blocks = builders.join(max_bids, list(BLOCK_HASH_KEY), "left")
    wins = (
        salted_join(payloads, delivered_blocks, BLOCK_HASH_KEY, ["slot"], "inner")
        .groupBy(NETWORK, "day", "builder_pubkey")
        .agg(
            count("*").alias("blocks_won"),
            coalesce(F.sum("value"), lit(0)).cast(WEI).alias("total_value"),
        )
    )
    daily_totals = payloads.groupBy(NETWORK, "day").agg(count("*").alias("day_blocks"))
    share = (col("blocks_won") / col("day_blocks")).alias("block_share")
    return salted_join(wins, daily_totals, [NETWORK, "day"], ["builder_pubkey"]).select(
        *wins.columns, share
    )


def value_gaps(candidates: DataFrame, bids: DataFrame) -> DataFrame:
    """Compare each candidate block with its slot's highest bid as of the candidate's timestamp.

    This as-of join uses a running maximum over the time-ordered union of bids and candidates, so
    a skewed slot processes the sum of their row counts rather than the product.
    """
    candidate_key = [*SLOT_KEY, SENTRY, "event_date_time"]
    local_blocks = (
        candidates.filter(col("execution_payload_value").isNotNull())
        .groupBy(*candidate_key)
        .agg(F.max("execution_payload_value").cast(WEI).alias("local_value"))
        .withColumn("timestamp_ms", unix_millis("event_date_time"))
    )
    max_bids = (
        bids.filter(col("timestamp_ms") > 0)
        .groupBy(*SLOT_KEY, "timestamp_ms")
        .agg(F.max("value").alias("bid"))
    )
    with_best_bid = with_running_aggregate(
        union_by_name(local_blocks, max_bids),
        F.max,
        col("bid"),
        "best_bid_value",
        group=SLOT_KEY,
        position="timestamp_ms",
        ties=[asc_nulls_last("bid")],
    )
    gap = (col("best_bid_value") - col("local_value")).alias("value_gap")
    candidate_rows = with_best_bid.filter(col("local_value").isNotNull())
    return candidate_rows.select(*candidate_key, "local_value", "best_bid_value", gap)


def builder_market_share_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each builder's daily share of finalized blocks and the value of the blocks it won."""
    sources = Sources(spark, source_dir)
    return daily_market_shares(
        *sources.read_all(feeds.FINALIZED_BLOCKS, feeds.DELIVERIES, feeds.BIDS)
    )


def prepared_block_value_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each locally built block, report the best relay bid at that time minus its value."""
    sources = Sources(spark, source_dir)
    return value_gaps(*sources.read_all(feeds.CANDIDATE_BLOCKS, feeds.BIDS))
