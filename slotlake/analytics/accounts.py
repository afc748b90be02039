"""Account activity metrics, estimated with mergeable sketches to avoid shuffling addresses."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
)

from slotlake.columns import NETWORK
from slotlake.functions.clock import floor_to
from slotlake.models.access import normalize_account_accesses
from slotlake.models.expiry import BUCKET_START, BLOCKS_PER_BUCKET
from slotlake.operators.scans import with_rolling_aggregates
from slotlake.sources import feeds
from slotlake.sources.reader import Sources

TRAILING_WINDOW_BLOCKS = 1_000_000

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
HLL_BITS = 15

# A frequent-items sketch of this size has an error below 0.03% of its input row count.
TRACKED_ADDRESSES = 10_000

# Pre-merge per-task sketches into this many groups so that no single task merges them all.
MERGE_GROUPS = 64


def active_accounts(accesses: DataFrame) -> DataFrame:
    """Estimate distinct accounts per block bucket and over a rolling window of 100 buckets."""
    bucket_sketches = (
        normalize_account_accesses(accesses)
        .groupBy(
            NETWORK, floor_to("block_number", BLOCKS_PER_BUCKET).alias(BUCKET_START)
        )
        .agg(
            count("*").alias("access_rows"),
            hll_sketch_agg("address", HLL_BITS).alias("own"),
        )
    )
    rolling_sketches = with_rolling_aggregates(
        bucket_sketches,
        {"recent": hll_union_agg("own")},
        group=[NETWORK],
        position=col(BUCKET_START),
        length=TRAILING_WINDOW_BLOCKS,
    )
    return rolling_sketches.select(
        NETWORK,
        BUCKET_START,
        "access_rows",
        hll_sketch_estimate("own").alias("active_accounts"),
        hll_sketch_estimate("recent").alias("trailing_accounts"),
    )


def heavy_hitters(accesses: DataFrame, min_share: float) -> DataFrame:
    """Return addresses whose estimated share of their network's rows is at least ``min_share``."""
    if not 0.001 <= min_share <= 1:
        raise ValueError("the sketch can only find shares from 0.001 to 1")
    # At most 1 / min_share addresses can qualify; double that to allow for estimation error.
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        normalize_account_accesses(accesses)
        .groupBy(NETWORK, spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(address, {TRACKED_ADDRESSES})").alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy(NETWORK).agg(
        F.sum("rows").alias("network_rows"),
        expr(f"approx_top_k_combine(sketch, {TRACKED_ADDRESSES})").alias("sketch"),
    )
    frequent_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketches.select(
        NETWORK, frequent_items.alias("address", "estimated_rows"), "network_rows"
    ).filter(col("estimated_rows") >= min_share * col("network_rows"))


def active_accounts_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct active accounts per 10,000 blocks and over the trailing million."""
    return active_accounts(Sources(spark, source_dir).read(feeds.ACCOUNT_ACCESSES))


def hot_addresses(
    spark: SparkSession, source_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Find the accounts with a large share of all state accesses in a single pass."""
    return heavy_hitters(
        Sources(spark, source_dir).read(feeds.ACCOUNT_ACCESSES), min_share
    )
