"""Sentry coverage and latency metrics: by region, by sentry and relative to other sentries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    when,
)

from slotlake.columns import DELAY, FEED, NETWORK, SENTRY, SLOT_KEY, SLOT_TIME
from slotlake.functions.clock import utc_day
from slotlake.models.blobs import FINALIZED_BLOB_COUNT
from slotlake.models.propagation import filter_valid_blob_sightings
from slotlake.models.votes import DUTY_KEY, filter_unaggregated_votes
from slotlake.operators.grouping import (
    min_by_per_slot,
    move_network_last,
    sorted_aggregate,
    union_by_name,
)
from slotlake.operators.joins import salted_join
from slotlake.operators.percentiles import compute_exact_percentiles
from slotlake.sources import feeds
from slotlake.sources.reader import Sources

SENTRY_KEY = (NETWORK, SENTRY)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2000


def compute_vote_lags(observations: DataFrame) -> DataFrame:
    """Compute each sentry's ``lag`` behind a vote's first observation and the ``witnesses`` count.

    Observations are deduplicated first, so each vote's window partition has one row per sentry.
    """
    delays = (
        filter_unaggregated_votes(observations)
        .groupBy(*DUTY_KEY, SENTRY)
        .agg(F.min(DELAY).alias("delay"))
    )
    window = Window.partitionBy(*move_network_last(DUTY_KEY))
    return delays.withColumns(
        {
            "lag": col("delay") - F.min("delay").over(window),
            "witnesses": count("*").over(window),
        }
    )


def compute_regional_delays(observations: DataFrame) -> DataFrame:
    """Compute daily delay percentiles by continent from each sentry's first arrival per slot."""
    continent_col = "meta_client_geo_continent_code"
    first_arrivals = min_by_per_slot(
        observations, [SENTRY], [DELAY, FEED, "block_root", continent_col]
    ).select(
        *SENTRY_KEY,
        utc_day(SLOT_TIME).alias("day"),
        col(continent_col).alias("continent_code"),
        DELAY,
    )
    group_cols = [NETWORK, "day", "continent_code"]
    delays = compute_exact_percentiles(
        first_arrivals, group_cols, DELAY, {"p50_ms": 50, "p95_ms": 95, "max_ms": 100}
    )
    counts = first_arrivals.groupBy(*group_cols).agg(
        count("*").alias("sighting_count"), count_distinct(SENTRY).alias("sentry_count")
    )
    # Unlike a join, a union adds no filters, so both branches share one scan of the input.
    stats = union_by_name(counts, delays)
    return stats.groupBy(*group_cols).agg(
        *(F.max(c).alias(c) for c in stats.columns[len(group_cols) :])
    )


def compute_blob_availability(
    blocks: DataFrame, blobs: DataFrame, blob_counts: DataFrame
) -> DataFrame:
    """Compute when each sentry had a ``blob_counts`` block and all its blobs (null if never)."""
    block_key = [*SLOT_KEY, "block_root"]
    # Treat the block itself as one more required component, with a null blob index.
    components = union_by_name(
        blocks.select(*block_key, SENTRY, DELAY),
        filter_valid_blob_sightings(blobs).select(
            *block_key, SENTRY, DELAY, "blob_index"
        ),
    )
    arrivals = components.groupBy(*block_key, SENTRY, "blob_index").agg(
        F.min(DELAY).alias(DELAY)
    )
    blob_index = col("blob_index")
    return (
        salted_join(
            arrivals,
            blob_counts.select(*block_key, "blob_count"),
            block_key,
            [SENTRY],
            "inner",
        )
        .filter(blob_index.isNull() | blob_index.between(0, col("blob_count") - 1))
        .groupBy(*block_key, SENTRY, "blob_count")
        .agg(
            count(blob_index).alias("blobs_seen"),
            F.min(when(blob_index.isNull(), col(DELAY))).alias("block_seen_ms"),
            when(count(blob_index) >= col("blob_count"), F.max(DELAY)).alias(
                "available_ms"
            ),
        )
        .filter(col("block_seen_ms").isNotNull())
    )


def block_propagation_by_region_daily(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Report exact daily percentiles of block propagation delay by sentry continent."""
    return compute_regional_delays(
        Sources(spark, source_dir).read(feeds.BLOCK_SIGHTINGS)
    )


def blob_availability_by_node(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report when each sentry had a finalized block and all its blobs, as required for voting."""
    sources = Sources(spark, source_dir)
    return compute_blob_availability(
        sources.read(feeds.BLOCK_SIGHTINGS),
        sources.read(feeds.BLOB_SIGHTINGS),
        FINALIZED_BLOB_COUNT.compute(sources),
    )


def sentry_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each sentry's total, first-seen and exclusive vote counts and its mean and max lag."""
    lags = compute_vote_lags(Sources(spark, source_dir).read(feeds.VOTE_SIGHTINGS))
    return lags.groupBy(*SENTRY_KEY).agg(
        count("*").alias("votes_seen"),
        count_if(col("lag") == 0).alias("seen_first"),
        count_if(col("witnesses") == 1).alias("seen_alone"),
        avg("lag").alias("mean_lag_ms"),
        F.max("lag").alias("max_lag_ms"),
    )


def vote_delay_quantiles_by_node(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each sentry's vote delay percentiles over all its rows, including duplicates.

    Each task aggregates its rows into a small sketch per sentry, so raw rows are not shuffled.
    """
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    percentiles = percentile_approx(DELAY, list(quantiles.values()), QUANTILE_ACCURACY)
    estimates = [percentiles[i].alias(name) for i, name in enumerate(quantiles)]
    observations = Sources(spark, source_dir).read(feeds.VOTE_SIGHTINGS)
    row_count = count("*").alias("sighting_count")
    sentry_stats = sorted_aggregate(observations, SENTRY_KEY, row_count, *estimates)
    return sentry_stats.select(*SENTRY_KEY, "sighting_count", *quantiles)
