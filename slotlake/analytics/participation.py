"""Vote participation metrics per network, slot and validator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_date, when

from slotlake.columns import NETWORK, SLOT_KEY, SLOT_TIME, VOTER
from slotlake.functions.clock import utc_day
from slotlake.functions.picks import sorted_set
from slotlake.models.votes import (
    DUTY_KEY,
    get_included_votes,
    explode_validators,
    filter_unaggregated_votes,
)
from slotlake.operators.grouping import union_by_name
from slotlake.operators.scans import with_running_aggregate, with_rolling_aggregates
from slotlake.sources import feeds
from slotlake.sources.reader import Sources

VOTE_COLUMNS = (
    "block_root",
    "source_epoch",
    "source_root",
    "target_epoch",
    "target_root",
)
HEALTH_WINDOW_DAYS = 7


def build_duty_records(
    committees: DataFrame, aggregates: DataFrame, observations: DataFrame | None = None
) -> DataFrame:
    """Return one row per duty with its slot time, ``included`` flag and ``inclusion_distance``.

    If ``observations`` is given, add a ``seen`` flag for votes observed live. The inputs are
    unioned and aggregated in a single shuffle, whereas joins would need one per input.
    """
    duties = explode_validators(committees).select(*DUTY_KEY, SLOT_TIME)
    inputs = [
        duties,
        get_included_votes(aggregates).select(*DUTY_KEY, "inclusion_distance"),
    ]
    agg_exprs = [F.min(name).alias(name) for name in (SLOT_TIME, "inclusion_distance")]
    if observations is not None:
        inputs.append(
            filter_unaggregated_votes(observations).select(
                *DUTY_KEY, lit(True).alias("seen")
            )
        )
        agg_exprs.append(F.max("seen").isNotNull().alias("seen"))
    return (
        union_by_name(*inputs)
        .groupBy(*DUTY_KEY)
        .agg(*agg_exprs)
        .filter(col(SLOT_TIME).isNotNull())
        .withColumn("included", col("inclusion_distance").isNotNull())
    )


def read_duty_records(sources: Sources) -> DataFrame:
    """Read the full finalized input and apply :func:`build_duty_records`."""
    return build_duty_records(
        *sources.read_all(feeds.FINALIZED_COMMITTEES, feeds.INCLUDED_VOTES)
    )


def participation() -> list[Column]:
    """Return duty record aggregates: ``duties``, ``included`` and the ``participation`` rate."""
    duty_count = count("*")
    included_count = count("inclusion_distance")
    return [
        duty_count.alias("duties"),
        included_count.alias("included"),
        (included_count / duty_count).alias("participation"),
    ]


def aggregate_daily_health(duties: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate duty records by slot, then by day, then over a trailing seven-day window."""
    slot_stats = duties.groupBy(*SLOT_KEY, utc_day(SLOT_TIME).alias("day")).agg(
        *participation()
    )
    produced = blocks.groupBy(*SLOT_KEY).agg(
        F.max(col("block_root") != "").alias("produced")
    )
    daily_stats = (
        slot_stats.join(produced, list(SLOT_KEY), "left")
        .groupBy(NETWORK, "day")
        .agg(
            count("*").alias("slot_count"),
            count_if("produced").alias("slots_with_block"),
            F.sum("duties").alias("duties"),
            F.sum("included").alias("included"),
        )
    )
    rolling_stats = with_rolling_aggregates(
        daily_stats,
        {"week_duties": F.sum("duties"), "week_included": F.sum("included")},
        group=[NETWORK],
        position=unix_date("day"),
        length=HEALTH_WINDOW_DAYS,
    )
    return rolling_stats.select(
        *daily_stats.columns,
        (col("included") / col("duties")).alias("participation"),
        (col("week_included") / col("week_duties")).alias("participation_last_7d"),
    )


def find_missed_streaks(duties: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of consecutive missed duties and the duty that ended each one, if any.

    Uses gaps-and-islands grouping: the running count of a validator's earlier included duties is
    the same for every miss in a streak and for the included duty immediately after it.
    """
    included = col("included")
    running_counts = with_running_aggregate(
        duties.select(*DUTY_KEY, "included"),
        F.sum,
        included.cast("bigint"),
        "included_before",
        group=[NETWORK, VOTER],
        position="slot",
    )
    missed_slot = when(~included, col("slot"))
    streak_id = coalesce("included_before", lit(0)).alias("streak")
    return (
        running_counts.groupBy(NETWORK, col(VOTER).alias("validator_index"), streak_id)
        .agg(
            F.min(missed_slot).alias("first_slot"),
            F.max(missed_slot).alias("last_slot"),
            count(missed_slot).alias("missed_duties"),
            F.max(when(included, col("slot"))).alias("recovered_slot"),
        )
        .filter(col("missed_duties") >= min_length)
        .drop("streak")
    )


def find_conflicting_votes(observations: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Find duties with more than one distinct vote across live and on-chain votes."""
    vote_key = (*DUTY_KEY, *VOTE_COLUMNS)
    votes = union_by_name(
        filter_unaggregated_votes(observations).select(
            *vote_key, lit(False).alias("on_chain")
        ),
        get_included_votes(aggregates).select(*vote_key, lit(True).alias("on_chain")),
    )
    return (
        votes.groupBy(*vote_key)
        .agg(F.max("on_chain").alias("on_chain"))
        .groupBy(*DUTY_KEY)
        .agg(
            count("*").alias("vote_count"),
            count_if("on_chain").alias("included_count"),
            sorted_set("block_root").alias("block_roots"),
        )
        .filter(col("vote_count") > 1)
    )


def network_health_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily block production and daily and seven-day vote participation per network."""
    sources = Sources(spark, source_dir)
    return aggregate_daily_health(
        read_duty_records(sources), sources.read(feeds.FINALIZED_BLOCKS)
    )


def votes_seen_versus_included(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duties per slot by whether the vote was seen live and whether it was included on chain.

    Votes seen but not included suggest proposer or aggregator problems. Votes included but not
    seen suggest gaps in sentry coverage.
    """
    sources = Sources(spark, source_dir)
    inputs = (feeds.FINALIZED_COMMITTEES, feeds.INCLUDED_VOTES, feeds.VOTE_SIGHTINGS)
    seen, included = col("seen"), col("included")
    return (
        build_duty_records(*sources.read_all(*inputs))
        .groupBy(*SLOT_KEY)
        .agg(
            count("*").alias("duties"),
            count_if(seen & included).alias("seen_and_included"),
            count_if(seen & ~included).alias("seen_only"),
            count_if(~seen & included).alias("included_only"),
            count_if(~seen & ~included).alias("neither"),
        )
    )


def validator_missed_streaks(
    spark: SparkSession, source_dir: str, min_length: int = 2
) -> DataFrame:
    """Report validator outages (consecutive missed duties) and their recovery slots."""
    return find_missed_streaks(
        read_duty_records(Sources(spark, source_dir)), min_length
    )


def double_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find validators with conflicting live or on-chain votes in one slot, a slashable offence."""
    sources = Sources(spark, source_dir)
    return find_conflicting_votes(
        *sources.read_all(feeds.VOTE_SIGHTINGS, feeds.INCLUDED_VOTES)
    )
