"""Validator attestation participation and head vote correctness, per slot and per duty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from slotlake.columns import (
    NETWORK,
    SLOT,
    SLOT_TIME_COLUMNS,
    SLOT_KEY,
    SLOT_TIME,
    VOTER,
)
from slotlake.functions.clock import EPOCH_SECONDS
from slotlake.functions.picks import min_block_root, slot_time_aggregates
from slotlake.models.model import CrossSlotInput, Input, KeyMatch, Model, refresh
from slotlake.models.proposers import FINALIZED_PROPOSER, LIVE_PROPOSER, SLOT_OUTCOME
from slotlake.models.votes import (
    DUTY_KEY,
    FINALIZED_VOTE,
    LIVE_COMMITTEE,
    LIVE_VOTE,
    union_votes_and_duties,
    duties,
    get_live_member_votes,
    get_included_aggregates,
    get_observed_votes,
)
from slotlake.operators.finality import CANONICAL, MISSED, ORPHANED
from slotlake.operators.grouping import (
    repartition_by_slot,
    move_network_last,
    aggregate_per_slot,
    sorted_aggregate,
    union_by_name,
)
from slotlake.operators.joins import broadcast_or_salted_join
from slotlake.scope import Scope
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from slotlake.storage.tables import HOURLY, SlotTable

# Lookback for reading blocks before the start of a caller-supplied range, since votes may reference
# older blocks. Ranges selected by the library have no lookback limit.
LOOKBACK_SECONDS = 2 * EPOCH_SECONDS

UNKNOWN = "unknown"

VOTE_COUNT_FIELDS = {
    **SLOT,
    "block_root": "string",
    "votes_max": "bigint",
    "votes_head": "bigint",
    "votes_other": "bigint",
}
DUTY_VOTE_FIELDS = SLOT | {
    VOTER: "bigint",
    "block_root": "string",
    "slot_distance": "bigint",
}


def count_votes_per_slot(
    votes: DataFrame, proposals: DataFrame, committees: DataFrame
) -> DataFrame:
    """Count committee members, head votes and other votes for each slot in ``proposals``.

    ``votes_head`` is null if the slot's block has no votes, and ``votes_other`` is null if the slot
    has no votes at all. The inputs are unioned and aggregated together, which scans the votes once
    and avoids joins.
    """
    combined = union_by_name(
        proposals.select(NETWORK, *SLOT, "block_root", lit(1).alias("proposed")),
        votes.select(*SLOT_KEY, "block_root", lit(1).alias("cast")),
        duties(committees).select(*SLOT_KEY, lit(1).alias("due")),
    )
    count_exprs = [F.sum(name).alias(name) for name in ("proposed", "cast", "due")]
    counts_by_root = aggregate_per_slot(combined, ["block_root"], *count_exprs)
    is_proposed_block = col("proposed").isNotNull() & (col("block_root") != "")
    proposed_block = F.min(when(is_proposed_block, struct("block_root", "cast")))
    return aggregate_per_slot(
        counts_by_root,
        [],
        proposed_block["block_root"].alias("block_root"),
        coalesce(F.sum("due"), lit(0)).alias("votes_max"),
        proposed_block["cast"].alias("votes_head"),
        (F.sum("cast") - coalesce(proposed_block["cast"], lit(0))).alias("votes_other"),
    ).filter(col(SLOT_TIME).isNotNull())


def match_votes_to_duties(
    votes: DataFrame, committees: DataFrame, distance_col: str
) -> DataFrame:
    """Match each duty to its vote with the smallest ``distance_col``.

    Ties are broken by lowest block root. Duties without a vote have null vote columns.
    """
    committee_members = committees.select(NETWORK, *SLOT, "validators")
    earliest_votes = sorted_aggregate(
        union_votes_and_duties(votes.drop(*SLOT_TIME_COLUMNS), committee_members),
        DUTY_KEY,
        *slot_time_aggregates(),
        F.max("due").alias("due"),
        F.min(when(~col("due"), struct(distance_col, "block_root"))).alias("vote"),
    )
    return earliest_votes.filter("due").select(
        *move_network_last(DUTY_KEY), *SLOT_TIME_COLUMNS, "vote.*"
    )


def with_voted_block(
    votes: DataFrame, blocks: DataFrame, *block_cols: str, within: tuple[str, ...] = ()
) -> DataFrame:
    """Add the voted block's age in slots (``slot_distance``) and its ``block_cols`` to each vote.

    If a root appears in several slots, the latest is used. ``within`` lists additional join keys.
    """
    join_keys = [NETWORK, "block_root", *within]
    latest_blocks = (
        blocks.filter(col("block_root").isNotNull())
        .groupBy(*move_network_last(join_keys))
        .agg(F.max(struct("slot", *block_cols)).alias("block"))
    )
    block_exprs = {name: col("block")[name] for name in block_cols}
    return (
        broadcast_or_salted_join(
            votes, latest_blocks, join_keys, [VOTER], regroup=repartition_by_slot
        )
        .withColumns({"slot_distance": col("slot") - col("block.slot"), **block_exprs})
        .drop("block")
    )


def get_known_blocks(outcomes: DataFrame, proposer_duties: DataFrame) -> DataFrame:
    """Return canonical blocks, plus orphaned blocks in slots with a finalized proposer duty."""
    assigned_slots = proposer_duties.groupBy(*SLOT_KEY).agg(lit(True).alias("assigned"))
    status = col("status")
    return outcomes.join(assigned_slots, list(SLOT_KEY), "left").filter(
        (status == CANONICAL) | ((status == ORPHANED) & col("assigned"))
    )


def with_duty_status(duty_votes: DataFrame) -> DataFrame:
    """Fill null ``status`` values with ``missed`` (no vote) or ``unknown`` (block not found)."""
    fallback = when(col("block_root").isNull(), MISSED).otherwise(UNKNOWN)
    return duty_votes.withColumn("status", coalesce("status", fallback))


def sighted_roots(arrivals: DataFrame) -> DataFrame:
    """Return the lowest observed block root for each slot."""
    return aggregate_per_slot(arrivals, [], min_block_root())


def compute_live_duty_results(
    votes: DataFrame, committees: DataFrame, observed_roots: DataFrame
) -> DataFrame:
    """Return each live duty with its earliest vote and the age of the observed block voted for."""
    return with_voted_block(
        match_votes_to_duties(votes, committees, "propagation_distance"), observed_roots
    )


def compute_finalized_duty_results(
    votes: DataFrame,
    committees: DataFrame,
    outcomes: DataFrame,
    proposer_duties: DataFrame,
) -> DataFrame:
    """Return each finalized duty with its earliest included vote and the voted block's status."""
    duty_votes = match_votes_to_duties(votes, committees, "inclusion_distance")
    blocks = get_known_blocks(outcomes, proposer_duties)
    return with_duty_status(with_voted_block(duty_votes, blocks, "status"))


def _read_observed_votes(sources: Sources, scope: Scope) -> DataFrame:
    votes = get_observed_votes(sources.read(feeds.VOTE_SIGHTINGS, scope))
    min_distance = F.min("propagation_distance").alias("propagation_distance")
    return aggregate_per_slot(votes, [VOTER, "block_root"], min_distance)


def _read_included_votes(sources: Sources, scope: Scope) -> DataFrame:
    return get_included_aggregates(sources.read(feeds.INCLUDED_VOTES, scope))


def _read_live_votes_without_checkpoints(sources: Sources, scope: Scope) -> DataFrame:
    observations = sources.read(feeds.VOTE_SIGHTINGS, scope)
    return get_live_member_votes(
        observations, LIVE_COMMITTEE.compute(sources, scope), details=()
    )


def _build_voted_root_match(
    name: str, votes: Input, *block_feeds: feeds.Feeds
) -> KeyMatch:
    """Build a ``KeyMatch`` that links votes to blocks by root.

    A helper table lists the roots voted for in each slot, to support the reverse lookup.
    """
    table = SlotTable(name, SLOT | {"block_root": "string"}, ("block_root",))
    voted_roots = Model(
        table, lambda df: aggregate_per_slot(df, ["block_root"]), votes, helper=True
    )
    return KeyMatch("block_root", block_feeds, voted_roots, "block_root")


OBSERVED_ROOT = Model(
    SlotTable("sighted_roots", SLOT | {"block_root": "string"}),
    sighted_roots,
    feeds.BLOCK_ARRIVALS,
    helper=True,
)
_LIVE_VOTES = Input(LIVE_VOTE, stand_in=_read_observed_votes)
_FINALIZED_VOTES = Input(FINALIZED_VOTE, stand_in=_read_included_votes)
_OBSERVED_ROOT_MATCH = _build_voted_root_match(
    "voted_roots_head", _LIVE_VOTES, feeds.BLOCK_ARRIVALS
)
_KNOWN_ROOT_MATCH = _build_voted_root_match(
    "voted_roots_canonical",
    _FINALIZED_VOTES,
    feeds.BLOCK_ARRIVALS,
    feeds.FINALIZED_BLOCKS,
)

LIVE_VOTE_COUNT = Model(
    SlotTable("fct_attestation_correctness_head", VOTE_COUNT_FIELDS),
    count_votes_per_slot,
    Input(LIVE_VOTE, stand_in=_read_live_votes_without_checkpoints),
    LIVE_PROPOSER,
    LIVE_COMMITTEE,
)
FINALIZED_VOTE_COUNT = Model(
    SlotTable("fct_attestation_correctness_canonical", VOTE_COUNT_FIELDS),
    count_votes_per_slot,
    FINALIZED_VOTE,
    FINALIZED_PROPOSER,
    feeds.FINALIZED_COMMITTEES,
)
LIVE_DUTY_RESULT = Model(
    SlotTable(
        "fct_attestation_correctness_by_validator_head",
        DUTY_VOTE_FIELDS | {"propagation_distance": "bigint"},
        (VOTER,),
        HOURLY,
        in_slot_ranges=True,
    ),
    compute_live_duty_results,
    _LIVE_VOTES,
    LIVE_COMMITTEE,
    CrossSlotInput(OBSERVED_ROOT, before=LOOKBACK_SECONDS, match=_OBSERVED_ROOT_MATCH),
)
FINALIZED_DUTY_RESULT = Model(
    SlotTable(
        "fct_attestation_correctness_by_validator_canonical",
        DUTY_VOTE_FIELDS | {"inclusion_distance": "bigint", "status": "string"},
        (VOTER,),
        HOURLY,
        in_slot_ranges=True,
    ),
    compute_finalized_duty_results,
    _FINALIZED_VOTES,
    feeds.FINALIZED_COMMITTEES,
    CrossSlotInput(SLOT_OUTCOME, before=LOOKBACK_SECONDS, match=_KNOWN_ROOT_MATCH),
    CrossSlotInput(
        feeds.FINALIZED_PROPOSER_DUTIES,
        before=LOOKBACK_SECONDS,
        match=_KNOWN_ROOT_MATCH,
    ),
)
MODELS = (
    LIVE_VOTE_COUNT,
    FINALIZED_VOTE_COUNT,
    LIVE_DUTY_RESULT,
    FINALIZED_DUTY_RESULT,
)


def fct_attestation_correctness_head(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write each live slot's committee size and vote counts for its own block and other blocks."""
    return refresh(LIVE_VOTE_COUNT, spark, source_dir, **options)


def fct_attestation_correctness_canonical(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write each finalized slot's on-chain vote counts for its own block and other blocks."""
    return refresh(FINALIZED_VOTE_COUNT, spark, source_dir, **options)


def fct_attestation_correctness_by_validator_head(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write each live duty's voted block root, slot distance and propagation distance."""
    return refresh(LIVE_DUTY_RESULT, spark, source_dir, **options)


def fct_attestation_correctness_by_validator_canonical(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write each finalized duty's vote, if any, with its block status and inclusion distance."""
    return refresh(FINALIZED_DUTY_RESULT, spark, source_dir, **options)
