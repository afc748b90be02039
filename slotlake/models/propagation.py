"""Models for block, blob and vote propagation latency, and for active sentries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from slotlake.columns import (
    DELAY,
    FEED,
    NETWORK,
    SENTRY,
    SENTRY_ATTRIBUTES,
    SENTRY_COLUMNS,
    SENTRY_IDENTITY,
    SLOT,
    SLOT_TIME,
    VOTER,
)
from slotlake.functions import sentries
from slotlake.functions.clock import DAY, SLOT_MILLIS, floor_to, seconds_before
from slotlake.functions.digests import null_bitmask
from slotlake.functions.picks import last_non_null
from slotlake.models.model import Input, Model, RecentInput, refresh
from slotlake.models.votes import filter_unaggregated_votes
from slotlake.operators.grouping import (
    repartition_by_slot,
    min_by_per_slot,
    filter_min_rows,
    aggregate_per_slot,
)
from slotlake.operators.joins import filter_with_dictionary_encoding
from slotlake.scope import BY_SLOT_TIME, Bound, Scope, to_position
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from slotlake.storage.tables import DAILY, HOURLY, SlotTable, Snapshot

SEEN_DELAY = "seen_slot_start_diff"
COMMITTEE_INDEX = "attesting_validator_committee_index"
FIRST_SIGHTING_FIELDS = {
    "source": "string",
    **SLOT,
    SEEN_DELAY: "bigint",
    "block_root": "string",
}
SENTRY_DETAILS = SENTRY_IDENTITY | SENTRY_COLUMNS
SENDER_COLUMNS = (FEED, *SENTRY_COLUMNS)

# Sort keys for selecting the earliest sighting. The columns after the delay are tie-breakers.
BLOCK_ORDER = (SEEN_DELAY, "source", "block_root")
VOTE_ORDER = (SEEN_DELAY, "source", SENTRY, "block_root")

BUCKET_MILLIS = 50
ACTIVE_WINDOW_SECONDS = DAY


def rename_sighting_columns(sightings: DataFrame) -> DataFrame:
    """Rename a feed's columns to match the first-seen table schemas."""
    return sightings.withColumnsRenamed({DELAY: SEEN_DELAY, FEED: "source"})


def get_first_sightings(
    sightings: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    details: Sequence[str] = (),
) -> DataFrame:
    """Return the earliest sighting's ``order_by`` columns and sentry identity per slot and key.

    Each ``details`` column takes its earliest non-null value, so a failed geolocation lookup
    does not null out a known value.
    """
    earliest = min_by_per_slot(
        rename_sighting_columns(sightings), key, order_by, details
    )
    return earliest.withColumns(sentries.identity())


def get_first_block_sightings(sightings: DataFrame) -> DataFrame:
    """Return each sentry's first block sighting per slot. On a fork, later roots are dropped."""
    enriched = sightings.withColumns(sentries.consensus_client())
    repartitioned = filter_with_dictionary_encoding(
        enriched, SENDER_COLUMNS, repartition_by_slot
    )
    return get_first_sightings(
        repartitioned, [SENTRY], BLOCK_ORDER, list(SENTRY_ATTRIBUTES)
    )


def filter_valid_blob_sightings(sidecars: DataFrame) -> DataFrame:
    """Filter to sightings with a non-null blob index and propagation delay."""
    return sidecars.filter(col("blob_index").isNotNull() & col(DELAY).isNotNull())


def get_first_blob_sightings(sidecars: DataFrame) -> DataFrame:
    """Return the earliest sighting per block, blob and sentry."""
    blobs = repartition_by_slot(filter_valid_blob_sightings(sidecars))
    key = ["block_root", "blob_index", SENTRY]
    return get_first_sightings(
        blobs, key, [SEEN_DELAY, "source"], list(SENTRY_ATTRIBUTES)
    )


def get_first_vote_sightings(sightings: DataFrame) -> DataFrame:
    """Return the earliest vote sighting per slot and validator, across all sentries.

    Only a vote's earliest sightings for each null bitmask can contribute a value. These candidates
    are selected without the root and sentry columns, which account for most of the row size.
    """
    details = [COMMITTEE_INDEX, *SENTRY_ATTRIBUTES]
    null_mask = null_bitmask(details).alias("gaps")
    votes = filter_unaggregated_votes(sightings).withColumns(
        sentries.consensus_client()
    )
    candidates = filter_with_dictionary_encoding(
        votes.select(
            NETWORK,
            *SLOT,
            "block_root",
            VOTER,
            DELAY,
            COMMITTEE_INDEX,
            null_mask,
            *SENDER_COLUMNS,
        ),
        SENDER_COLUMNS,
        lambda df: filter_min_rows(df, [VOTER, "gaps"], DELAY, shared=["block_root"]),
    )
    return get_first_sightings(candidates, [VOTER], VOTE_ORDER, details)


def _read_first_votes_without_details(sources: Sources, scope: Scope) -> DataFrame:
    return get_first_sightings(
        filter_unaggregated_votes(sources.read(feeds.VOTE_SIGHTINGS, scope)),
        [VOTER],
        VOTE_ORDER,
    )


def compute_vote_arrival_histogram(first_votes: DataFrame) -> DataFrame:
    """Count the votes first seen within their own slot, by block root and 50 ms bucket."""
    on_time_votes = repartition_by_slot(
        first_votes.filter(col(SEEN_DELAY).between(0, SLOT_MILLIS - 1))
    )
    bucket = floor_to(SEEN_DELAY, BUCKET_MILLIS).alias("chunk_slot_start_diff")
    return aggregate_per_slot(
        on_time_votes, ["block_root", bucket], count("*").alias("attestation_count")
    )


def get_active_sentries(sightings: DataFrame, as_of: Bound = None) -> DataFrame:
    """Return the latest attributes of sentries with a block event since 24 hours before ``as_of``.

    ``as_of`` defaults to the latest slot in the data, so reruns are deterministic.
    """
    if as_of is None:
        reference_time = sightings.select(F.max(SLOT_TIME)).scalar()
    else:
        reference_time = BY_SLOT_TIME.value(to_position(as_of))
    is_recent = col(SLOT_TIME) >= seconds_before(reference_time, ACTIVE_WINDOW_SECONDS)
    return (
        sightings.filter((col(FEED) == feeds.API_BLOCK) & is_recent)
        .groupBy(NETWORK, SENTRY)
        .agg(
            F.max(SLOT_TIME).alias("last_seen_date_time"),
            *(last_non_null(name, SLOT_TIME) for name in SENTRY_ATTRIBUTES),
        )
        .withColumns(sentries.identity())
    )


FIRST_BLOCK_SIGHTING = Model(
    SlotTable(
        "fct_block_first_seen_by_node",
        FIRST_SIGHTING_FIELDS | SENTRY_DETAILS,
        (SENTRY,),
        DAILY,
        in_slot_ranges=True,
    ),
    get_first_block_sightings,
    feeds.BLOCK_SIGHTINGS,
)
FIRST_BLOB_SIGHTING = Model(
    SlotTable(
        "fct_block_blob_first_seen_by_node",
        FIRST_SIGHTING_FIELDS | {"blob_index": "bigint"} | SENTRY_DETAILS,
        ("block_root", "blob_index", SENTRY),
        DAILY,
        in_slot_ranges=True,
    ),
    get_first_blob_sightings,
    feeds.BLOB_EVENTS,
)
FIRST_VOTE_SIGHTING = Model(
    SlotTable(
        "int_attestation_first_seen",
        FIRST_SIGHTING_FIELDS
        | {VOTER: "bigint", COMMITTEE_INDEX: "string"}
        | SENTRY_DETAILS,
        (VOTER,),
        HOURLY,
        in_slot_ranges=True,
    ),
    get_first_vote_sightings,
    feeds.VOTE_SIGHTINGS,
)
VOTE_ARRIVALS = Model(
    SlotTable(
        "fct_attestation_first_seen_chunked_50ms",
        {
            **SLOT,
            "block_root": "string",
            "chunk_slot_start_diff": "bigint",
            "attestation_count": "bigint",
        },
        ("block_root", "chunk_slot_start_diff"),
        DAILY,
        in_slot_ranges=True,
    ),
    compute_vote_arrival_histogram,
    Input(FIRST_VOTE_SIGHTING, stand_in=_read_first_votes_without_details),
)
ACTIVE_SENTRIES = Model(
    Snapshot(
        "fct_node_active_last_24h",
        {"last_seen_date_time": "timestamp"} | SENTRY_DETAILS,
        (SENTRY,),
        cadence=60,
    ),
    get_active_sentries,
    RecentInput(feeds.BLOCK_SIGHTINGS, before=ACTIVE_WINDOW_SECONDS),
)
MODELS = (
    FIRST_VOTE_SIGHTING,
    FIRST_BLOCK_SIGHTING,
    FIRST_BLOB_SIGHTING,
    VOTE_ARRIVALS,
    ACTIVE_SENTRIES,
)


def fct_block_first_seen_by_node(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize the delay and source feed of each sentry's first block sighting per slot."""
    return refresh(FIRST_BLOCK_SIGHTING, spark, source_dir, **options)


def fct_block_blob_first_seen_by_node(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize each sentry's first sighting of each blob."""
    return refresh(FIRST_BLOB_SIGHTING, spark, source_dir, **options)


def int_attestation_first_seen(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize the first sighting of each validator's vote, with the reporting sentry."""
    return refresh(FIRST_VOTE_SIGHTING, spark, source_dir, **options)


def fct_attestation_first_seen_chunked_50ms(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize the per-slot histogram of vote first-seen delays."""
    return refresh(VOTE_ARRIVALS, spark, source_dir, **options)


def fct_node_active_last_24h(
    spark: SparkSession, source_dir: str, as_of: Bound = None, **options
) -> DataFrame:
    """Materialize the sentries active since 24 hours before ``as_of`` (default: latest slot)."""
    return refresh(ACTIVE_SENTRIES, spark, source_dir, as_of=as_of, **options)
