"""Models for committees and their members' live and on-chain votes (attestations)."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    lit,
    sort_array,
    struct,
)

from slotlake.columns import (
    CHECKPOINTS,
    DELAY,
    SENTRY,
    SLOT,
    SLOT_TIME_COLUMNS,
    SLOT_KEY,
    VOTER,
)
from slotlake.functions.clock import SLOT_MILLIS
from slotlake.functions.picks import slot_time_aggregates
from slotlake.models.model import Model, refresh
from slotlake.operators.grouping import (
    repartition_by_slot,
    aggregate_per_slot,
    prepare_sort_keys,
    sorted_aggregate,
    union_by_name,
)
from slotlake.sources import feeds
from slotlake.storage.tables import DAILY, HOURLY, SlotTable

DUTY_KEY = (*SLOT_KEY, VOTER)
VOTE_FIELDS = SLOT | CHECKPOINTS | {"block_root": "string", VOTER: "bigint"}


def filter_unaggregated_votes(sightings: DataFrame) -> DataFrame:
    """Filter to sightings of unaggregated votes with a non-null validator index."""
    is_single_vote = (col("aggregation_bits") == "") & col(VOTER).isNotNull()
    return sightings.filter(is_single_vote).withColumnRenamed(
        "beacon_block_root", "block_root"
    )


def get_observed_votes(sightings: DataFrame) -> DataFrame:
    """Return one row per unaggregated vote sighting, with its delay in whole slots."""
    distance = floor(col(DELAY) / SLOT_MILLIS)
    return filter_unaggregated_votes(sightings).withColumn(
        "propagation_distance", distance
    )


def group_observed_votes(
    sightings: DataFrame, details: Collection[str] = ()
) -> DataFrame:
    """Group observed votes that differ only by voter, collecting the set of ``validators``."""
    group_cols = [
        "block_root",
        "propagation_distance",
        *details,
        struct(*SLOT_TIME_COLUMNS).alias("clock"),
    ]
    voters = collect_set(VOTER).alias("validators")
    return aggregate_per_slot(get_observed_votes(sightings), group_cols, voters).drop(
        "clock"
    )


def get_included_aggregates(aggregates: DataFrame) -> DataFrame:
    """Return each aggregate with its ``validators`` and inclusion distance in slots."""
    renamed = aggregates.withColumnRenamed("beacon_block_root", "block_root")
    return renamed.withColumn("inclusion_distance", col("block_slot") - col("slot"))


def get_included_votes(aggregates: DataFrame) -> DataFrame:
    """Return one row per aggregate and voter, with the inclusion distance in slots."""
    return explode_validators(get_included_aggregates(aggregates))


def explode_validators(df: DataFrame) -> DataFrame:
    """Explode the ``validators`` array of committees or aggregates, dropping nulls."""
    exploded = df.withColumn(VOTER, explode("validators")).drop("validators")
    return exploded.filter(col(VOTER).isNotNull())


def duties(committees: DataFrame) -> DataFrame:
    """Return attestation duties, one row per slot and assigned validator."""
    return aggregate_per_slot(
        explode_validators(repartition_by_slot(committees)), [VOTER]
    )


def union_votes_and_duties(votes: DataFrame, committees: DataFrame) -> DataFrame:
    """Union votes with committee assignments (flagged ``due``), partitioned by slot.

    ``votes`` may have either one voter per row or a ``validators`` array. Arrays are exploded
    after the shuffle, so each voter is shuffled as a single integer rather than a full row.
    """
    if VOTER in votes.columns:
        votes = votes.withColumn("validators", array(VOTER)).drop(VOTER)
    combined = union_by_name(
        votes.withColumn("due", lit(False)), committees.withColumn("due", lit(True))
    )
    return explode_validators(repartition_by_slot(combined))


def resolve_committees_by_plurality(reports: DataFrame) -> DataFrame:
    """Resolve each committee to the validator set reported by the most sentry processes.

    Duplicate reports count once. Ties are broken by the greatest sorted validator array.
    """
    normalized = reports.withColumn(
        "validators", sort_array(array_distinct("validators"))
    )
    reporter_counts = aggregate_per_slot(
        repartition_by_slot(normalized),
        ["committee_index", "validators"],
        count_distinct(SENTRY, "meta_client_id").alias("backers"),
    )
    most_reported = F.max(struct("backers", "validators"))["validators"]
    return aggregate_per_slot(
        reporter_counts, ["committee_index"], most_reported.alias("validators")
    )


def get_live_member_votes(
    sightings: DataFrame,
    committees: DataFrame,
    details: Collection[str] = tuple(CHECKPOINTS),
) -> DataFrame:
    """Return committee members' live votes, deduplicated to the earliest sighting."""
    grouped_votes = group_observed_votes(sightings, details)
    return _deduplicate_member_votes(
        grouped_votes, committees, "propagation_distance", details
    )


def get_finalized_member_votes(
    aggregates: DataFrame, committees: DataFrame
) -> DataFrame:
    """Return committee members' on-chain votes, deduplicated to the earliest inclusion."""
    grouped_votes = get_included_aggregates(aggregates)
    return _deduplicate_member_votes(
        grouped_votes, committees, "inclusion_distance", CHECKPOINTS
    )


def filter_member_votes(votes: DataFrame, committees: DataFrame) -> DataFrame:
    """Return one row per vote whose validator is assigned to a committee in that slot."""
    assignments = committees.select(*SLOT_KEY, "validators")
    df, duty_keys = prepare_sort_keys(
        union_votes_and_duties(votes, assignments), DUTY_KEY
    )
    # Ordering is not required here, but avoids a second sort when callers group by block root.
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    is_member = F.max("due").over(
        Window.partitionBy(*duty_keys)
        .orderBy("block_root")
        .rowsBetween(*unbounded_frame)
    )
    return (
        df.withColumn("seated", is_member)
        .filter("seated AND NOT due")
        .drop("seated", "due")
    )


def _deduplicate_member_votes(
    grouped_votes: DataFrame,
    committees: DataFrame,
    distance_col: str,
    details: Collection[str],
) -> DataFrame:
    # Aggregate the distance separately so that unused detail columns can be pruned from the scan.
    earliest_vote = F.min(struct(distance_col, *details))
    return sorted_aggregate(
        filter_member_votes(grouped_votes, committees),
        [*DUTY_KEY, "block_root"],
        *slot_time_aggregates(),
        F.min(distance_col).alias(distance_col),
        *(earliest_vote[name].alias(name) for name in details),
    )


LIVE_COMMITTEE = Model(
    SlotTable(
        "int_beacon_committee_head",
        SLOT | {"committee_index": "string", "validators": "array<bigint>"},
        ("committee_index",),
        DAILY,
        in_slot_ranges=True,
    ),
    resolve_committees_by_plurality,
    feeds.LIVE_COMMITTEES,
)
LIVE_VOTE = Model(
    SlotTable(
        "int_attestation_attested_head",
        VOTE_FIELDS | {"propagation_distance": "bigint"},
        ("block_root", VOTER),
        HOURLY,
        in_slot_ranges=True,
    ),
    get_live_member_votes,
    feeds.VOTE_SIGHTINGS,
    LIVE_COMMITTEE,
)
FINALIZED_VOTE = Model(
    SlotTable(
        "int_attestation_attested_canonical",
        VOTE_FIELDS | {"inclusion_distance": "bigint"},
        ("block_root", VOTER),
        HOURLY,
        in_slot_ranges=True,
    ),
    get_finalized_member_votes,
    feeds.INCLUDED_VOTES,
    feeds.FINALIZED_COMMITTEES,
)
MODELS = (LIVE_COMMITTEE, LIVE_VOTE, FINALIZED_VOTE)


def int_beacon_committee_head(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize live committees, resolving conflicting sentry reports by plurality."""
    return refresh(LIVE_COMMITTEE, spark, source_dir, **options)


def int_attestation_attested_head(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize the deduplicated live votes of committee members."""
    return refresh(LIVE_VOTE, spark, source_dir, **options)


def int_attestation_attested_canonical(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize committee members' on-chain votes, one row per slot, member and block root."""
    return refresh(FINALIZED_VOTE, spark, source_dir, **options)
