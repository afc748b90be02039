"""Compaction of versioned sources by removing duplicates and superseded versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from slotlake.columns import DELAY, FEED, NETWORK, SENTRY, SLOT_TIME, UPDATED, VOTER
from slotlake.functions.clock import utc_day
from slotlake.operators.grouping import (
    repartition_by_slot,
    get_latest_records,
    compute_num_partitions,
)
from slotlake.session import make_scratch_path
from slotlake.sources.reader import Sources
from slotlake.sources.schemas import ATTESTATION_SIGHTINGS
from slotlake.storage.dataset import Dataset, PartitionLayout

VOTE_SIGHTING_KEY = (
    NETWORK,
    FEED,
    "slot",
    SENTRY,
    VOTER,
    "aggregation_bits",
    "beacon_block_root",
    "source_root",
    "target_root",
)

# Each task sorts full rows of nearly 1 KB twice: once to deduplicate and once to write.
ROWS_PER_TASK = 250_000


def deduplicate_vote_sightings(sightings_df: DataFrame) -> DataFrame:
    """Return the latest version of each sighting, breaking ties by lowest delay."""
    return get_latest_records(sightings_df, VOTE_SIGHTING_KEY, ties=[DELAY])


def source_compact(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the vote sightings, partitioned by network and month.

    The input is not modified, and the copy can replace it in a source folder. Returns the key,
    delay and version of each retained row.
    """
    table = ATTESTATION_SIGHTINGS
    sources = Sources(spark, source_dir)
    compacted_sources = Sources(
        spark, output_dir or make_scratch_path(spark, "compacted")
    )
    if compacted_sources.folder.is_same_as(sources.folder):
        raise ValueError("the compacted copy must not be written over its input")
    sightings_df = sources.table(table)
    deduplicated_df = deduplicate_vote_sightings(
        repartition_by_slot(
            sightings_df, compute_num_partitions(sightings_df, ROWS_PER_TASK)
        )
    )
    dataset = Dataset(
        compacted_sources.location(table),
        {"slot_month": "string", **table.columns},
        PartitionLayout(
            split_by=(NETWORK, "slot_month"), sort_by=("slot", VOTER), few_folders=True
        ),
    )
    month = date_format(utc_day(SLOT_TIME), "yyyy-MM")
    dataset.replace_all(deduplicated_df.withColumn("slot_month", month))
    return dataset.read().select(*VOTE_SIGHTING_KEY, DELAY, UPDATED)
