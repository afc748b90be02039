"""Contents of live, finalized and reconciled blocks, and of candidates built locally by sentries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, date_trunc, desc

from slotlake.columns import (
    BLOCK,
    BLOCK_CONTENTS,
    NETWORK,
    SENTRY,
    SLOT,
    SLOT_KEY,
    SLOT_TIME,
    UPDATED,
    subset,
)
from slotlake.functions.picks import last_non_null
from slotlake.models.model import FinalityWatermark, Model, refresh
from slotlake.operators.finality import reconcile_blocks
from slotlake.operators.grouping import (
    repartition_by_slot,
    first_row,
    get_latest_records,
    aggregate_per_slot,
)
from slotlake.sources import feeds
from slotlake.sources.schemas import BEACON_BLOCKS
from slotlake.storage.tables import SlotTable

CANDIDATE_FIELDS = subset(
    BEACON_BLOCKS.columns,
    "slot",
    SLOT_TIME,
    "event_date_time",
    SENTRY,
    "meta_client_version",
    "meta_client_implementation",
    "meta_consensus_implementation",
    "meta_consensus_version",
    "meta_client_geo_city",
    "meta_client_geo_country",
    "meta_client_geo_country_code",
    "block_version",
    "block_total_bytes",
    "block_total_bytes_compressed",
    "execution_payload_value",
    "consensus_payload_value",
    "execution_payload_block_number",
    "execution_payload_gas_limit",
    "execution_payload_gas_used",
    "execution_payload_transactions_count",
    "execution_payload_transactions_total_bytes",
)


def merge_live_blocks(reports: DataFrame) -> DataFrame:
    """Merge each block's partial reports, keeping the latest non-null value of every column."""
    latest_values = [last_non_null(name, UPDATED) for name in BLOCK_CONTENTS]
    return aggregate_per_slot(
        repartition_by_slot(reports), ["block_root"], *latest_values
    )


def deduplicate_finalized_blocks(reports: DataFrame) -> DataFrame:
    """Return the latest record for each finalized block.

    A newer record replaces the entire row, including any columns it sets to null.
    """
    latest = get_latest_records(
        reports, [*SLOT_KEY, "block_root"], ties=[*BLOCK_CONTENTS, SLOT_TIME]
    )
    return latest.select(NETWORK, *SLOT, *BLOCK)


def deduplicate_candidate_blocks(candidates: DataFrame) -> DataFrame:
    """Return the latest candidate block per slot, sentry and second."""
    key = [*SLOT_KEY, SENTRY, "event_date_time"]
    tie_breakers = [
        asc_nulls_last(name) for name in CANDIDATE_FIELDS if name not in key
    ]
    truncated = candidates.withColumns(
        {
            "_built_at": col("event_date_time"),
            "event_date_time": date_trunc("second", "event_date_time"),
        }
    )
    latest = first_row(
        truncated, key, [desc("_built_at"), desc(UPDATED), *tie_breakers]
    )
    return latest.select(NETWORK, *CANDIDATE_FIELDS)


LIVE_BLOCK = Model(
    SlotTable("fct_block_head", SLOT | BLOCK, ("block_root",), in_slot_ranges=True),
    merge_live_blocks,
    feeds.LIVE_BLOCKS,
)
FINALIZED_BLOCK = Model(
    SlotTable("int_block_canonical", SLOT | BLOCK, ("block_root",)),
    deduplicate_finalized_blocks,
    feeds.FINALIZED_BLOCKS,
)
BLOCK_STATUS = Model(
    SlotTable(
        "fct_block",
        SLOT | BLOCK | {"status": "string"},
        ("block_root",),
        in_slot_ranges=True,
    ),
    reconcile_blocks,
    FINALIZED_BLOCK,
    LIVE_BLOCK,
    FinalityWatermark(feeds.FINALIZED_BLOCKS),
)
CANDIDATE_BLOCK = Model(
    SlotTable("fct_prepared_block", CANDIDATE_FIELDS, (SENTRY, "event_date_time")),
    deduplicate_candidate_blocks,
    feeds.CANDIDATE_BLOCKS,
)
MODELS = (LIVE_BLOCK, FINALIZED_BLOCK, BLOCK_STATUS, CANDIDATE_BLOCK)


def fct_block_head(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write live blocks, merging all sentries' reports; competing blocks get separate rows."""
    return refresh(LIVE_BLOCK, spark, source_dir, **options)


def int_block_canonical(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write the latest version of every finalized block."""
    return refresh(FINALIZED_BLOCK, spark, source_dir, **options)


def fct_block(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write all blocks up to the finality watermark, marked ``canonical`` or ``orphaned``."""
    return refresh(BLOCK_STATUS, spark, source_dir, **options)


def fct_prepared_block(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write the candidate blocks built locally by sentries, with their size, gas and reward."""
    return refresh(CANDIDATE_BLOCK, spark, source_dir, **options)
