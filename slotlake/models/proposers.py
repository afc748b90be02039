"""Models for proposer duties and block proposal outcomes per slot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from slotlake.columns import FEED, NETWORK, SLOT, SLOT_KEY
from slotlake.functions.picks import min_block_root
from slotlake.models.model import Model, refresh
from slotlake.models.ownership import OWNERS, select_validator_entities
from slotlake.operators.finality import CANONICAL, MISSED, ORPHANED
from slotlake.operators.grouping import (
    repartition_by_slot,
    aggregate_per_slot,
    union_by_name,
)
from slotlake.operators.joins import salted_join
from slotlake.sources import feeds
from slotlake.storage.tables import SlotTable

PROPOSER = "proposer_validator_index"
PROPOSAL_FIELDS = SLOT | {
    PROPOSER: "bigint",
    "proposer_pubkey": "string",
    "block_root": "string",
}


def get_live_proposers(duties: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each live duty with its slot's lowest observed root, plus blocks without a duty.

    A block without a duty takes its proposer from the gossip feed, defaulting to validator 0.
    """
    unique_duties = aggregate_per_slot(
        duties, [PROPOSER], F.min("proposer_pubkey").alias("proposer_pubkey")
    )
    gossip_proposer = F.max(
        when(col(FEED) == feeds.GOSSIP_BLOCK, col("proposer_index"))
    )
    blocks = aggregate_per_slot(
        arrivals, ["block_root"], coalesce(gossip_proposer, lit(0)).alias(PROPOSER)
    )
    combined = union_by_name(
        unique_duties.withColumn("due", lit(True)), blocks.withColumn("due", lit(False))
    )

    slot_window = Window.partitionBy(*SLOT_KEY)
    root = when(col("due"), F.min(nullif("block_root", lit(""))).over(slot_window))
    flagged = repartition_by_slot(combined).withColumns(
        {
            "has_duty": F.max("due").over(slot_window),
            "block_root": root.otherwise(col("block_root")),
        }
    )
    pubkey = (
        when(F.max("due"), F.min("proposer_pubkey"))
        .otherwise("")
        .alias("proposer_pubkey")
    )
    return aggregate_per_slot(
        flagged.filter("due OR NOT has_duty"), [PROPOSER], pubkey, min_block_root()
    )


def get_finalized_proposers(duties: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each finalized slot's proposer and block root.

    Slots without a duty fall back to the block's proposer.
    """
    combined = union_by_name(
        duties.select(
            NETWORK, *SLOT, struct(PROPOSER, "proposer_pubkey").alias("duty")
        ),
        blocks.select(NETWORK, *SLOT, "proposer_index", "block_root"),
    )
    duty = F.min("duty")
    return aggregate_per_slot(
        combined,
        [],
        coalesce(duty[PROPOSER], F.min("proposer_index")).alias(PROPOSER),
        coalesce(duty["proposer_pubkey"], lit("")).alias("proposer_pubkey"),
        min_block_root(),
    )


def classify_slot_outcomes(finalized: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Classify each finalized slot as ``canonical``, ``orphaned`` (only seen live) or ``missed``."""
    observed_roots = arrivals.groupBy(*SLOT_KEY).agg(
        min_block_root().alias("sighted_root")
    )
    status = (
        when(col("block_root").isNotNull(), CANONICAL)
        .when(col("sighted_root").isNotNull(), ORPHANED)
        .otherwise(MISSED)
    )
    return (
        finalized.join(observed_roots, list(SLOT_KEY), "left")
        .withColumns(
            {"status": status, "block_root": coalesce("block_root", "sighted_root")}
        )
        .drop("sighted_root")
    )


def with_entity(proposals: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the ``entity`` that operates each proposer, or null if unknown.

    The join uses only two salts because ``owners`` is replicated per salt and is usually the
    larger side.
    """
    return salted_join(
        proposals,
        select_validator_entities(owners, PROPOSER),
        [NETWORK, PROPOSER],
        ["slot"],
        salts=2,
    )


def get_proposer_entities(proposers: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each slot's proposer entity, taking the minimum if a fork yields several."""
    return aggregate_per_slot(
        with_entity(proposers, owners), [], F.min("entity").alias("entity")
    )


LIVE_PROPOSER = Model(
    SlotTable(
        "fct_block_proposer_head", PROPOSAL_FIELDS, (PROPOSER,), in_slot_ranges=True
    ),
    get_live_proposers,
    feeds.LIVE_PROPOSER_DUTIES,
    feeds.BLOCK_ARRIVALS,
)
FINALIZED_PROPOSER = Model(
    SlotTable("int_block_proposer_canonical", PROPOSAL_FIELDS),
    get_finalized_proposers,
    feeds.FINALIZED_PROPOSER_DUTIES,
    feeds.FINALIZED_BLOCKS,
)
SLOT_OUTCOME = Model(
    SlotTable("fct_block_proposer", PROPOSAL_FIELDS | {"status": "string"}),
    classify_slot_outcomes,
    FINALIZED_PROPOSER,
    feeds.BLOCK_ARRIVALS,
)
PROPOSER_ENTITY = Model(
    SlotTable("fct_block_proposer_entity", SLOT | {"entity": "string"}),
    get_proposer_entities,
    LIVE_PROPOSER,
    OWNERS,
)
MODELS = (LIVE_PROPOSER, FINALIZED_PROPOSER, SLOT_OUTCOME, PROPOSER_ENTITY)


def fct_block_proposer_head(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize live duties matched to observed blocks, keeping unmatched rows of both sides."""
    return refresh(LIVE_PROPOSER, spark, source_dir, **options)


def int_block_proposer_canonical(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize each finalized slot's proposer and its block root, if any."""
    return refresh(FINALIZED_PROPOSER, spark, source_dir, **options)


def fct_block_proposer(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Materialize each finalized slot's proposer and status (canonical, orphaned or missed)."""
    return refresh(SLOT_OUTCOME, spark, source_dir, **options)


def fct_block_proposer_entity(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize the proposer entity for each live slot."""
    return refresh(PROPOSER_ENTITY, spark, source_dir, **options)
