"""Block tree analytics: chain continuity, orphaned branches and fork-choice vote weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from slotlake.columns import NETWORK, VOTER
from slotlake.models.votes import filter_unaggregated_votes
from slotlake.operators.finality import with_finality
from slotlake.operators.forest import compute_subtree_sums, find_roots
from slotlake.operators.joins import salted_join
from slotlake.operators.scans import with_ordered_ids
from slotlake.session import materialize
from slotlake.sources import feeds
from slotlake.sources.reader import Sources

BLOCK_KEY = (NETWORK, "block_root")
SIBLING_KEY = (NETWORK, "parent_root")


def deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per block root, with its slot, parent root and ``finalized`` flag."""
    return (
        blocks.filter(col("block_root") != "")
        .groupBy(*BLOCK_KEY)
        .agg(
            F.min("slot").alias("slot"),
            F.min("parent_root").alias("parent_root"),
            F.max(feeds.FINALIZED_BLOCKS.predicate()).alias("finalized"),
        )
    )


def with_slot_ordered_ids(blocks: DataFrame) -> DataFrame:
    """Add an ``id`` that increases with the slot, keeping parent and child ids close together."""
    return with_ordered_ids(blocks, [NETWORK, "slot", "block_root"], "id")


def with_parent_ids(blocks: DataFrame) -> DataFrame:
    """Add the ``parent`` id. A parent must have a lower slot, so bad data cannot form a cycle."""
    parents = blocks.select(
        NETWORK,
        col("block_root").alias("parent_root"),
        struct("id", "slot").alias("parent"),
    )
    parent_id = when(col("parent.slot") < col("slot"), col("parent.id"))
    return salted_join(blocks, parents, SIBLING_KEY, ["id"]).withColumn(
        "parent", parent_id
    )


def with_tree_stats(blocks: DataFrame) -> DataFrame:
    """Add each block's ``depth`` and its tree's root block (``oldest``), size and maximum depth."""
    nodes = with_slot_ordered_ids(blocks)
    node_roots = find_roots(with_parent_ids(nodes))
    tree_stats = (
        node_roots.groupBy("root")
        .agg(count("*").alias("tree_blocks"), F.max("depth").alias("tree_depth"))
        .join(
            nodes.select(col("id").alias("root"), struct("*").alias("oldest")), "root"
        )
    )
    return salted_join(nodes.join(node_roots, "id"), tree_stats, ["root"], ["id"])


def vote_weights(blocks: DataFrame, observations: DataFrame) -> DataFrame:
    """Count direct and subtree votes per block and flag the heaviest siblings, including ties."""
    nodes = with_slot_ordered_ids(blocks)
    votes = (
        filter_unaggregated_votes(observations)
        .groupBy(*BLOCK_KEY)
        .agg(count_distinct("slot", VOTER).alias("weight"))
    )
    weighted = (
        with_parent_ids(nodes)
        .join(votes, list(BLOCK_KEY), "left")
        .fillna(0, ["weight"])
    )
    subtree_totals = materialize(nodes.join(compute_subtree_sums(weighted), "id"))
    sibling_max = subtree_totals.groupBy(*SIBLING_KEY).agg(
        F.max("total").alias("best_sibling")
    )
    return salted_join(subtree_totals, sibling_max, SIBLING_KEY, ["id"]).select(
        *BLOCK_KEY,
        "slot",
        col("weight").alias("direct_votes"),
        col("total").alias("subtree_votes"),
        (col("total") == col("best_sibling")).alias("heaviest"),
    )


def chain_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each block's oldest known ancestor (anchor). Each new anchor indicates a data gap."""
    blocks = deduplicate_blocks(Sources(spark, source_dir).read(feeds.CHAIN_BLOCKS))
    return with_tree_stats(blocks).select(
        *BLOCK_KEY,
        "slot",
        col("oldest.block_root").alias("anchor_root"),
        col("oldest.slot").alias("anchor_slot"),
        col("depth").alias("height"),
        col("tree_blocks").alias("segment_blocks"),
    )


def orphan_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group orphaned blocks into branches and compute the depth of each reorg."""
    sources = Sources(spark, source_dir)
    blocks = deduplicate_blocks(sources.read(feeds.CHAIN_BLOCKS))
    blocks_with_finality = with_finality(blocks, sources.read(feeds.FINALIZED_BLOCKS))
    return with_tree_stats(
        blocks_with_finality.filter("decided AND NOT finalized")
    ).select(
        *BLOCK_KEY,
        "slot",
        col("oldest.block_root").alias("branch_root"),
        col("oldest.parent_root").alias("fork_point_root"),
        (col("depth") + 1).alias("depth"),
        (col("tree_depth") + 1).alias("branch_depth"),
    )


def fork_vote_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute fork-choice weights by summing the votes for each block and its descendants."""
    sources = Sources(spark, source_dir)
    blocks = deduplicate_blocks(sources.read(feeds.CHAIN_BLOCKS))
    return vote_weights(blocks, sources.read(feeds.VOTE_SIGHTINGS))
