"""Validator ownership and performance by operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from slotlake.analytics.participation import participation, read_duty_records
from slotlake.columns import NETWORK, SLOT_TIME, VOTER
from slotlake.functions.clock import utc_hour
from slotlake.models.ownership import OWNERS, select_validator_entities
from slotlake.models.proposers import SLOT_OUTCOME, with_entity
from slotlake.operators.finality import CANONICAL, MISSED, ORPHANED
from slotlake.operators.grouping import get_top_n_per_key
from slotlake.operators.joins import broadcast_or_salted_join, join_network_aggregates
from slotlake.session import materialize
from slotlake.sources.inventory import UNKNOWN_OWNER
from slotlake.sources.reader import Sources

LARGEST_NODES = 5


def summarize_ownership(owners: DataFrame, top_n: int = LARGEST_NODES) -> DataFrame:
    """Compute ownership metrics per network, pre-aggregating validators to one row per node."""
    by_node = owners.groupBy(NETWORK, "name", "groups", "tags")
    nodes = materialize(by_node.agg(count("*").alias("validators")))

    def count_distinct_labels(array_col: str, output_col: str) -> DataFrame:
        labels = nodes.select(NETWORK, explode_outer(array_col).alias("label"))
        return labels.groupBy(NETWORK).agg(count_distinct("label").alias(output_col))

    node_sizes = nodes.groupBy(NETWORK, "name").agg(
        F.sum("validators").alias("validators")
    )
    summary = node_sizes.groupBy(NETWORK).agg(
        F.sum("validators").alias("validator_count"), count("name").alias("node_count")
    )
    order_by = [isnull("name"), desc("validators"), "name"]
    named_node = when(isnotnull("name"), struct("rank", "name", "validators"))
    ranking = sort_array(collect_list(named_node))
    top_nodes = (
        get_top_n_per_key(node_sizes, [NETWORK], order_by, top_n, "rank")
        .groupBy(NETWORK)
        .agg(
            ranking["name"].alias("top_nodes"),
            ranking["validators"].alias("top_node_validators"),
        )
    )
    for metrics in (
        count_distinct_labels("groups", "group_count"),
        count_distinct_labels("tags", "tag_count"),
        top_nodes,
    ):
        summary = join_network_aggregates(summary, metrics)
    return summary


def node_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each network's validator, node, group and tag counts and its five largest nodes."""
    return summarize_ownership(OWNERS.compute(Sources(spark, source_dir)))


def proposer_outcomes_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each operator's proposer duties by outcome: canonical, orphaned or missed."""
    sources = Sources(spark, source_dir)
    status_counts = [
        count_if(col("status") == status).alias(f"{status}_slots")
        for status in (CANONICAL, ORPHANED, MISSED)
    ]
    return (
        with_entity(SLOT_OUTCOME.compute(sources), OWNERS.compute(sources))
        .fillna(UNKNOWN_OWNER, ["entity"])
        .groupBy(NETWORK, "entity")
        .agg(count("*").alias("total_slots"), *status_counts)
    )


def validator_performance_by_operator_hourly(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Report each operator's hourly vote participation and mean inclusion distance."""
    sources = Sources(spark, source_dir)
    entities = select_validator_entities(OWNERS.compute(sources), VOTER)
    return (
        broadcast_or_salted_join(
            read_duty_records(sources), entities, [NETWORK, VOTER], ["slot"]
        )
        .fillna(UNKNOWN_OWNER, ["entity"])
        .groupBy(NETWORK, utc_hour(SLOT_TIME).alias("hour_start"), "entity")
        .agg(
            *participation(), avg("inclusion_distance").alias("mean_inclusion_distance")
        )
    )
