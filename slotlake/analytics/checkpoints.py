"""Checkpoint support per epoch, against the two-thirds supermajority needed for justification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from slotlake.columns import NETWORK, VOTER
from slotlake.models.votes import DUTY_KEY, explode_validators
from slotlake.operators.joins import sort_merge_join
from slotlake.sources import feeds
from slotlake.sources.reader import Sources

EPOCH_KEY = (NETWORK, "epoch")


def checkpoint_support_by_epoch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each epoch's top target by on-chain votes and its share of assigned validators.

    Only votes targeting the duty's own epoch count, and validators are weighted equally. A
    validator that votes for two roots counts towards both. Ties are broken by the lowest root.
    """
    committees, aggregates = Sources(spark, source_dir).read_all(
        feeds.FINALIZED_COMMITTEES, feeds.INCLUDED_VOTES
    )
    duties = explode_validators(committees).select(*DUTY_KEY, "epoch").distinct()
    votes = explode_validators(aggregates).selectExpr(
        *DUTY_KEY, "target_epoch epoch", "target_root"
    )
    # Nearly all validators vote for the same roots, so each epoch has few distinct root sets.
    root_set_counts = (
        sort_merge_join(duties, votes.distinct(), [*DUTY_KEY, "epoch"], "left")
        .groupBy(VOTER, *EPOCH_KEY)
        .agg(sort_array(collect_set("target_root")).alias("roots"))
        .groupBy(*EPOCH_KEY, "roots")
        .count()
    )
    # To avoid double counting, only the first root of each set contributes to the epoch totals.
    root_counts = (
        root_set_counts.select(
            *EPOCH_KEY, "count", posexplode_outer("roots").alias("place", "root")
        )
        .groupBy(*EPOCH_KEY, "root")
        .agg(
            F.sum("count").alias("backers"),
            expr("sum(IF(place > 0, 0, count)) AS members"),
        )
    )
    has_root = col("root").isNotNull()
    top_target = F.min(when(has_root, struct((-col("backers")).alias("rank"), "root")))
    num_votes = col("target_votes")
    num_assigned = col("validators_due")
    return (
        root_counts.groupBy(*EPOCH_KEY)
        .agg(
            F.sum("members").alias("validators_due"),
            F.sum(when(has_root, col("members")).otherwise(0)).alias(
                "validators_voted"
            ),
            top_target["root"].alias("target_root"),
            coalesce(-top_target["rank"], lit(0)).alias("target_votes"),
        )
        .withColumns(
            {
                "support": num_votes / num_assigned,
                "supermajority": 3 * num_votes >= 2 * num_assigned,
            }
        )
    )
