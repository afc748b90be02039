"""Validator ownership dimension, built from the node inventory and an external entity list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_entries,
    sequence,
    struct,
    unix_micros,
)

from slotlake.columns import NETWORK, UPDATED
from slotlake.functions.clock import floor_to
from slotlake.models.model import Model, refresh
from slotlake.operators.grouping import move_network_last, union_by_name
from slotlake.operators.joins import salted_join
from slotlake.sources import feeds
from slotlake.sources.inventory import parse_inventory_nodes, warn_of_invalid_documents
from slotlake.storage.tables import Snapshot

INVENTORY_TAG = "source:inventory"
ENTITIES_TAG = "source:entities"
VALIDATOR_KEY = (NETWORK, "validator_index")

INDEXES_PER_CHUNK = 4096


def explode_validator_ranges(nodes: DataFrame) -> DataFrame:
    """Explode inclusive ranges into one row per node and validator. Null bounds default to 0.

    Each network's inventory is a single document, so ranges are split into chunks and
    repartitioned across the cluster before they are exploded.
    """
    ranges = (
        nodes.select(NETWORK, "node_position", inline("ranges"))
        .fillna(0, ["start", "end"])
        .filter(col("start") <= col("end"))
    )
    chunk_starts = sequence(
        floor_to("start", INDEXES_PER_CHUNK), "end", lit(INDEXES_PER_CHUNK)
    )
    indexes = sequence(
        greatest("start", "piece"), least("end", col("piece") + (INDEXES_PER_CHUNK - 1))
    )
    # An explicit partition count stops AQE from coalescing the small, unexploded chunks into one task.
    num_partitions = nodes.sparkSession.sparkContext.defaultParallelism
    return (
        ranges.withColumn("piece", explode(chunk_starts))
        .repartition(num_partitions, NETWORK, "piece")
        .select(NETWORK, "node_position", explode(indexes).alias("validator_index"))
    )


def resolve_validator_owners(inventory: DataFrame, entities: DataFrame) -> DataFrame:
    """Map each validator to the last inventory node listing it, falling back to its latest entity.

    Entities with the same update time are tie-broken by lowest name.
    """
    nodes = parse_inventory_nodes(inventory)
    latest_first = struct((-unix_micros(UPDATED)).alias("age"), "entity")
    entity_records = entities.select(*VALIDATOR_KEY, latest_first.alias("listing"))
    validators = (
        union_by_name(explode_validator_ranges(nodes), entity_records)
        .groupBy(*move_network_last(VALIDATOR_KEY))
        .agg(
            F.max("node_position").alias("node_position"),
            F.min("listing").alias("listing"),
        )
    )
    joined = salted_join(
        validators,
        nodes.drop("ranges"),
        [NETWORK, "node_position"],
        ["validator_index"],
    )
    tags = coalesce(array_append("tags", INVENTORY_TAG), array(lit(ENTITIES_TAG)))
    return joined.select(
        *VALIDATOR_KEY,
        "name",
        coalesce("groups", array()).alias("groups"),
        tags.alias("tags"),
        coalesce("attributes", create_map()).alias("attributes"),
        coalesce("source", "listing.entity").alias("source"),
    )


def select_validator_entities(owners: DataFrame, validator_col: str) -> DataFrame:
    """Select each validator's ``entity``, aliasing the validator index to ``validator_col``."""
    return owners.select(
        NETWORK,
        col("validator_index").alias(validator_col),
        col("source").alias("entity"),
    )


def _validate_and_resolve_owners(
    inventory: DataFrame, entities: DataFrame
) -> DataFrame:
    warn_of_invalid_documents(inventory)
    return resolve_validator_owners(inventory, entities)


OWNERS = Model(
    Snapshot(
        "dim_node",
        {
            "validator_index": "bigint",
            "name": "string",
            "groups": "array<string>",
            "tags": "array<string>",
            "attributes": "map<string,string>",
            "source": "string",
        },
        ("validator_index",),
        keep_if_empty=True,
        cadence=0,
    ),
    _validate_and_resolve_owners,
    feeds.INVENTORY,
    feeds.ENTITIES,
)
MODELS = (OWNERS,)


def dim_node(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Materialize the validator ownership dimension.

    Missing or invalid inputs are logged and skipped. A network with no output rows keeps its
    existing ones, so a source outage does not erase ownership data. ``attributes`` is stored as
    a map and returned as entries sorted by key, since maps cannot be compared or sorted.
    """
    owners = refresh(OWNERS, spark, source_dir, **options)
    return owners.withColumn("attributes", map_entries("attributes"))
