"""MEV block auctions: builder bids submitted to relays, and the blocks the relays delivered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count_distinct,
    desc,
    flatten,
    isnotnull,
    sort_array,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from slotlake.columns import NETWORK, SLOT, SLOT_KEY, SLOT_TIME, WEI, Columns, to_ddl
from slotlake.functions.clock import SLOT_MILLIS, floor_to
from slotlake.functions.digests import digest
from slotlake.functions.picks import sorted_set
from slotlake.models.blocks import BLOCK_STATUS, FINALIZED_BLOCK, LIVE_BLOCK
from slotlake.models.model import CrossSlotInput, KeyMatch, Model, refresh
from slotlake.operators.grouping import (
    repartition_by_slot,
    first_row,
    aggregate_per_slot,
)
from slotlake.operators.joins import salted_join
from slotlake.sources import feeds
from slotlake.storage.tables import DAILY, SlotSummary, SlotTable

BUCKET_MILLIS = 50
BLOCK_HASH_KEY = (NETWORK, "block_hash")

# Columns that uniquely identify a bid on a relay; duplicate rows match on all four.
BID_DEDUP_KEY = ("builder_pubkey", "block_hash", "timestamp_ms", "value")

DELIVERY_FIELDS = {
    "builder_pubkey": "string",
    "proposer_pubkey": "string",
    "proposer_fee_recipient": "string",
    "gas_limit": "bigint",
    "gas_used": "bigint",
}
DELIVERED_BLOCK_FIELDS = {
    **SLOT,
    "block_root": "string",
    "earliest_bid_date_time": "timestamp",
    "relay_names": "array<string>",
    "parent_hash": "string",
    "block_number": "bigint",
    "block_hash": "string",
    **DELIVERY_FIELDS,
    "value": WEI,
    "transaction_count": "bigint",
}


def earliest_bid_time() -> Column:
    """Return an aggregate expression for the timestamp of a group's earliest bid."""
    return _to_bid_timestamp(F.min("timestamp_ms"))


def _to_bid_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; 0, which relays use for unknown, becomes null."""
    return when(millis != 0, timestamp_millis(millis)).alias("earliest_bid_date_time")


def _bid_aggregates() -> list[Column]:
    return [F.min("timestamp_ms").alias("timestamp_ms"), F.max("value").alias("value")]


def payload_summaries(deliveries: DataFrame, bids: DataFrame) -> DataFrame:
    """Return the earliest bid time, highest bid value and any delivery details per payload hash."""
    delivery_details = struct(
        *DELIVERY_FIELDS, col("num_tx").alias("transaction_count")
    )
    delivered = deliveries.groupBy(*BLOCK_HASH_KEY).agg(
        sorted_set("relay_name").alias("relay_names"),
        F.min(delivery_details).alias("terms"),
    )
    return delivered.join(
        bids.groupBy(*BLOCK_HASH_KEY).agg(*_bid_aggregates()),
        list(BLOCK_HASH_KEY),
        "full",
    )


def merge_payload_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries of several ranges into one per hash; idempotent and order-independent."""
    relays = sort_array(array_distinct(flatten(collect_set("relay_names"))))
    return summaries.groupBy(*BLOCK_HASH_KEY).agg(
        relays.alias("relay_names"), F.min("terms").alias("terms"), *_bid_aggregates()
    )


def get_delivered_blocks(blocks: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return relay-delivered blocks with their relays, delivery details and bid summary."""
    delivered = summaries.filter(col("terms").isNotNull()).select(
        *BLOCK_HASH_KEY,
        "relay_names",
        "terms.*",
        _to_bid_timestamp(col("timestamp_ms")),
        when(col("value") != 0, col("value")).alias("value"),
    )
    payloads = blocks.withColumnsRenamed(
        {
            f"execution_payload_{c}": c
            for c in ("block_hash", "parent_hash", "block_number")
        }
    )
    return salted_join(
        payloads, delivered, BLOCK_HASH_KEY, ["slot", "block_root"], "inner"
    )


def count_bids_per_relay(bids: DataFrame) -> DataFrame:
    """Count distinct bids per slot and relay, including bids without a timestamp."""
    return _count_distinct_per_slot(bids, "relay_name", _hash_columns(BID_DEDUP_KEY))


def count_blocks_per_builder(bids: DataFrame) -> DataFrame:
    """Count distinct blocks submitted per slot and builder, regardless of relay or bid value."""
    block_digest = when(isnotnull("block_hash"), _hash_columns(["block_hash"]))
    return _count_distinct_per_slot(bids, "builder_pubkey", block_digest)


def _hash_columns(columns: Sequence[str]) -> Column:
    """Hash columns to 128 bits to reduce shuffle size; intended for comparison within one slot."""
    return struct(digest(columns, 0), digest(columns, 1))


def _count_distinct_per_slot(
    bids: DataFrame, key: str, distinct_expr: Column
) -> DataFrame:
    partitioned_bids = repartition_by_slot(bids.withColumn("counted", distinct_expr))
    return aggregate_per_slot(
        partitioned_bids, [key], count_distinct("counted").alias("bid_total")
    )


def get_highest_bids_per_bucket(bids: DataFrame) -> DataFrame:
    """Return each builder's highest bid per 50 ms bucket, within one slot either side of slot start.

    A block takes its bucket and value from its earliest bid; later bids do not change them.
    """
    offset = col("timestamp_ms") - unix_millis(SLOT_TIME)
    bids_in_range = bids.withColumn("offset", offset).filter(
        offset.between(-SLOT_MILLIS, SLOT_MILLIS - 1)
    )
    earliest_bid = F.max(struct((-col("offset")).alias("lead"), "value"))
    block_bids = aggregate_per_slot(
        repartition_by_slot(bids_in_range),
        ["builder_pubkey", "block_hash"],
        floor_to(F.min("offset"), BUCKET_MILLIS)
        .cast("int")
        .alias("chunk_slot_start_diff"),
        timestamp_millis(F.min("timestamp_ms")).alias("earliest_bid_date_time"),
        earliest_bid["value"].alias("value"),
        sorted_set("relay_name").alias("relay_names"),
    )
    return first_row(
        block_bids,
        [*SLOT_KEY, "builder_pubkey", "chunk_slot_start_diff"],
        [desc("value"), "earliest_bid_date_time", "block_hash"],
    )


# Relay traces can match blocks in any slot. This table lets each be read only once, on arrival.
PAYLOAD_SUMMARIES = Model(
    SlotSummary(
        "payload_summaries",
        {
            "block_hash": "string",
            "relay_names": "array<string>",
            "terms": f"struct<{to_ddl(DELIVERY_FIELDS | {'transaction_count': 'bigint'})}>",
            "timestamp_ms": "bigint",
            "value": WEI,
        },
        ("block_hash",),
        fold=merge_payload_summaries,
    ),
    payload_summaries,
    feeds.DELIVERIES,
    feeds.BIDS,
    helper=True,
)


def _build_delivery_model(
    name: str, blocks: Model, fields: Columns = DELIVERED_BLOCK_FIELDS
) -> Model:
    hash_match = KeyMatch(
        "block_hash",
        tuple(PAYLOAD_SUMMARIES.feeds),
        blocks,
        "execution_payload_block_hash",
    )
    table = SlotTable(name, fields, ("block_root",))
    return Model(
        table,
        get_delivered_blocks,
        blocks,
        CrossSlotInput(PAYLOAD_SUMMARIES, match=hash_match),
    )


LIVE_DELIVERY = _build_delivery_model("fct_block_mev_head", LIVE_BLOCK)
FINALIZED_DELIVERY = _build_delivery_model("int_block_mev_canonical", FINALIZED_BLOCK)
DELIVERY_STATUS = _build_delivery_model(
    "fct_block_mev", BLOCK_STATUS, DELIVERED_BLOCK_FIELDS | {"status": "string"}
)
RELAY_BID_COUNT = Model(
    SlotTable(
        "fct_mev_bid_count_by_relay",
        SLOT | {"relay_name": "string", "bid_total": "bigint"},
        ("relay_name",),
    ),
    count_bids_per_relay,
    feeds.BIDS,
)
BUILDER_BID_COUNT = Model(
    SlotTable(
        "fct_mev_bid_count_by_builder",
        SLOT | {"builder_pubkey": "string", "bid_total": "bigint"},
        ("builder_pubkey",),
        DAILY,
    ),
    count_blocks_per_builder,
    feeds.BIDS,
)
HIGHEST_BID_PER_BUCKET = Model(
    SlotTable(
        "fct_mev_bid_highest_value_by_builder_chunked_50ms",
        {
            **SLOT,
            "chunk_slot_start_diff": "int",
            "earliest_bid_date_time": "timestamp",
            "relay_names": "array<string>",
            "block_hash": "string",
            "builder_pubkey": "string",
            "value": WEI,
        },
        ("chunk_slot_start_diff", "builder_pubkey"),
        DAILY,
        in_slot_ranges=True,
    ),
    get_highest_bids_per_bucket,
    feeds.BIDS,
)
MODELS = (
    HIGHEST_BID_PER_BUCKET,
    RELAY_BID_COUNT,
    BUILDER_BID_COUNT,
    LIVE_DELIVERY,
    FINALIZED_DELIVERY,
    DELIVERY_STATUS,
)


def fct_block_mev_head(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write the live blocks delivered by relays, with their bid summaries."""
    return refresh(LIVE_DELIVERY, spark, source_dir, **options)


def int_block_mev_canonical(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write the finalized blocks delivered by relays, with their bid summaries."""
    return refresh(FINALIZED_DELIVERY, spark, source_dir, **options)


def fct_block_mev(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Write delivered blocks up to the finality watermark, marked ``canonical`` or ``orphaned``."""
    return refresh(DELIVERY_STATUS, spark, source_dir, **options)


def fct_mev_bid_count_by_relay(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write the number of distinct bids each relay received per slot."""
    return refresh(RELAY_BID_COUNT, spark, source_dir, **options)


def fct_mev_bid_count_by_builder(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write the number of distinct blocks each builder submitted per slot."""
    return refresh(BUILDER_BID_COUNT, spark, source_dir, **options)


def fct_mev_bid_highest_value_by_builder_chunked_50ms(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Write each builder's highest bid per 50 ms bucket around the start of every slot."""
    return refresh(HIGHEST_BID_PER_BUCKET, spark, source_dir, **options)
