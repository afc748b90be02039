"""Slot and address lookups across the warehouse tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, get, lit

from slotlake.columns import NETWORK, SLOT_KEY
from slotlake.models import access, auctions, blobs, correctness, propagation, proposers
from slotlake.models.model import Model
from slotlake.operators.grouping import move_network_last, union_by_name
from slotlake.operators.joins import salted_join
from slotlake.plans.build import build_absent
from slotlake.scope import Range, Scope
from slotlake.serving.slot_times import slot_times
from slotlake.sources.reader import Sources
from slotlake.storage.warehouse import Warehouse

_OUTCOME_COLUMNS = ("proposer_validator_index", "block_root", "status")
_VOTE_COUNT_COLUMNS = ("votes_max", "votes_head", "votes_other")

# The columns that each model contributes to a slot lookup.
_SLOT_COLUMNS_BY_MODEL = {
    proposers.SLOT_OUTCOME: _OUTCOME_COLUMNS,
    proposers.PROPOSER_ENTITY: ("entity",),
    correctness.FINALIZED_VOTE_COUNT: _VOTE_COUNT_COLUMNS,
    blobs.BLOB_COUNT_STATUS: ("struct(block_root, blob_count) AS blobs",),
    auctions.DELIVERY_STATUS: ("struct(block_root, relay_names, value) AS sale",),
    propagation.FIRST_BLOCK_SIGHTING: (propagation.SEEN_DELAY, "1 AS sighting"),
    auctions.RELAY_BID_COUNT: ("bid_total",),
}


def lookup_slots(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    network: str | None = None,
    slots: Iterable[int] | None = None,
) -> DataFrame:
    """Return one row per slot with its proposer, outcome, votes, blobs, auction and propagation.

    Defaults to all slots. Blob and payload delivery fields come from the block in the slot's
    outcome and are null until the slot is finalized. Missing warehouse tables are built first.
    Only partitions that can contain the requested slots are read.
    """
    warehouse, scope = Warehouse(spark, warehouse_dir), Scope.of(networks=network)
    build_absent(Sources(spark, source_dir), warehouse, list(_SLOT_COLUMNS_BY_MODEL))
    slot_filter = lit(True)
    if slots is not None:
        slots = list(slots)
        networks = warehouse.networks(
            [model.table for model in _SLOT_COLUMNS_BY_MODEL], scope
        )
        scope = slot_times(
            warehouse, Scope(Range(None, slot, slot) for slot in slots), networks
        )
        slot_filter = col("slot").isin(slots)
    model_dfs = [
        warehouse.read(model.table, scope)
        .filter(slot_filter)
        .selectExpr(*SLOT_KEY, *columns)
        for model, columns in _SLOT_COLUMNS_BY_MODEL.items()
    ]

    def get_outcome_block_field(candidates_col: str, name: str) -> Column:
        matches = F.filter(
            candidates_col,
            lambda candidate: candidate["block_root"] == col("block_root"),
        )
        return get(matches, 0)[name].alias(name)

    scalar_cols = (*_OUTCOME_COLUMNS, "entity", *_VOTE_COUNT_COLUMNS)
    return (
        union_by_name(*model_dfs)
        .groupBy(*move_network_last(SLOT_KEY))
        .agg(
            *(F.max(name).alias(name) for name in scalar_cols),
            *(collect_list(name).alias(name) for name in ("blobs", "sale")),
            F.min(propagation.SEEN_DELAY).alias("first_seen_ms"),
            count("sighting").alias("sentry_count"),
            coalesce(F.sum("bid_total"), lit(0)).alias("bid_total"),
        )
        .select(
            *SLOT_KEY,
            *scalar_cols,
            get_outcome_block_field("blobs", "blob_count"),
            get_outcome_block_field("sale", "relay_names"),
            get_outcome_block_field("sale", "value"),
            "first_seen_ms",
            "sentry_count",
            "bid_total",
        )
    )


def lookup_addresses(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    network: str | None = None,
    addresses: Iterable[str] | None = None,
) -> DataFrame:
    """Return the first and last access of each account and each of its storage keys.

    Defaults to all accounts. Addresses are case-insensitive. An account without storage has one
    row with a null key. Missing warehouse tables are built first. Their files are sorted by
    address, and the address filter is pushed down to the scan.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    scope = Scope.of(networks=network)
    build_absent(Sources(spark, source_dir), warehouse, access.MODELS)
    address_filter = lit(True)
    if addresses is not None:
        address_filter = col("address").isin([address.lower() for address in addresses])

    def read_model(model: Model, **aliases: str) -> DataFrame:
        columns = (col(old).alias(new) for new, old in aliases.items())
        return (
            warehouse.read(model.table, scope)
            .filter(address_filter)
            .select(*model.table.key, *columns)
        )

    accounts_df = read_model(
        access.FIRST_ACCOUNT_ACCESS, account_first_block="block_number"
    ).join(
        read_model(access.LAST_ACCOUNT_ACCESS, account_last_block="block_number"),
        move_network_last(access.ACCOUNT_KEY),
    )
    first_access_df = read_model(
        access.FIRST_STORAGE_ACCESS,
        first_block_number="block_number",
        first_value="value",
    )
    last_access_df = read_model(
        access.LAST_STORAGE_ACCESS, last_block_number="block_number", last_value="value"
    )
    storage_df = first_access_df.join(
        last_access_df, move_network_last(access.STORAGE_KEY)
    )

    # Salt the join to handle skew: one contract may hold a tenth of all storage keys.
    with_storage_df = salted_join(
        storage_df, accounts_df, access.ACCOUNT_KEY, ["slot_key"], "inner", salts=2
    )
    contracts_df = first_access_df.select(*access.ACCOUNT_KEY).distinct()
    without_storage_df = accounts_df.join(
        contracts_df, move_network_last(access.ACCOUNT_KEY), "left_anti"
    )
    return union_by_name(with_storage_df, without_storage_df).select(
        NETWORK,
        "address",
        "slot_key",
        "account_first_block",
        "account_last_block",
        "first_block_number",
        "first_value",
        "last_block_number",
        "last_value",
    )
