"""Streaming jobs that track the first and last access to accounts and storage keys.

Keys never expire, so state is stored in an accumulated table. Each micro-batch appends its own
first and last accesses, regardless of block age, without reading or rewriting the billions of
existing keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from slotlake.models.access import (
    ACCESS_ORDER,
    ACCOUNT_KEY,
    ACCOUNT_ACCESS_RANGE,
    STORAGE_KEY,
    account_lifetimes,
    normalize_storage_accesses,
)
from slotlake.operators.grouping import move_network_last
from slotlake.sources import feeds
from slotlake.sources.reader import Sources
from slotlake.storage.tables import AccumulatedTable
from slotlake.storage.warehouse import Warehouse
from slotlake.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    await_all,
    read_stream,
    start,
)

_ACCESS_TYPE = "struct<block_number:bigint,transaction_index:bigint,internal_index:bigint,value:string>"


def compute_storage_lifetimes(accesses_df: DataFrame) -> DataFrame:
    """Return each storage key's first and last access, with the values read or written."""
    access = struct(*ACCESS_ORDER)
    return _merge_lifetimes(
        normalize_storage_accesses(accesses_df).withColumns(
            {"first": access, "last": access}
        )
    )


def _merge_lifetimes(spans: DataFrame) -> DataFrame:
    first, last = F.min("first"), F.max("last")
    return spans.groupBy(*move_network_last(STORAGE_KEY)).agg(
        first["block_number"].alias("first_block_number"),
        first["value"].alias("first_access_value"),
        last["block_number"].alias("last_block_number"),
        last["value"].alias("last_access_value"),
        first.alias("first"),
        last.alias("last"),
    )


STORAGE_LIFETIME = AccumulatedTable(
    "storage_access",
    {
        "address": "string",
        "slot_key": "string",
        "first_block_number": "bigint",
        "first_access_value": "string",
        "last_block_number": "bigint",
        "last_access_value": "string",
    },
    ("address", "slot_key"),
    fold=_merge_lifetimes,
    # Break ties by position within the block when a block's rows span multiple batches.
    tie_breakers={"first": _ACCESS_TYPE, "last": _ACCESS_TYPE},
)


def accumulate_batches(
    sources: Sources,
    accesses_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    table: AccumulatedTable,
    warehouse: Warehouse,
    options: StreamOptions,
) -> DataFrame:
    """Apply ``aggregate_fn`` to each micro-batch, merge it into the table and return the table."""

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.store(table).write(aggregate_fn(batch_df))

    await_all(
        start(
            accesses_df,
            process_batch,
            warehouse,
            table.name,
            options,
            sources.check_streams,
        )
    )
    return warehouse.read(table)


def stream_address_access(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the first and last block in which each account was accessed."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    accesses_df = read_stream(sources, feeds.ACCOUNT_ACCESSES, options)
    projected_df = accesses_df.select(*ACCOUNT_KEY, "block_number")
    return accumulate_batches(
        sources,
        projected_df,
        account_lifetimes,
        ACCOUNT_ACCESS_RANGE,
        warehouse,
        options,
    )


def stream_storage_access(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each storage key's first and last access, including their values."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    accesses_df = read_stream(sources, feeds.STORAGE_ACCESSES, options)
    projected_df = accesses_df.select(*STORAGE_KEY, *ACCESS_ORDER)
    return accumulate_batches(
        sources,
        projected_df,
        compute_storage_lifetimes,
        STORAGE_LIFETIME,
        warehouse,
        options,
    )
