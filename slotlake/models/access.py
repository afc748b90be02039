"""First and last access of each account and storage key.

Every aggregation here can be reapplied to its own output, so merging block ranges into the stored
tables is idempotent and order-independent. The merge step does not normalize addresses, so that
address filters can be pushed down to the stored files.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, struct

from slotlake.columns import NETWORK
from slotlake.models.model import Model, refresh
from slotlake.operators.grouping import move_network_last
from slotlake.sources import feeds
from slotlake.storage.tables import AccumulatedTable

ACCOUNT_KEY = (NETWORK, "address")
STORAGE_KEY = (NETWORK, "address", "slot_key")

POSITION_COLUMNS = {"transaction_index": "bigint", "internal_index": "bigint"}
ACCESS_ORDER = ("block_number", *POSITION_COLUMNS, "value")

# A first access's version is 2^32 - 1 minus its block number, so the earliest one ranks highest.
MAX_VERSION = 4_294_967_295

_ACCOUNT_COLUMNS = {"address": "string", "block_number": "bigint"}
_STORAGE_COLUMNS = {
    "address": "string",
    "slot_key": "string",
    "block_number": "bigint",
    "value": "string",
}


def normalize_account_accesses(accesses: DataFrame) -> DataFrame:
    """Lowercase addresses, since the feeds write some of them in mixed case."""
    return accesses.withColumn("address", lower("address"))


def normalize_storage_accesses(accesses: DataFrame) -> DataFrame:
    """Drop accesses with a null storage key or value, and lowercase addresses."""
    has_key_and_value = col("slot_key").isNotNull() & col("value").isNotNull()
    return normalize_account_accesses(accesses.filter(has_key_and_value))


def first_account_access(accesses: DataFrame) -> DataFrame:
    """Return the first block in which each account was accessed."""
    return _first_per_account(normalize_account_accesses(accesses))


def last_account_access(accesses: DataFrame) -> DataFrame:
    """Return the last block in which each account was accessed."""
    return _last_per_account(normalize_account_accesses(accesses))


def first_storage_access(accesses: DataFrame) -> DataFrame:
    """Return each storage key's earliest read or write, by block and then position in the block."""
    return _first_per_key(normalize_storage_accesses(accesses))


def last_storage_access(accesses: DataFrame) -> DataFrame:
    """Return each storage key's latest read or write; a zero value does not delete the key."""
    return _last_per_key(normalize_storage_accesses(accesses))


def account_lifetimes(accesses: DataFrame) -> DataFrame:
    """Return one row per account with the block numbers of its first and last access."""
    block_number = col("block_number")
    spans = normalize_account_accesses(accesses).withColumns(
        {"first_block_number": block_number, "last_block_number": block_number}
    )
    return _merge_lifetimes(spans)


def _merge_lifetimes(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*ACCOUNT_KEY).agg(
        F.min("first_block_number").alias("first_block_number"),
        F.max("last_block_number").alias("last_block_number"),
    )


def _first_per_account(accesses: DataFrame) -> DataFrame:
    first_accesses = accesses.groupBy(*ACCOUNT_KEY).agg(
        F.min("block_number").alias("block_number")
    )
    return _with_version(first_accesses)


def _last_per_account(accesses: DataFrame) -> DataFrame:
    return accesses.groupBy(*ACCOUNT_KEY).agg(
        F.max("block_number").alias("block_number")
    )


def _first_per_key(accesses: DataFrame) -> DataFrame:
    return _with_version(_aggregate_storage_accesses(accesses, F.min))


def _last_per_key(accesses: DataFrame) -> DataFrame:
    return _aggregate_storage_accesses(accesses, F.max)


def _aggregate_storage_accesses(
    accesses: DataFrame, agg_func: Callable[..., Column]
) -> DataFrame:
    # Aggregate block_number separately so queries that don't select the value avoid the sort.
    selected_access = agg_func(struct(*ACCESS_ORDER))
    return accesses.groupBy(*move_network_last(STORAGE_KEY)).agg(
        agg_func("block_number").alias("block_number"),
        *(selected_access[name].alias(name) for name in (*POSITION_COLUMNS, "value")),
    )


def _with_version(first_accesses: DataFrame) -> DataFrame:
    return first_accesses.withColumn("version", MAX_VERSION - col("block_number"))


ACCOUNT_ACCESS_RANGE = AccumulatedTable(
    "address_access",
    {
        "address": "string",
        "first_block_number": "bigint",
        "last_block_number": "bigint",
    },
    ("address",),
    fold=_merge_lifetimes,
)

FIRST_ACCOUNT_ACCESS = Model(
    AccumulatedTable(
        "int_address_first_access",
        _ACCOUNT_COLUMNS | {"version": "bigint"},
        ("address",),
        fold=_first_per_account,
    ),
    first_account_access,
    feeds.ACCOUNT_ACCESSES,
)
LAST_ACCOUNT_ACCESS = Model(
    AccumulatedTable(
        "int_address_last_access",
        _ACCOUNT_COLUMNS,
        ("address",),
        fold=_last_per_account,
    ),
    last_account_access,
    feeds.ACCOUNT_ACCESSES,
)
FIRST_STORAGE_ACCESS = Model(
    AccumulatedTable(
        "int_address_storage_slot_first_access",
        _STORAGE_COLUMNS | {"version": "bigint"},
        ("address", "slot_key"),
        fold=_first_per_key,
        tie_breakers=POSITION_COLUMNS,
    ),
    first_storage_access,
    feeds.STORAGE_ACCESSES,
)
LAST_STORAGE_ACCESS = Model(
    AccumulatedTable(
        "int_address_storage_slot_last_access",
        _STORAGE_COLUMNS,
        ("address", "slot_key"),
        fold=_last_per_key,
        tie_breakers=POSITION_COLUMNS,
    ),
    last_storage_access,
    feeds.STORAGE_ACCESSES,
)
MODELS = (
    FIRST_ACCOUNT_ACCESS,
    LAST_ACCOUNT_ACCESS,
    FIRST_STORAGE_ACCESS,
    LAST_STORAGE_ACCESS,
)


def int_address_first_access(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Merge a block range into the table of each account's first access."""
    return refresh(FIRST_ACCOUNT_ACCESS, spark, source_dir, **options)


def int_address_last_access(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Merge a block range into the table of each account's last access."""
    return refresh(LAST_ACCOUNT_ACCESS, spark, source_dir, **options)


def int_address_storage_slot_first_access(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Merge a block range into the table of each storage key's first access block and value."""
    return refresh(FIRST_STORAGE_ACCESS, spark, source_dir, **options)


def int_address_storage_slot_last_access(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Merge a block range into the table of each storage key's last access block and value."""
    return refresh(LAST_STORAGE_ACCESS, spark, source_dir, **options)
