"""State growth and expiry metrics, where state expires after a year without access."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
)

from slotlake.columns import NETWORK, SLOT_TIME
from slotlake.functions.clock import DAY, floor_to, seconds_before
from slotlake.models.access import (
    ACCOUNT_KEY,
    FIRST_ACCOUNT_ACCESS,
    FIRST_STORAGE_ACCESS,
    LAST_ACCOUNT_ACCESS,
    LAST_STORAGE_ACCESS,
)
from slotlake.models.model import Model, refresh
from slotlake.operators.grouping import union_by_name, get_top_n_per_key
from slotlake.operators.joins import join_network_aggregates
from slotlake.sources import feeds
from slotlake.storage.tables import Snapshot

EXPIRY_DAYS = 365
BLOCKS_PER_BUCKET = 10_000
TOP_CONTRACTS = 100

BUCKET_START = "chunk_start_block_number"


def with_expiry(
    last_accesses: DataFrame, blocks: DataFrame, days: int = EXPIRY_DAYS
) -> DataFrame:
    """Add an ``expired`` flag: whether the last access predates the last ``days`` of blocks.

    Age is measured from the network's latest finalized block, not wall-clock time. If a network
    has no finalized blocks, nothing expires.
    """
    latest_slot_times = blocks.groupBy(NETWORK).agg(F.max(SLOT_TIME).alias("newest"))
    cutoffs = (
        join_network_aggregates(blocks, latest_slot_times)
        .filter(col(SLOT_TIME) >= seconds_before("newest", days * DAY))
        .groupBy(NETWORK)
        .agg(F.min("execution_payload_block_number").alias("cutoff"))
    )
    is_expired = coalesce(col("block_number") < col("cutoff"), lit(False))
    return join_network_aggregates(last_accesses, cutoffs).withColumn(
        "expired", is_expired
    )


def count_accounts_per_bucket(
    first_accesses: DataFrame, last_accesses: DataFrame
) -> DataFrame:
    """Count the accounts first and last accessed in each block bucket."""
    return _count_per_bucket(
        first_accessed_accounts=first_accesses, last_accessed_accounts=last_accesses
    )


def count_storage_keys_per_bucket(
    first_accesses: DataFrame, last_accesses: DataFrame
) -> DataFrame:
    """Count the storage keys first and last accessed in each block bucket."""
    return _count_per_bucket(
        first_accessed_slots=first_accesses, last_accessed_slots=last_accesses
    )


def compute_account_totals(
    last_accesses: DataFrame,
    creations: DataFrame,
    blocks: DataFrame,
    days: int = EXPIRY_DAYS,
) -> DataFrame:
    """Count total and expired accounts and contracts per network.

    The contract total counts distinct addresses case-sensitively.
    """
    contracts = creations.groupBy(NETWORK, lower("address").alias("account")).agg(
        count_distinct("address").alias("spellings")
    )
    accounts = with_expiry(last_accesses, blocks, days).join(
        contracts.withColumnRenamed("account", "address"), list(ACCOUNT_KEY), "left"
    )
    return accounts.groupBy(NETWORK).agg(
        count("*").alias("total_accounts"),
        count_if("expired").alias("expired_accounts"),
        coalesce(F.sum("spellings"), lit(0)).alias("total_contract_accounts"),
        count_if(col("expired") & col("spellings").isNotNull()).alias(
            "expired_contracts"
        ),
    )


def compute_storage_totals(
    last_accesses: DataFrame, blocks: DataFrame, days: int = EXPIRY_DAYS
) -> DataFrame:
    """Count total and expired storage keys per network."""
    return (
        with_expiry(last_accesses, blocks, days)
        .groupBy(NETWORK)
        .agg(
            count("*").alias("total_storage_slots"),
            count_if("expired").alias("expired_storage_slots"),
        )
    )


def rank_contracts_by_storage_keys(last_accesses: DataFrame) -> DataFrame:
    """Return the top contracts by storage key count, breaking ties by lowest address."""
    return _rank_contracts(last_accesses, "total_storage_slots")


def rank_contracts_by_expired_keys(
    last_accesses: DataFrame, blocks: DataFrame, days: int = EXPIRY_DAYS
) -> DataFrame:
    """Return the top contracts by expired storage key count, breaking ties by lowest address."""
    expired_keys = with_expiry(last_accesses, blocks, days).filter("expired")
    return _rank_contracts(expired_keys, "expired_slots")


def _count_per_bucket(**named_dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per 10,000-block bucket, in a column named after its keyword."""
    bucket = floor_to("block_number", BLOCKS_PER_BUCKET).alias(BUCKET_START)
    tagged_dfs = [
        df.select(NETWORK, bucket, lit(1).alias(name)) for name, df in named_dfs.items()
    ]
    counts = [count(name).alias(name) for name in named_dfs]
    return union_by_name(*tagged_dfs).groupBy(NETWORK, BUCKET_START).agg(*counts)


def _rank_contracts(storage_keys: DataFrame, count_col: str) -> DataFrame:
    key_counts = storage_keys.groupBy(
        NETWORK, col("address").alias("contract_address")
    ).agg(count("*").alias(count_col))
    order_by = [desc(count_col), "contract_address"]
    ranked = get_top_n_per_key(key_counts, [NETWORK], order_by, TOP_CONTRACTS, "rank")
    return ranked.withColumn("rank", col("rank").cast("bigint"))


def _count_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


_RANK_FIELDS = {"rank": "bigint", "contract_address": "string"}

ACCOUNT_ACCESS_COUNTS = Model(
    Snapshot(
        "fct_address_access_chunked_10000",
        _count_fields(
            BUCKET_START, "first_accessed_accounts", "last_accessed_accounts"
        ),
        (BUCKET_START,),
    ),
    count_accounts_per_bucket,
    FIRST_ACCOUNT_ACCESS,
    LAST_ACCOUNT_ACCESS,
)
STORAGE_ACCESS_COUNTS = Model(
    Snapshot(
        "fct_address_storage_slot_chunked_10000",
        _count_fields(BUCKET_START, "first_accessed_slots", "last_accessed_slots"),
        (BUCKET_START,),
    ),
    count_storage_keys_per_bucket,
    FIRST_STORAGE_ACCESS,
    LAST_STORAGE_ACCESS,
)
ACCOUNT_TOTALS = Model(
    Snapshot(
        "fct_address_access_total",
        _count_fields(
            "total_accounts",
            "expired_accounts",
            "total_contract_accounts",
            "expired_contracts",
        ),
    ),
    compute_account_totals,
    LAST_ACCOUNT_ACCESS,
    feeds.CONTRACT_CREATIONS,
    feeds.FINALIZED_BLOCKS,
)
STORAGE_TOTALS = Model(
    Snapshot(
        "fct_address_storage_slot_total",
        _count_fields("total_storage_slots", "expired_storage_slots"),
    ),
    compute_storage_totals,
    LAST_STORAGE_ACCESS,
    feeds.FINALIZED_BLOCKS,
)
LARGEST_CONTRACTS = Model(
    Snapshot(
        "fct_address_storage_slot_top_100_by_contract",
        _RANK_FIELDS | _count_fields("total_storage_slots"),
        ("rank",),
    ),
    rank_contracts_by_storage_keys,
    LAST_STORAGE_ACCESS,
)
MOST_EXPIRED_CONTRACTS = Model(
    Snapshot(
        "fct_address_storage_slot_expired_top_100_by_contract",
        _RANK_FIELDS | _count_fields("expired_slots"),
        ("rank",),
    ),
    rank_contracts_by_expired_keys,
    LAST_STORAGE_ACCESS,
    feeds.FINALIZED_BLOCKS,
)
MODELS = (
    ACCOUNT_ACCESS_COUNTS,
    STORAGE_ACCESS_COUNTS,
    ACCOUNT_TOTALS,
    STORAGE_TOTALS,
    LARGEST_CONTRACTS,
    MOST_EXPIRED_CONTRACTS,
)


def fct_address_access_chunked_10000(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize first- and last-accessed account counts per 10,000-block bucket."""
    return refresh(ACCOUNT_ACCESS_COUNTS, spark, source_dir, **options)


def fct_address_storage_slot_chunked_10000(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize first- and last-accessed storage key counts per 10,000-block bucket."""
    return refresh(STORAGE_ACCESS_COUNTS, spark, source_dir, **options)


def fct_address_access_total(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize total and expired account and contract counts per network."""
    return refresh(ACCOUNT_TOTALS, spark, source_dir, **options)


def fct_address_storage_slot_total(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize total and expired storage key counts per network."""
    return refresh(STORAGE_TOTALS, spark, source_dir, **options)


def fct_address_storage_slot_top_100_by_contract(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize each network's top 100 contracts by storage key count."""
    return refresh(LARGEST_CONTRACTS, spark, source_dir, **options)


def fct_address_storage_slot_expired_top_100_by_contract(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Materialize each network's top 100 contracts by expired storage key count."""
    return refresh(MOST_EXPIRED_CONTRACTS, spark, source_dir, **options)
