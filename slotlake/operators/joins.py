"""Skew-resistant joins that never broadcast based on size estimates."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)

from slotlake.columns import NETWORK
from slotlake.functions.digests import digest
from slotlake.operators.grouping import move_network_last, union_by_name

NUM_SALTS = 8
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
MAX_DICTIONARY_SIZE = 50_000
MAX_REPEATED_KEYS = 1_000_000


def join_network_aggregates(
    rows: DataFrame, network_aggregates: DataFrame
) -> DataFrame:
    """Left-join per-network aggregates. One row per network bounds the broadcast size."""
    return rows.join(broadcast(network_aggregates), NETWORK, "left")


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join on salted keys to a dimension that has one row per key but grows with the data.

    Rows are salted with a hash of ``salt_by`` and the dimension is replicated for every salt.
    This also gives each side its own shuffle, which adaptive query execution (AQE) needs to split
    a partition that is still skewed, or to broadcast a dimension that turns out to be small.
    """
    salt_col = "_salt"
    while salt_col in map(str.lower, rows.columns):
        salt_col += "_"
    # Null join keys never match, so those rows can use the full hash to spread across partitions.
    salt_hash = F.hash(*salt_by)
    has_null_key = reduce(or_, map(isnull, on))
    salted = rows.withColumn(
        salt_col, when(has_null_key, salt_hash).otherwise(pmod(salt_hash, salts))
    )
    replicated = dimension.withColumn(
        salt_col, explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted.join(replicated, [*move_network_last(on), salt_col], how).drop(
        salt_col
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    regroup: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Eagerly measure the dimension and broadcast it if it fits, else use :func:`salted_join`.

    AQE often learns the size only after shuffling ``rows``. When ``rows`` is thousands of times
    larger than the dimension, evaluating the dimension an extra time is much cheaper.
    ``regroup`` is applied only after a salted join, to restore the partitioning.
    """
    row_bytes = octet_length(struct("*").cast("string")) + 8 * len(dimension.columns)
    dimension_bytes = dimension.select(F.sum(row_bytes)).first()[0] or 0
    if dimension_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(dimension), move_network_last(on), how)
    return regroup(salted_join(rows, dimension, on, salt_by, how))


def filter_with_dictionary_encoding(
    rows: DataFrame,
    columns: Sequence[str],
    filter_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``filter_func`` with ``columns`` temporarily dictionary-encoded as a single hash.

    Intended for wide, low-cardinality columns, which ``filter_func`` must not read. Encoding is
    skipped if the dictionary is too large to broadcast or contains a hash collision.
    """
    dictionary = rows.select(*columns).distinct().withColumn("_coded", digest(columns))
    collected = dictionary.limit(MAX_DICTIONARY_SIZE + 1).toArrow()
    can_broadcast = (
        0 < len(collected) <= MAX_DICTIONARY_SIZE
        and collected.nbytes <= MAX_BROADCAST_BYTES
    )
    if not can_broadcast or len(collected["_coded"].unique()) < len(collected):
        return filter_func(rows)
    lookup = broadcast(rows.sparkSession.createDataFrame(collected, dictionary.schema))
    filtered = filter_func(rows.withColumn("_coded", digest(columns)).drop(*columns))
    return filtered.join(lookup, "_coded", "left").select(*rows.columns)


def merge_duplicates(
    rows: DataFrame, key: Sequence[str], fold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge rows with duplicate keys using ``fold``, which must be a no-op for unique keys.

    Duplicates are detected by shuffling key hashes, and only those rows are passed to ``fold``; a
    hash collision only causes extra work. Falls back to ``fold(rows)`` if there are too many
    duplicate keys to broadcast.
    """
    hashed = rows.withColumn("_key", digest(key))
    duplicate_keys = hashed.groupBy("_key").count().filter("count > 1").select("_key")
    collected = duplicate_keys.limit(MAX_REPEATED_KEYS + 1).toArrow()
    if not len(collected):
        return rows
    if len(collected) > MAX_REPEATED_KEYS:
        return fold(rows)
    duplicate_keys = broadcast(rows.sparkSession.createDataFrame(collected))
    unique, duplicates = (
        hashed.join(duplicate_keys, "_key", how).drop("_key")
        for how in ("anti", "semi")
    )
    return union_by_name(unique, fold(duplicates))


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Force a sort-merge join between two large DataFrames.

    Spark estimates the size of an exploded array from its source file. Without the hint, automatic
    broadcasting could pick a side that is hundreds of times larger than estimated.
    """
    return left.join(right.hint("merge"), move_network_last(on), how)
