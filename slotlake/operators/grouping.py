"""Per-key aggregation, ranking and deduplication.

These operators reduce each group map-side, before the shuffle: aggregates use partial aggregation
and rank filters use Spark's window group limit. When groups are too small to benefit, or several
reductions are chained, :func:`repartition_by_slot` lets them share a single shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    first,
    isnull,
    rank,
    struct,
)

from slotlake.columns import NETWORK, SLOT_TIME_COLUMNS, SLOT_KEY, UPDATED, VOTER
from slotlake.functions.digests import digest
from slotlake.functions.picks import first_non_null, slot_time_aggregates


def move_network_last(key: Sequence[Column | str]) -> list[Column | str]:
    """Move the network column to the end of the key to speed up sorting.

    Spark compares a prefix of the first sort column before comparing full rows, and nearly all
    rows have the same network.
    """
    return sorted(key, key=lambda column: isinstance(column, str) and column == NETWORK)


def repartition_by_slot(
    rows: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by slot so that later grouping within a slot needs no further shuffle.

    Rows in a slot share timestamps and roots, so co-locating them also compresses much better
    than partitioning by a longer key.
    """
    return rows.repartitionByRange(
        *([num_partitions] if num_partitions else []), *SLOT_KEY
    )


def compute_num_partitions(rows: DataFrame, rows_per_partition: int) -> int:
    """Count the rows and return the partition count for the target size, at least one per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(rows.count() / rows_per_partition))


def sorted_aggregate(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate strings or structs by key, for which Spark uses sort-based aggregation."""
    rows, sort_cols = prepare_sort_keys(rows, key)
    return rows.groupBy(*sort_cols).agg(*aggregates).drop("_prefix")


def prepare_sort_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame and the most efficient sort columns for ``key``.

    Operations that use these columns share one sort. A slot has tens of thousands of votes, so
    slot and voter are packed into a single integer sort prefix when the key includes both.
    """
    if not {"slot", VOTER} <= set(key):
        return rows, move_network_last(key)
    if "_prefix" not in rows.columns:
        rows = rows.withColumn("_prefix", expr(f"shiftleft(slot, 32) ^ {VOTER}"))
    return rows, ["_prefix", *key]


def aggregate_per_slot(
    rows: DataFrame, key: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate by network, slot and ``key``, preserving the slot's timestamps and epoch."""
    return rows.groupBy(*move_network_last([*SLOT_KEY, *key])).agg(
        *slot_time_aggregates(), *aggregates
    )


def min_by_per_slot(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    detail_cols: Sequence[str] = (),
) -> DataFrame:
    """Group like :func:`aggregate_per_slot` and return the minimum row's ``order_by`` columns.

    Each of ``detail_cols`` takes its first non-null value in that order. Rows are ranked up front
    so that each of these aggregates stores a single rank instead of a copy of the sort columns.
    """
    key = [*SLOT_KEY, *key]
    if detail_cols:
        rows, partition_cols = prepare_sort_keys(rows, key)
        rows = rows.withColumn(
            "_place",
            rank().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
    aggregates = [
        F.min(struct(*order_by)).alias("_lowest"),
        *(first_non_null(c, "_place") for c in detail_cols),
    ]
    aggregated = sorted_aggregate(rows, key, *slot_time_aggregates(), *aggregates)
    return aggregated.select("*", "_lowest.*").drop("_lowest")


def filter_min_rows(
    rows: DataFrame, key: Sequence[str], order_by: str, shared: Sequence[str]
) -> DataFrame:
    """Keep all rows with the minimum ``order_by`` value per slot, ``key`` and ``shared``.

    ``shared`` lists wide columns with low cardinality within a slot. These and the slot's time
    columns are dictionary-encoded, so their values are shuffled once per slot. Each row holds only
    their hash, which is compared only within its slot. The result is partitioned by
    :func:`repartition_by_slot`.
    """
    shared = [*SLOT_TIME_COLUMNS, *shared]
    shared_hash = digest(shared).alias("_code")
    window = Window.partitionBy(*move_network_last([*key, *SLOT_KEY, "_code"])).orderBy(
        order_by
    )
    ranked = (
        rows.select("*", shared_hash)
        .drop(*shared)
        .withColumn("_place", rank().over(window))
    )
    distinct_values = rows.select(*SLOT_KEY, *shared).distinct()
    combined = union_by_name(
        ranked.filter("_place = 1").drop("_place"),
        distinct_values.select(
            *SLOT_KEY, shared_hash, struct(*shared).alias("_values")
        ),
    )
    shared_values = first("_values", ignorenulls=True).over(
        Window.partitionBy("_code", *SLOT_KEY)
    )
    decoded = (
        repartition_by_slot(combined)
        .withColumn("_found", shared_values)
        .filter(isnull("_values"))
    )
    return decoded.select("*", "_found.*").select(*rows.columns)


def get_top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(
        Window.partitionBy(*move_network_last(key)).orderBy(*order_by)
    )
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_row(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row per key, including any null values."""
    return get_top_n_per_key(rows, key, order_by, 1, "_place").drop("_place")


def get_latest_records(
    rows: DataFrame, key: Sequence[str], ties: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record per key, using ``ties`` as tiebreakers (ascending, nulls last)."""
    return first_row(rows, key, [desc(UPDATED), *map(asc_nulls_last, ties)])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(*dfs[:mid]).unionByName(
        union_by_name(*dfs[mid:]), allowMissingColumns=True
    )
