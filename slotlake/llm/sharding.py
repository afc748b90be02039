"""Build size-balanced shards that never split a group, using minimax contiguous partitioning.

Groups are ordered by a seeded hash, which also randomizes the corpus order, and given cumulative
offsets. Binary search with a greedy feasibility check then finds the minimum capacity at which they
fit in the requested number of shards. It is all DataFrame code; only the boundaries are collected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exists,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from slotlake.llm.arrays import count_up_to, let
from slotlake.llm.frames import (
    unique_column_name,
    scratch_tables,
    text_or_empty,
    with_struct_fields,
)
from slotlake.session import materialize
from slotlake.storage.files import escape_glob

ROW_OVERHEAD_BYTES = 16

# The search splits the offset range into pages of this size and reads only those near a boundary.
PAGE_SIZE = 256 * 1024


@dataclass(frozen=True)
class ShardBoundaries:
    """The size of the largest shard and the start offset of each shard."""

    capacity: int
    starts: list[int]


def stored_bytes() -> Column:
    """Return the text's UTF-8 byte length (zero if null) plus a fixed per-row overhead."""
    return octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 within each shard).

    Rows with the same ``group`` get adjacent slots in one shard; nulls form a group of their own.
    The boundaries minimize the largest shard for the given group order. ``size`` defaults to
    :func:`stored_bytes`; nulls and values below 1 count as 1. Duplicate rows and rows with a null
    id each get a slot. Shards are empty only if groups are too few or too large to fill them all.
    Empty input returns no rows. The result does not depend on the partitioning.

    To mitigate skew, each group is split into subgroups by the leading bits of its id hashes. There
    are at most two per shuffle partition, which spreads even a third of all rows across the tasks.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    low_bits = 64 - int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()
    size = stored_bytes() if size is None else greatest(size.cast("bigint"), lit(1))
    id_hash = xxhash64(lit(seed), "doc_id")
    key_col = unique_column_name(docs, "key")
    assignment_col = unique_column_name(docs, "place")
    salted_key = struct(
        xxhash64(lit(seed), group).alias("group"),
        shiftright(id_hash, low_bits).alias("piece"),
    )
    # Match the key's read-back type so the join needs no cast and the window reuses its shuffle.
    keyed = docs.withColumns(
        {key_col: salted_key.cast("struct<group: bigint, piece: bigint>"), "size": size}
    )

    with scratch_tables(spark) as store:
        subgroups = keyed.groupBy(col(key_col).alias("key")).agg(
            count("*").alias("rows"), F.sum("size").alias("size")
        )
        offsets = materialize(_with_offsets(store(subgroups), low_bits))
        groups = offsets.groupBy("key.group").agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("size")).alias("end"),
        )
        boundaries = find_minimax_boundaries(store(groups.drop("group")), n_shards)

    sharded = offsets.withColumn(
        "shard", count_up_to(_long_array_literal(boundaries.starts), col("start")) - 1
    )
    shard_first_rows = sharded.groupBy("shard").agg(
        F.min("first_row").alias("shard_row")
    )
    assignments = sharded.join(broadcast(shard_first_rows), "shard").select(
        col("key").alias(key_col),
        struct("shard", (col("first_row") - col("shard_row")).alias("slot")).alias(
            assignment_col
        ),
    )
    index_in_subgroup = (
        row_number().over(Window.partitionBy(key_col).orderBy(id_hash, "doc_id")) - 1
    )
    result = col(assignment_col).withField(
        "slot", col(assignment_col)["slot"] + index_in_subgroup
    )
    return with_struct_fields(keyed.join(assignments, key_col), result).drop(
        key_col, assignment_col
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one ``shard=N`` directory per shard, and return each shard's ``rows`` and ``size``.

    Reading a directory's files in name order yields its rows in slot order. Large shards are
    written by multiple tasks. The path must not already exist.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(
        escape_glob(path)
    )
    return written.groupBy("shard").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )


def find_minimax_boundaries(
    groups: DataFrame, n_shards: int, page_size: int = PAGE_SIZE
) -> ShardBoundaries:
    """Find minimum-capacity boundaries for contiguous groups with ``start`` and ``end`` offsets.

    The search loads only the groups on a few pages and allows boundaries anywhere outside them.
    This relaxation can only lower the capacity, so once all boundaries fall on edges of loaded
    groups they are globally optimal. Until then, the pages around unverified boundaries are added.
    Task memory therefore scales with the number of shards, not the number of groups.
    """
    total_size, max_group_size = groups.agg(
        F.max("end"), F.max(col("end") - col("start"))
    ).first()
    if total_size is None:
        return ShardBoundaries(0, [0] * n_shards)
    edges = [
        sort_array(collect_list(edge)).alias(f"{edge}s") for edge in ("start", "end")
    ]
    pages: set[int] = set()
    unverified = [total_size * shard // n_shards for shard in range(n_shards)]
    while unverified:
        pages |= {
            boundary // page_size + step
            for boundary in unverified
            for step in (-1, 0, 1)
        }
        capacity, starts, unverified = (
            groups.filter(_overlaps_pages(sorted(pages), page_size))
            .agg(*edges)
            .withColumn("capacity", _min_capacity(total_size, max_group_size, n_shards))
            .withColumn("cuts", _balanced_boundaries(total_size, n_shards))
            .select("capacity", "cuts", array_except("cuts", concat("starts", "ends")))
            .first()
        )
    return ShardBoundaries(capacity, starts)


def _with_offsets(subgroups: DataFrame, low_bits: int) -> DataFrame:
    """Add each subgroup's ``start`` and ``first_row`` using prefix sums over hash-range buckets."""

    def exclusive_prefix_sum(column: str, window) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    subgroups = subgroups.withColumn("stretch", shiftright("key.group", low_bits - 3))
    # There are at most 16 buckets per shuffle partition, regardless of the row count.
    bucket_totals = subgroups.groupBy("stretch").agg(
        F.sum("rows").alias("rows"), F.sum("size").alias("size")
    )
    bucket_offsets = bucket_totals.select(
        "stretch",
        exclusive_prefix_sum("rows", Window.orderBy("stretch")).alias("rows_before"),
        exclusive_prefix_sum("size", Window.orderBy("stretch")).alias("size_before"),
    )
    bucket_window = Window.partitionBy("stretch").orderBy("key.group", "key.piece")
    return subgroups.join(broadcast(bucket_offsets), "stretch").select(
        "key",
        "size",
        (col("size_before") + exclusive_prefix_sum("size", bucket_window)).alias(
            "start"
        ),
        (col("rows_before") + exclusive_prefix_sum("rows", bucket_window)).alias(
            "first_row"
        ),
    )


def _long_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _overlaps_pages(pages: list[int], page_size: int) -> Column:
    first_page = expr(f"start DIV {page_size}")
    last_page = expr(f"end DIV {page_size}")
    overlaps_any = exists(
        _long_array_literal(pages), lambda page: page.between(first_page, last_page)
    )
    return when(first_page == last_page, first_page.isin(pages)).otherwise(overlaps_any)


def _snap(position: Column, choose_edge) -> Column:
    """Snap a position inside a loaded group to the edge selected by ``choose_edge``."""

    def snap_offset(offset: Column, index: Column) -> Column:
        start = get("starts", index)
        end = get("ends", index)
        return when(
            (start < offset) & (offset < end), choose_edge(offset, start, end)
        ).otherwise(offset)

    return let(
        position,
        lambda offset: let(
            count_up_to(col("starts"), offset) - 1,
            lambda index: snap_offset(offset, index),
        ),
    )


def _snap_to_start(position: Column) -> Column:
    return _snap(position, lambda offset, start, end: start)


def _snap_to_end(position: Column) -> Column:
    return _snap(position, lambda offset, start, end: end)


def _snap_to_nearest(position: Column) -> Column:
    return _snap(
        position,
        lambda offset, start, end: when(offset - start < end - offset, start).otherwise(
            end
        ),
    )


def _iterate(n_iterations: int, initial: Column, step) -> Column:
    return aggregate(
        array_repeat(lit(0), n_iterations), initial, lambda state, _: step(state)
    )


def _min_capacity(total_size: int, max_group_size: int, n_shards: int) -> Column:
    """Binary search for the minimum capacity at which greedily filled shards hold every group."""
    avg_shard_size = -(-total_size // n_shards)

    def narrow_bounds(bounds: Column) -> Column:
        mid = shiftright(bounds[0] + bounds[1], 1)
        end_offset = _iterate(
            n_shards,
            lit(0).cast("bigint"),
            lambda boundary: _snap_to_start(boundary + mid),
        )
        return when(end_offset >= total_size, array(bounds[0], mid)).otherwise(
            array(mid + 1, bounds[1])
        )

    return _iterate(
        max_group_size.bit_length(),
        _long_array_literal(
            [max(avg_shard_size, max_group_size), avg_shard_size + max_group_size]
        ),
        narrow_bounds,
    )[1]


def _balanced_boundaries(total_size: int, n_shards: int) -> Column:
    """Return the shard start offsets for the computed ``capacity``.

    Filling each shard to capacity would leave the last ones underfilled. Instead, each boundary
    targets an equal share of the remaining size, clamped between the earliest offset from which
    the rest still fits and the latest that the capacity allows.
    """
    capacity = col("capacity")

    def append_boundary(boundaries: Column, min_start: Column) -> Column:
        previous = element_at(boundaries, -1)
        n_remaining = n_shards + 1 - F.size(boundaries)
        target = greatest(
            _snap_to_nearest(previous + floor((total_size - previous) / n_remaining)),
            _snap_to_end(previous + 1),
        )
        boundary = greatest(
            min_start,
            least(target, _snap_to_start(previous + capacity), lit(total_size)),
        )
        return concat(boundaries, array(boundary))

    min_starts = _iterate(
        n_shards - 1,
        _long_array_literal([total_size]),
        lambda boundaries: concat(
            array(_snap_to_end(boundaries[0] - capacity)), boundaries
        ),
    )
    return aggregate(
        F.slice(min_starts, 1, n_shards - 1), _long_array_literal([0]), append_boundary
    )
