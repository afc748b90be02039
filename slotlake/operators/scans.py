"""Running aggregates, rolling windows and row numbers over groups too large for one task.

A standard window function sends each group to a single task. These operators split a group into
buckets, process the buckets in parallel, and exchange only one summary row per bucket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from slotlake.functions.clock import floor_to
from slotlake.operators.grouping import move_network_last, union_by_name
from slotlake.session import materialize

BUCKET_SIZE = 65_536

# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33


def with_running_aggregate(
    rows: DataFrame,
    fold: Callable[[Column | str], Column],
    value: Column,
    name: str,
    *,
    group: Sequence[str],
    position: str,
    ties: Sequence[Column | str] = (),
    overall: str | None = None,
    stretch: int = BUCKET_SIZE,
) -> DataFrame:
    """Add column ``name``, the aggregate of ``value`` over the preceding rows in each group.

    The result is null for a group's first row. ``fold`` is the aggregate function: ``sum``,
    ``min`` or ``max``. ``overall`` optionally names a column for the whole group's aggregate.
    Rows are ordered by the integer ``position``, then by ``ties``. Pre-aggregate so that few rows
    share a position: the rows a task holds per group then stay within a small multiple of the
    bucket size ``stretch``, regardless of group size.
    """
    bucketed = rows.withColumns(
        {"_stretch": floor_to(position, stretch), "_value": value}
    )
    group_window = Window.partitionBy(*move_network_last(group))
    bucket_window = Window.partitionBy(
        *move_network_last([*group, "_stretch"])
    ).orderBy(desc_nulls_last("_carried"), position, *ties)
    preceding = (Window.unboundedPreceding, -1)

    # Prepend a seed row to each bucket with the aggregates of earlier buckets and the whole group.
    seed_cols = {
        "_value": fold("_value").over(
            group_window.orderBy("_stretch").rowsBetween(*preceding)
        ),
        "_overall": fold("_value").over(group_window),
        "_carried": lit(True),
    }
    bucket_aggregates = bucketed.groupBy(*group, "_stretch").agg(
        fold("_value").alias("_value")
    )
    output_cols = {name: fold("_value").over(bucket_window.rowsBetween(*preceding))}
    if overall:
        output_cols[overall] = first("_overall").over(
            bucket_window.rowsBetween(*preceding)
        )
    return (
        union_by_name(bucketed, bucket_aggregates.withColumns(seed_cols))
        .withColumns(output_cols)
        .filter(col("_carried").isNull())
        .drop("_stretch", *seed_cols)
    )


def with_rolling_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, Column],
    *,
    group: Sequence[str],
    position: Column,
    length: int,
) -> DataFrame:
    """Add aggregates over a rolling window of ``length`` integer positions ending at each row.

    Each row is also replicated into the next bucket of ``length`` positions, so every window can
    be evaluated within a single bucket.
    """
    source_bucket = floor_to("_position", length)
    window = (
        Window.partitionBy(*group, "_stretch")
        .orderBy("_position")
        .rangeBetween(1 - length, 0)
    )
    return (
        rows.withColumn("_position", position.cast("bigint"))
        .withColumn("_stretch", explode(array(source_bucket, source_bucket + length)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(col("_stretch") == source_bucket)
        .drop("_position", "_stretch")
    )


def with_ordered_ids(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add unique ids that increase with ``order_by`` and are consecutive within each partition.

    Range partition bounds are sampled, so the result is materialized to keep the ids stable.
    ``order_by`` must have no ties, so that a retried task assigns the same ids.
    """
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(ordered.withColumn(name, monotonically_increasing_id()))


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, using a distributed sort on ``order_by``."""
    indexed = with_ordered_ids(rows, [*group, *order_by], "_id").withColumn(
        "_part", shiftright("_id", _ROW_BITS)
    )
    partition_stats = indexed.groupBy(*group, "_part").agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_row_number = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_part"))
    offsets = partition_stats.select(
        *group, "_part", (last_row_number - col("_last_id")).alias("_shift")
    )
    # Broadcast the offsets: they have one row per group and partition, regardless of input size.
    return (
        indexed.join(broadcast(offsets), [*group, "_part"])
        .withColumn(name, col("_id") + col("_shift"))
        .select(*rows.columns, name)
    )
