"""Interval operations on a progress ledger: one row per inclusive range a table has processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from slotlake.columns import NETWORK, UPDATED
from slotlake.functions.clock import floor_to
from slotlake.operators.grouping import union_by_name
from slotlake.operators.joins import sort_merge_join
from slotlake.operators.scans import with_running_aggregate

TABLE_KEY = (NETWORK, "table_name")


def get_latest_ranges(ledger: DataFrame) -> DataFrame:
    """Return the latest version of each range (the longest on ties), with its ``end_position``."""
    latest = F.max(struct(UPDATED, "interval_size"))
    return (
        ledger.groupBy("start_position", *TABLE_KEY)
        .agg(
            latest["interval_size"].alias("interval_size"),
            latest[UPDATED].alias(UPDATED),
        )
        .withColumn("end_position", col("start_position") + col("interval_size"))
    )


def compute_coverage_bounds(ledger: DataFrame) -> DataFrame:
    """Return each table's minimum start and maximum end position, ignoring any gaps."""
    return (
        get_latest_ranges(ledger)
        .groupBy(*TABLE_KEY)
        .agg(
            F.min("start_position").alias("min_position"),
            F.max("end_position").alias("max_position"),
            count("*").alias("range_count"),
        )
    )


def find_coverage_gaps(ledger: DataFrame) -> DataFrame:
    """Return the gaps between each table's ranges. Both gap bounds are exclusive."""
    return (
        _with_previous_max_end(ledger)
        .filter(col("start_position") > col("reach"))
        .select(
            *TABLE_KEY,
            col("reach").alias("gap_start"),
            col("start_position").alias("gap_end"),
            (col("start_position") - col("reach")).alias("gap_size"),
        )
    )


def merge_overlapping_ranges(ledger: DataFrame) -> DataFrame:
    """Merge ranges that overlap or share an endpoint; ``merged_ranges`` counts the input ranges."""
    start = col("start_position")
    island_start = when(col("reach").isNull() | (start > col("reach")), start)
    ranges = with_running_aggregate(
        _with_previous_max_end(ledger),
        F.max,
        island_start,
        "opened_earlier",
        group=TABLE_KEY,
        position="start_position",
    )
    return (
        ranges.withColumn("start_position", coalesce(island_start, "opened_earlier"))
        .groupBy(*TABLE_KEY, "start_position")
        .agg(
            (F.max("end_position") - start).alias("interval_size"),
            count("*").alias("merged_ranges"),
        )
    )


def find_uncovered_points(
    points: DataFrame, ledger: DataFrame, table_name: str
) -> DataFrame:
    """Return the points whose ``position`` is outside all of the table's ranges for their network.

    Adds ``reach``, the maximum end of the preceding ranges, which identifies the point's gap. A
    sweep over the sorted union of points and ranges avoids a pairwise comparison.
    """
    ranges = _get_valid_ranges(ledger.filter(col("table_name") == table_name)).select(
        NETWORK, col("start_position").alias("position"), "end_position"
    )
    with_max_end = with_running_aggregate(
        union_by_name(points, ranges),
        F.max,
        col("end_position"),
        "reach",
        group=[NETWORK],
        position="position",
        ties=[asc_nulls_last("end_position")],
    )
    is_uncovered = col("reach").isNull() | (col("position") > col("reach"))
    return with_max_end.filter(col("end_position").isNull() & is_uncovered).drop(
        "end_position"
    )


def join_points_to_ranges(
    points: DataFrame, ledger: DataFrame, bin_size: int = 512
) -> DataFrame:
    """Join each point to every range of its network and table that contains its ``position``.

    Ranges are exploded into bins of ``bin_size`` positions. This turns the range join into an
    equi-join that compares each point only with the ranges overlapping its bin.
    """
    bins = sequence(floor_to("start_position", bin_size), "end_position", lit(bin_size))
    binned_ranges = _get_valid_ranges(ledger).withColumn("_cell", explode(bins))
    binned_points = points.withColumn("_cell", floor_to("position", bin_size))
    return (
        sort_merge_join(binned_points, binned_ranges, ["_cell", *TABLE_KEY], "inner")
        .filter(col("position").between(col("start_position"), col("end_position")))
        .drop("_cell")
    )


def _get_valid_ranges(ledger: DataFrame) -> DataFrame:
    return get_latest_ranges(ledger).filter(col("interval_size") >= 0)


def _with_previous_max_end(ledger: DataFrame) -> DataFrame:
    """Add ``reach``, the maximum end position of all ranges that start earlier."""
    return with_running_aggregate(
        _get_valid_ranges(ledger),
        F.max,
        col("end_position"),
        "reach",
        group=TABLE_KEY,
        position="start_position",
    )
