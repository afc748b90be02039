"""The position ranges that each feed covers. An *extent* is a (first, last) pair of positions."""

import copy
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, width_bucket

from slotlake.columns import FEED, NETWORK
from slotlake.functions.clock import HOUR, floor_to
from slotlake.operators.grouping import union_by_name
from slotlake.scope import Range, Scope
from slotlake.session import create_literal_df
from slotlake.sources.feeds import Feeds
from slotlake.sources.reader import Sources
from slotlake.sources.schemas import SourceTable

FIRST, LAST = "first_position", "last_position"
EXTENT_KEY = (NETWORK, "source_table", FEED)
EXTENT_FIELDS = {
    "source_table": "string",
    FEED: "string",
    FIRST: "bigint",
    LAST: "bigint",
}

# Limits on the number of ranges used to cover sparse data. Merging ranges only adds positions,
# so these limits may cause extra reads but never drop rows.
MAX_COLLECTED_RANGES = 64
RANGES_PER_FILTER = 8


def as_extents(df: DataFrame, table: SourceTable) -> DataFrame:
    """Convert each row to a single-position extent."""
    position = table.axis.position()
    table_name = lit(table.name).alias("source_table")
    return df.select(
        NETWORK, table_name, FEED, position.alias(FIRST), position.alias(LAST)
    )


def merge_extents(
    extents_df: DataFrame, group_cols: Sequence[Column | str] = EXTENT_KEY
) -> DataFrame:
    """Merge each group's extents into a single covering extent."""
    return extents_df.groupBy(*group_cols).agg(
        F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST)
    )


def outline(extents_df: DataFrame, group_cols: Sequence[str] = EXTENT_KEY) -> DataFrame:
    """Merge each group's extents into a bounded number of buckets, preserving large gaps."""
    hourly_df = merge_extents(extents_df, [*group_cols, floor_to(FIRST, HOUR)])
    window = Window.partitionBy(*group_cols)
    start = F.min(FIRST).over(window)
    end = F.max(LAST).over(window) + 1
    bucketed_df = hourly_df.withColumn(
        "part", width_bucket(FIRST, start, end, MAX_COLLECTED_RANGES)
    )
    return merge_extents(bucketed_df, [*group_cols, "part"]).drop("part")


def compute_covering_scope(df: DataFrame, position: Column) -> Scope:
    """Return a scope that covers all rows with a few ranges per network, to prune later scans."""
    extents_df = df.select(
        NETWORK, position.alias(FIRST), position.alias(LAST)
    ).dropna()
    spans = (Range(*extent) for extent in outline(extents_df, [NETWORK]).collect())
    return Scope(spans).bridged(RANGES_PER_FILTER)


def feed_extents(
    sources: Sources, tables: Iterable[SourceTable], bucket_size: int | None = None
) -> DataFrame:
    """Compute each feed's extent, overall or per position bucket, scanning only three columns."""
    extent_dfs = [
        as_extents(sources.table(table), table) for table in tables if table.axis
    ]
    if not extent_dfs:
        return create_literal_df(
            sources.spark, [], {NETWORK: "string", **EXTENT_FIELDS}
        )
    return merge_extents(
        union_by_name(*extent_dfs),
        [*EXTENT_KEY, floor_to(FIRST, bucket_size)] if bucket_size else EXTENT_KEY,
    )


class FeedRanges:
    """Extents collected to the driver for planning: a few per feed, or one per day or range."""

    def __init__(self, extents_df: DataFrame):
        self._extents = extents_df.select(*EXTENT_KEY, FIRST, LAST).collect()

    def __or__(self, other: "FeedRanges") -> "FeedRanges":
        combined = copy.copy(self)
        combined._extents = self._extents + other._extents
        return combined

    def ends(self) -> dict[str, dict[str, int]]:
        """Return the last position of each feed, grouped by network."""
        last_positions = defaultdict(dict)
        for network, _, feed, _, last in self._extents:
            last_positions[network][feed] = max(
                last, last_positions[network].get(feed, last)
            )
        return last_positions

    def cells(self, bucket_size: int, *selections: Feeds) -> list[int]:
        """Return the selected feeds' range starts, floored to ``bucket_size``, distinct and sorted."""
        return sorted(
            {span.start - span.start % bucket_size for span in self.of(*selections)}
        )

    def of(self, *selections: Feeds) -> Scope:
        """Return the ranges in which any selected feed has rows."""
        return Scope(
            Range(network, first, last)
            for network, table, feed, first, last in self._extents
            if any(
                selection.table.name == table and selection.includes(feed)
                for selection in selections
            )
        )
