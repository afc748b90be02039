"""Exact integer percentiles, computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from slotlake.operators.scans import with_running_aggregate


def compute_exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles per group, with one output column per entry in ``percentiles``.

    Uses the nearest-rank method: the p-th percentile of n values is the value at ascending rank
    ``ceil(n * p / 100)``. Ranks come from a cumulative count over a histogram of the values.
    """
    histogram = rows.groupBy(*group_cols, value_col).agg(count("*").alias("_count"))
    cumulative_histogram = with_running_aggregate(
        histogram,
        F.sum,
        col("_count"),
        "_below",
        group=group_cols,
        position=value_col,
        overall="_all",
    )
    cumulative_count = coalesce("_below", lit(0)) + col("_count")
    aggregates = [
        F.min(
            when(cumulative_count * 100 >= col("_all") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_histogram.groupBy(*group_cols).agg(*aggregates)
