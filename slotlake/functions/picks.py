"""Deterministic aggregates that select one value per group regardless of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sort_array, when

from slotlake.columns import SLOT_TIME_COLUMNS


def slot_time_aggregates() -> list[Column]:
    """Aggregate a slot's timestamps and epoch; grouping by them could duplicate the slot."""
    return [expr(f"min({name}) AS {name}") for name in SLOT_TIME_COLUMNS]


def ordered_value(column: str, order_by: str) -> Column:
    """Return a (sort key, value) struct, or null for a null value so ``min``/``max`` skip it."""
    return expr(_ordered_value_sql(column, order_by))


def first_non_null(column: str, order_by: str) -> Column:
    """Return the non-null value with the lowest ``order_by``, using the smallest on ties."""
    return expr(f"min({_ordered_value_sql(column, order_by)}).{column} AS {column}")


def last_non_null(column: str, order_by: str) -> Column:
    """Return the non-null value with the highest ``order_by``, using the largest on ties."""
    return expr(f"max({_ordered_value_sql(column, order_by)}).{column} AS {column}")


def min_block_root() -> Column:
    """Return the lowest non-empty ``block_root``, to represent a slot with competing blocks."""
    return F.min(when(col("block_root") != "", col("block_root"))).alias("block_root")


def sorted_set(column: str) -> Column:
    """Collect distinct values, ascending. Only for low-cardinality columns such as relay names."""
    return sort_array(collect_set(column))


def _ordered_value_sql(column: str, order_by: str) -> str:
    return f"IF({column} IS NULL, NULL, struct({order_by}, {column}))"
