"""Null-aware hashing of multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, xxhash64


def null_bitmask(columns: Sequence[str]) -> Column:
    """Return a bitmask with one bit set for each null column."""
    return expr(
        " + ".join(f"IF(`{c}` IS NULL, {1 << i}L, 0L)" for i, c in enumerate(columns))
    )


def digest(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Combine different seeds for a wider hash."""
    # xxhash64 skips nulls, so include the bitmask to distinguish their positions.
    return xxhash64(lit(seed), null_bitmask(columns), *columns)
