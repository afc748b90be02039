"""Array utilities that Spark lacks, built on its higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    log2,
    reverse,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; lambdas re-evaluate captured columns."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine`` in O(log n) passes."""

    def combine_at_offset(acc: Column, offset: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < offset, value).otherwise(
                combine(get(acc, i - offset), value)
            ),
        )

    return let(
        values, lambda bound: aggregate(_powers_of_two(bound), bound, combine_at_offset)
    )


def count_up_to(sorted_values: Column, limit: Column) -> Column:
    """Count the elements of an ascending array that are at most ``limit``, by binary search."""
    return aggregate(
        reverse(_powers_of_two(sorted_values)),
        lit(0),
        lambda count, step: when(
            try_element_at(sorted_values, count + step) <= limit, count + step
        ).otherwise(count),
    )


def _powers_of_two(array: Column) -> Column:
    max_exponent = log2(size(array) + 1.5).cast("int")
    return transform(
        sequence(lit(0), max_exponent), lambda n: F.pow(2.0, n).cast("int")
    )
