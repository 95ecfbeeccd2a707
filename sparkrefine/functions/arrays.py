"""Expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    expr,
    flatten,
    get,
    lit,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Spark re-evaluates an expression inside a lambda for every array element. Binding it first keeps the
    cost linear in the document length.
    """
    return get(transform(array(value), body), 0)


def prevent_recomputation(column_name: str) -> Column:
    """Wrap an expensive array column so that ``explode`` or ``inline`` does not compute it twice.

    For a bare column reference, Spark infers a filter on its size and repeats the whole computation in that filter.
    """
    return flatten(array(column_name))


def or_empty(values: Column) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(values, array())


def element_count(values: Column) -> Column:
    """Return the array's length, or 0 if it is null."""
    return coalesce(array_size(values), lit(0))


def distinct_text(values: Column, separator: str = ",") -> Column:
    """Join the distinct non-null elements into a string in first-seen order. Returns '' for a null array."""
    return coalesce(
        array_join(array_distinct(values.cast("array<string>")), separator), lit("")
    )


def distinct_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Apply ``key`` to each element and return the distinct results, excluding null and ''."""
    return array_distinct(
        F.filter(transform(or_empty(values), key), lambda value: value != "")
    )


def start_offsets(lengths: Column) -> Column:
    """Return the start offset of each consecutive segment, i.e. the exclusive prefix sum of ``lengths``.

    A fold would copy its growing accumulator at every step, which is quadratic. This uses a Hillis-Steele scan
    with strides 1, 2, 4, ... instead, which runs in O(n log n).
    """

    def scan_step(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    def exclusive_scan(values: Column) -> Column:
        strides = expr(f"array({', '.join(str(1 << bit) for bit in range(31))})")
        ends = aggregate(
            F.filter(strides, lambda stride: stride < array_size(values)),
            values,
            scan_step,
        )
        return zip_with(ends, values, lambda end, length: end - length)

    return let(lengths, exclusive_scan)
