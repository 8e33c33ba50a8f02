"""Null-safe array expressions. A null array is treated as having no elements and never raises."""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name or dotted path to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    pairs = ((F.lit(name), value) for name, value in fields.items())
    return F.named_struct(*chain.from_iterable(pairs))


def string_array(values: Sequence[str]) -> Column:
    """Build a string array literal, which may be empty."""
    return F.lit(list(values)).cast("array<string>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive value would
    otherwise be recomputed for every element that references it.
    """
    return first_element(F.transform(F.array(value), lambda bound: func(bound)))


def first_element(array: ColumnOrName) -> Column:
    """Return the first element, or null if there is none."""
    return F.get(array, 0)


def or_empty(array: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def array_length(array: ColumnOrName) -> Column:
    """Return the number of elements, including nulls."""
    return F.coalesce(F.array_size(array), F.lit(0))


def array_sum(array: ColumnOrName) -> Column:
    """Return the bigint sum of the non-null integers in an array, or 0 if there are none."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(or_empty(array), zero, lambda acc, x: acc + F.coalesce(x, zero))


def count_equal(array: ColumnOrName, value: Column | str | int) -> Column:
    """Count the elements equal to a non-null value."""
    return array_length(array) - array_length(F.array_remove(array, value))


def count_where(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy a predicate."""
    return array_length(F.filter(array, predicate))


def distinct_non_null(array: ColumnOrName) -> Column:
    """Return the distinct non-null elements in order of first appearance."""
    return F.array_compact(F.array_distinct(array))


def zip_arrays(**arrays: ColumnOrName) -> Column:
    """Zip arrays into structs with the given field names, padding shorter arrays with null."""
    return F.arrays_zip(
        *(or_empty(array).alias(name) for name, array in arrays.items())
    )


def concat_lists(lists: ColumnOrName) -> Column:
    """Flatten an array of arrays, skipping the null inner arrays that make `flatten` return null."""
    return F.flatten(F.array_compact(lists))


def flat_map(array: ColumnOrName, func: Callable[..., Column]) -> Column:
    """Apply `func(element)` or `func(element, index)` to each element and flatten the results."""
    return concat_lists(F.transform(array, func))


def flatten_nested(array: ColumnOrName, *fields: str) -> Column:
    """Flatten a path of nested array fields into one array, preserving source order."""
    elements = as_column(array)
    for field in fields:
        elements = concat_lists(elements[field])
    return elements
