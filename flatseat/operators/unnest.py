"""Operators that explode arrays into rows without a shuffle.

All parent columns are preserved. A parent row whose array is null or empty is dropped unless
`outer` is set, in which case it produces one row with a null element.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatseat.functions.arrays import ColumnOrName, flatten_nested, zip_arrays


class Level(NamedTuple):
    """One level of a nested path: the array to explode and its index and element column names."""

    array: str
    index: str
    alias: str


def unnest(
    df: DataFrame, array: ColumnOrName, alias: str, outer: bool = False
) -> DataFrame:
    """Explode an array into one row per element."""
    explode_fn = F.explode_outer if outer else F.explode
    return df.select("*", explode_fn(array).alias(alias))


def unnest_fields(df: DataFrame, array: ColumnOrName, outer: bool = False) -> DataFrame:
    """Explode an array of structs into one row per struct, with its fields as columns."""
    inline_fn = F.inline_outer if outer else F.inline
    return df.select("*", inline_fn(array))


def unnest_indexed(
    df: DataFrame, array: ColumnOrName, index_col: str, alias: str, outer: bool = False
) -> DataFrame:
    """Explode an array into one row per element, with its 0-based index."""
    posexplode_fn = F.posexplode_outer if outer else F.posexplode
    return df.select("*", posexplode_fn(array).alias(index_col, alias))


def unnest_path(
    df: DataFrame, path: Mapping[str, str], outer: bool = False
) -> DataFrame:
    """Explode nested arrays one level at a time; `path` is {alias: array}."""
    prefix = ""
    for alias, array in path.items():
        df = unnest(df, prefix + array, alias, outer)
        prefix = f"{alias}."
    return df


def unnest_indexed_path(
    df: DataFrame, levels: Sequence[Level], outer: bool = False
) -> DataFrame:
    """Explode like `unnest_path`, adding each element's index within its parent at every level."""
    prefix = ""
    for array, index_col, alias in levels:
        df = unnest_indexed(df, prefix + array, index_col, alias, outer)
        prefix = f"{alias}."
    return df


def unnest_product(
    df: DataFrame, arrays: Mapping[str, ColumnOrName], outer: bool = False
) -> DataFrame:
    """Explode sibling arrays into their Cartesian product per row; `arrays` is {alias: array}."""
    for alias, array in arrays.items():
        df = unnest(df, array, alias, outer)
    return df


def unnest_deep(df: DataFrame, path: str, alias: str, outer: bool = False) -> DataFrame:
    """Explode nested arrays along a dotted path into one row per leaf, skipping null branches."""
    return unnest(df, flatten_nested(*path.split(".")), alias, outer)


def unnest_zip(
    df: DataFrame, arrays: Mapping[str, ColumnOrName], outer: bool = False
) -> DataFrame:
    """Zip and explode arrays into one row per index of the longest; `arrays` is {alias: array}."""
    return unnest_fields(df, zip_arrays(**arrays), outer)


def unnest_zip_indexed(
    df: DataFrame,
    arrays: Mapping[str, ColumnOrName],
    index_col: str,
    outer: bool = False,
) -> DataFrame:
    """Explode like `unnest_zip`, adding the index as a column."""
    zipped = unnest_indexed(df, zip_arrays(**arrays), index_col, "_zipped", outer)
    return zipped.select("*", "_zipped.*").drop("_zipped")
