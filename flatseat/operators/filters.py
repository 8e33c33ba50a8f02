"""Row filters on columns or nested fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatseat.functions.arrays import ColumnOrName, as_column
from flatseat.functions.scalars import has_prefix_or_name
from flatseat.functions.scope import Match, in_scope


def filter_null(
    df: DataFrame, column: ColumnOrName, keep_null: bool = False
) -> DataFrame:
    """Keep rows where `column` is not null, or only the null rows if `keep_null` is set.

    An empty array is not treated as null.
    """
    value = as_column(column)
    return df.filter(value.isNull() if keep_null else value.isNotNull())


def filter_values(df: DataFrame, column: ColumnOrName, values: Sequence) -> DataFrame:
    """Keep rows where `column` equals one of the given literals."""
    return df.filter(as_column(column).isin(*values))


def filter_scope(
    df: DataFrame,
    global_flag: ColumnOrName,
    pairs: Sequence[tuple[ColumnOrName, ColumnOrName]],
    match: Match = "any",
) -> DataFrame:
    """Keep rows that fall within the scope of their reference, as defined by `in_scope`."""
    column_pairs = [
        (as_column(referenced), as_column(actual)) for referenced, actual in pairs
    ]
    return df.filter(in_scope(as_column(global_flag), column_pairs, match))


def filter_prefix_or_names(
    df: DataFrame, column: ColumnOrName, prefix: str, names: Sequence[str]
) -> DataFrame:
    """Keep rows where `column` starts with the literal `prefix` or is one of `names`."""
    return df.filter(has_prefix_or_name(column, prefix, names))


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Sample a fraction of the non-null keys, keeping all rows for each sampled key.

    Selection depends only on the key's seeded hash, so it is deterministic across runs and tables.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must be between 0 and 1, not {fraction}")
    key_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 32)
    return filter_null(df, key).filter(key_hash < round(fraction * 2**32))
