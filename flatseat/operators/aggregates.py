"""Aggregation operators. All of them use partial (map-side) aggregation before the shuffle.

Operators that return arrays collect a whole group into one row, so their keys must identify
groups of bounded size, such as a single message.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flatseat.functions.arrays import ColumnOrName, as_column, make_struct, string_array
from flatseat.operators.columns import check_names, numbered_names, quoted, spread_array


class DomainTooLargeError(ValueError):
    """Raised when there are too many distinct values to pivot into columns."""


def collect_domain(df: DataFrame) -> list[Row]:
    """Fetches values that are to become columns, or raises beyond `spark.sql.pivotMaxValues`."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.orderBy(*map(quoted, df.columns)).take(max_values + 1)
    if len(rows) > max_values:
        raise DomainTooLargeError(
            f"{df.columns} has more than {max_values} distinct values; "
            "name the values to use or raise spark.sql.pivotMaxValues"
        )
    return rows


def distinct_values(df: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Return the distinct value combinations of the given columns, including nulls."""
    return df.select(*columns).distinct()


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the total number of rows as `row_count`."""
    return count_by_key(df, [])


def count_by_key(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return the number of rows per key as `row_count`."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def rollup(df: DataFrame, keys: Sequence[str], /, **measures: Column) -> DataFrame:
    """Compute subtotals for each prefix of `keys`; `level` is the number of grouping keys.

    Unlike Spark's rollup, empty input still yields a grand total row. Measures must ignore nulls.
    """
    placeholder = df.sparkSession.range(1).select(F.lit(True).alias("_blank"))
    level = (len(keys) - F.bit_count(F.grouping_id())).alias("level")
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return (
        df.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*keys)
        .agg(level, F.count_if(F.isnull("_blank")).alias("_rows"), *agg_exprs)
        .filter((F.col("_rows") > 0) | (F.col("level") == 0))
        .select("level", *keys, *measures)
    )


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    last: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first (or last) row by `order_by`. Null keys compare equal.

    Each task shuffles at most one row per key, so even a heavily skewed key sends its reducer
    only one row per upstream task.
    """
    agg_fn = F.max_by if last else F.min_by
    payload = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    deduped = df.groupBy(*map(quoted, keys)).agg(
        agg_fn(payload, F.struct(*order_by)).alias("_row")
    )
    return deduped.select(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def collect_values(
    df: DataFrame, keys: Sequence[str], value: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Collect each group's non-null values into an array sorted by `order_by`."""
    return df.groupBy(*keys).agg(_collect_sorted(value, order_by)["value"].alias(value))


def collect_flatten(
    df: DataFrame, keys: Sequence[str], array_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Concatenate each group's arrays in `order_by` order, skipping null arrays."""
    return collect_values(df, keys, array_col, order_by).withColumn(
        array_col, F.flatten(array_col)
    )


def pivot_lists(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: str,
    domain: Sequence[str] | None = None,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Pivot on `name` into array columns of each group's non-null values, keeping duplicates.

    Arrays are sorted by `order_by`, then by value; a name missing from a group yields an empty
    array. Without a `domain`, an extra Spark job discovers the non-null names, and any that collide
    with a key or a more frequent case variant get a numeric suffix.
    """
    domain, column_names = _pivot_columns(df, keys, name, domain, [""])
    arrays = F.transform(
        string_array(domain),
        lambda pivot_value: F.filter(
            "_entries", lambda entry: entry["name"] == pivot_value
        )["value"],
    )
    grouped = df.groupBy(*keys).agg(
        _collect_sorted(value, order_by, name=name).alias("_entries")
    )
    arrays_df = grouped.select(*keys, arrays.alias("_lists"))
    return spread_array(arrays_df, "_lists", column_names).drop("_lists")


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    flag: str,
    domain: Sequence[str] | None = None,
    suffixes: tuple[str, str] = ("_count", "_available"),
) -> DataFrame:
    """Pivot each category into two counts per group: all rows, and rows where `flag` is 1."""
    domain, column_names = _pivot_columns(df, keys, category, domain, suffixes)
    if not domain:
        return distinct_values(df, keys)
    # Pivot on the domain index to keep data values out of the generated column names.
    indexed = df.withColumn(
        "_place", F.array_position(string_array(domain), F.col(category))
    )
    pivoted = indexed.groupBy(*keys).pivot("_place", list(range(1, len(domain) + 1)))
    counts = pivoted.agg(F.count(F.lit(1)), F.sum(flag))
    zero_filled = (F.zeroifnull(quoted(name)).alias(name) for name in column_names)
    return counts.toDF(*keys, *column_names).select(*keys, *zero_filled)


def _collect_sorted(
    value: str, order_by: Sequence[ColumnOrName], **extra_fields: str
) -> Column:
    entry = make_struct(place=F.struct(*order_by), value=value, **extra_fields)
    return F.sort_array(F.collect_list(F.when(as_column(value).isNotNull(), entry)))


def _pivot_columns(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    domain: Sequence[str] | None,
    suffixes: Sequence[str],
) -> tuple[list[str], list[str]]:
    """Return the pivot values, given or inferred from the data, and their output column names."""
    if infer_domain := domain is None:
        counts = dict(collect_domain(count_by_key(df, [name]).dropna()))
        domain = sorted(
            counts, key=lambda value: (value.lower(), -counts[value], value)
        )
    column_names = [value + suffix for value in domain for suffix in suffixes]
    if infer_domain:
        column_names = numbered_names(column_names, taken=[*keys, ""])
    check_names([*keys, *column_names])
    return list(domain), column_names
