"""Data quality checks for row loss and fan-out during flattening. Each returns a small table."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.functions.arrays import (
    ColumnOrName,
    count_where,
    first_element,
    make_struct,
)
from flatseat.functions.scalars import total

_NULL_LIST = -1


def row_funnel(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count the rows at each stage by summing how many each input row would produce.

    No stage is materialised, so the whole funnel takes one pass.
    """
    stage_counts = [
        make_struct(
            stage_no=F.lit(stage_no), stage=F.lit(stage), row_count=total(row_count)
        )
        for stage_no, (stage, row_count) in enumerate(stages.items(), start=1)
    ]
    return df.agg(F.array(*stage_counts).alias("stages")).select(F.inline("stages"))


def key_audit(df: DataFrame, candidate_keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Report uniqueness and null counts for each named candidate key.

    Key comparison is null-safe. All candidates are checked in a single scan.
    """
    columns = list(
        dict.fromkeys(column for key in candidate_keys.values() for column in key)
    )
    key_structs = [
        make_struct(
            key_name=F.lit(name),
            has_null=_any_null(key),
            **{
                column: F.when(F.lit(column in key), F.col(column))
                for column in columns
            },
        )
        for name, key in candidate_keys.items()
    ]
    key_counts = (
        df.select(F.inline(F.array(*key_structs)))
        .groupBy("key_name", "has_null", *columns)
        .count()
    )
    row_count = F.col("count")
    return _summarise(
        key_counts,
        "key_name",
        candidate_keys,
        row_count=total(row_count),
        distinct_keys=F.count(row_count),
        repeated_keys=F.count_if(row_count > 1),
        null_key_rows=total(F.when(F.col("has_null"), row_count)),
        max_rows=F.coalesce(F.max(row_count), F.lit(0)),
    )


def join_audit(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report an inner join's size, unmatched rows and fan-out from key counts, without joining."""
    combined = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    key_counts = combined.groupBy(*keys).agg(
        F.count_if("_left").alias("_lefts"),
        F.count_if(~F.col("_left")).alias("_rights"),
    )
    left_count = F.col("_lefts")
    right_count = F.col("_rights")
    pair_count = F.when(_any_null(keys), 0).otherwise(left_count * right_count)
    return key_counts.agg(
        total(left_count).alias("left_rows"),
        total(right_count).alias("right_rows"),
        total(pair_count).alias("joined_rows"),
        total(F.when(pair_count == 0, left_count)).alias("left_unmatched"),
        total(F.when(pair_count == 0, right_count)).alias("right_unmatched"),
        F.coalesce(F.max(pair_count), F.lit(0)).alias("max_pairs"),
    )


def missing_children(df: DataFrame, arrays: Mapping[str, ColumnOrName]) -> DataFrame:
    """For each named array, count parents, children, and parents that unnesting would drop.

    Each value in `arrays` is an array of arrays, holding one child array per parent in the row.
    """
    lengths = {
        name: F.transform(
            nested,
            lambda children: F.coalesce(F.array_size(children), F.lit(_NULL_LIST)),
        )
        for name, nested in arrays.items()
    }
    length = F.col("item")
    return _summarise(
        _explode_named_lists(df, lengths),
        "list_name",
        arrays,
        parents=F.count(length),
        null_lists=F.count_if(length == _NULL_LIST),
        empty_lists=F.count_if(length == 0),
        children=total(F.when(length > 0, length)),
    )


def first_element_loss(df: DataFrame, arrays: Mapping[str, ColumnOrName]) -> DataFrame:
    """For each named array, count elements lost by keeping only the first, and how many differ.

    Each value in `arrays` is an array of string arrays, holding one array per parent in the row.
    """
    length = F.array_size("item")
    differing_count = count_where(
        "item", lambda value: ~value.eqNullSafe(first_element("item"))
    )
    return _summarise(
        _explode_named_lists(df, arrays).select(
            "list_name", length.alias("n"), differing_count.alias("others")
        ),
        "list_name",
        arrays,
        lists=F.count_if(F.col("n") > 0),
        long_lists=F.count_if(F.col("n") > 1),
        dropped=total(F.when(F.col("n") > 1, F.col("n") - 1)),
        differing=total("others"),
    )


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(operator.or_, map(F.isnull, columns))


def _explode_named_lists(
    df: DataFrame, arrays: Mapping[str, ColumnOrName]
) -> DataFrame:
    named_arrays = [
        make_struct(list_name=F.lit(name), items=items)
        for name, items in arrays.items()
    ]
    unpivoted = df.select(F.inline(F.array(*named_arrays)))
    return unpivoted.select("list_name", F.explode("items").alias("item"))


def _summarise(
    df: DataFrame, label_col: str, labels: Iterable[str], /, **measures: Column
) -> DataFrame:
    """Aggregate by label, adding an all-null row per label so that empty groups report zeros."""
    placeholders = df.sparkSession.tvf.explode(F.lit(list(labels))).toDF(label_col)
    return (
        df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(label_col)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
