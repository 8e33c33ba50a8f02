"""Tests for aggregate, join, ordered and quality operators, some using brute-force references."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from flatseat.operators import aggregates, joins, ordered, quality
from flatseat.operators.columns import NameClashError
from flatseat.operators.diff import diff_tables
from tests.support import get_physical_plan, collect_sorted_rows, setting


@pytest.fixture(scope="module")
def entries(spark):
    return spark.createDataFrame(
        [
            (1, 2, "a.b", "late", 1),
            (1, 1, "a.b", "soon", 0),
            (1, 3, "a.b", "late", 1),
            (1, 4, "c", None, 0),
            (1, 5, None, "nameless", 1),
            (None, 1, "c", "x", 1),
        ],
        "key int, place int, name string, value string, flag int",
    )


def test_pivot_lists_preserves_duplicates_and_order_and_skips_nulls(entries):
    pivoted_df = aggregates.pivot_lists(
        entries, ["key"], "name", "value", order_by=["place"]
    )
    assert pivoted_df.columns == ["key", "a.b", "c"]
    assert collect_sorted_rows(pivoted_df) == [
        (1, ["soon", "late", "late"], []),
        (None, [], ["x"]),
    ]
    unordered_df = aggregates.pivot_lists(entries, ["key"], "name", "value", ["a.b"])
    assert collect_sorted_rows(unordered_df) == [
        (1, ["late", "late", "soon"]),
        (None, []),
    ]


def test_pivot_counts_returns_zero_for_missing_categories(entries):
    pivoted_df = aggregates.pivot_counts(entries, ["key"], "name", "flag")
    assert pivoted_df.columns == [
        "key",
        "a.b_count",
        "a.b_available",
        "c_count",
        "c_available",
    ]
    assert collect_sorted_rows(pivoted_df) == [(1, 3, 2, 1, 0), (None, 0, 0, 1, 1)]


@pytest.mark.parametrize("pivot", [aggregates.pivot_lists, aggregates.pivot_counts])
def test_pivots_accept_empty_value_list_and_reject_name_collisions(entries, pivot):
    assert collect_sorted_rows(pivot(entries, ["key"], "name", "flag", [])) == [
        (1,),
        (None,),
    ]
    with pytest.raises(NameClashError):
        pivot(entries, ["key"], "name", "flag", ["c", "C"])


def test_collected_arrays_follow_sort_order(entries):
    values_df = aggregates.collect_values(entries, ["key"], "value", ["place"])
    assert collect_sorted_rows(values_df) == [
        (1, ["soon", "late", "late", "nameless"]),
        (None, ["x"]),
    ]
    pairs_df = entries.withColumn(
        "pair", F.when(F.col("place") % 3 == 1, F.array("name", "value"))
    )
    flattened_df = aggregates.collect_flatten(pairs_df, ["key"], "pair", ["place"])
    assert collect_sorted_rows(flattened_df) == [
        (1, ["a.b", "soon", "c", None]),
        (None, ["c", "x"]),
    ]


def test_dedupe_by_key_keeps_one_complete_row_per_key(entries):
    first_df = aggregates.dedupe_by_key(entries.repartition(5), ["key"], ["place"])
    assert collect_sorted_rows(first_df) == [
        (1, 1, "a.b", "soon", 0),
        (None, 1, "c", "x", 1),
    ]
    last_df = aggregates.dedupe_by_key(entries, ["key"], ["place"], last=True)
    assert collect_sorted_rows(last_df)[0] == (1, 5, None, "nameless", 1)


def test_count_and_distinct_include_nulls(entries):
    assert collect_sorted_rows(aggregates.count_by_key(entries, ["key"])) == [
        (1, 5),
        (None, 1),
    ]
    assert collect_sorted_rows(aggregates.distinct_values(entries, ["name"])) == [
        ("a.b",),
        ("c",),
        (None,),
    ]
    assert collect_sorted_rows(aggregates.count_rows(entries.filter("false"))) == [(0,)]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: half the rows are duplicates with key 0 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 3 != 0, row_id % 100)
    return spark.range(6000, numPartitions=24).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.createDataFrame(
        zip([0, 0, 1, 2, None], "abcde"), "key long, v string"
    )
    salted_df = joins.salted_join(skewed, right_df, ["key"], how, rows_per_slice=100)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, skewed):
    right_df = spark.range(100).toDF("key")
    with setting(spark, "spark.sql.adaptive.enabled", False):
        joined_df = joins.salted_join(skewed, right_df, ["key"], rows_per_slice=100)
        rows = collect_sorted_rows(joined_df, "key", F.spark_partition_id())
    hot_rows_per_partition = Counter(
        partition_id for key, partition_id in rows if key == 0
    )
    assert max(hot_rows_per_partition.values()) <= 3000 / 3


@pytest.mark.parametrize("at_most", [None, 10**9])
def test_semi_and_anti_joins_are_complementary_for_any_key_count(
    spark, entries, at_most
):
    keys_df = spark.createDataFrame([("c",), ("c",), (None,)], "name string")
    matched_df = joins.semi_join(entries, keys_df, at_most)
    assert ("SortMergeJoin" in get_physical_plan(matched_df)) == bool(at_most)
    assert collect_sorted_rows(matched_df) == [
        (1, 4, "c", None, 0),
        (None, 1, "c", "x", 1),
    ]
    assert collect_sorted_rows(
        matched_df.union(joins.anti_join(entries, keys_df, at_most))
    ) == collect_sorted_rows(entries)


def test_diff_tables_uses_null_safe_equality(spark):
    schema = "key int, b string, a int"
    old_df = spark.createDataFrame([(1, None, 0), (2, "x", 0), (None, "x", 0)], schema)
    new_df = spark.createDataFrame([(1, None, 0), (3, "y", 0), (None, None, 1)], schema)
    assert collect_sorted_rows(
        diff_tables(old_df, new_df, ["key"], ["b", "a"], {"text": "b"})
    ) == [
        (2, "removed", [], "x", None),
        (3, "added", [], None, "y"),
        (None, "changed", ["a", "b"], "x", None),
    ]


def test_join_lookup_broadcasts_only_within_threshold(spark, skewed):
    lookup_df = spark.range(10).toDF("key")
    broadcast_df = joins.join_lookup(skewed, lookup_df, ["key"], max_broadcast_rows=10)
    sort_merge_df = joins.join_lookup(skewed, lookup_df, ["key"], max_broadcast_rows=9)
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
    assert collect_sorted_rows(broadcast_df) == collect_sorted_rows(sort_merge_df)


def test_null_keys_never_match_and_left_join_keeps_unmatched_rows(spark):
    rows = [("x", 1, 1), ("y", 1, None), ("z", 2, 2), ("z", 2, 2)]
    left_df = spark.createDataFrame(rows, "v string, a int, b int")
    right_df = spark.createDataFrame(
        [(1, 1, "hit"), (1, None, "never")], "c int, d int, w string"
    )
    left_joined_df = joins.join_left_mapped(
        left_df, right_df, {"a": "c", "b": "d"}, ["w"]
    )
    assert (
        collect_sorted_rows(left_joined_df)
        == [("x", 1, 1, "hit"), ("y", 1, None, None)] + [("z", 2, 2, None)] * 2
    )
    inner_joined_df = joins.join_composite_key(
        left_df, right_df.toDF("a", "b", "w"), ["a", "b"]
    )
    assert collect_sorted_rows(inner_joined_df) == [(1, 1, "x", "hit")]


@pytest.mark.parametrize(
    "ids", [range(-200, 200), range(2**62, 2**62 + 40_000, 100), [5], []]
)
def test_running_max_matches_brute_force(spark, ids):
    rng = random.Random(1)
    rows = [
        (row_id, position + rng.randrange(-50, 50))
        for position, row_id in enumerate(ids)
    ]
    values = [value for _, value in rows]
    expected = [(*row, max(values[:i], default=None)) for i, row in enumerate(rows)]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)) + rows[:1] * 200, "id long, value long"
    )
    assert (
        collect_sorted_rows(ordered.running_max_before(df, "id", "value", "before"))
        == expected
    )


def test_counts_state_transitions_across_blocks(spark):
    rng = random.Random(2)
    histories = {size: rng.choices([False, True], k=size) for size in (1, 7, 300)}
    rows = [
        (key, t // 5, t, state)
        for key in histories
        for t, state in enumerate(histories[key])
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, block int, t int, state boolean")
    transitions = {key: Counter(pairwise(states)) for key, states in histories.items()}
    assert collect_sorted_rows(
        ordered.count_flips(df, ["key"], "block", ["t"], "state")
    ) == [
        (key, len(states), transitions[key][False, True], transitions[key][True, False])
        for key, states in histories.items()
    ]


def test_weighted_median_matches_median_of_raw_values(spark):
    rng = random.Random(3)
    amounts = [Decimal(cents) / 100 for cents in range(-9, 9)]
    groups = {size: rng.choices(amounts, k=size) for size in range(1, 30)}
    counts = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(
        counts, "key int, value decimal(12,2), weight long"
    )
    medians_df = ordered.with_median(histogram_df, ["key"], "value", "weight", "median")
    expected = {key: float(statistics.median(values)) for key, values in groups.items()}
    assert dict(collect_sorted_rows(medians_df, "key", "median")) == expected


def test_preview_numbers_rows_in_sort_order(entries):
    preview_df = ordered.preview_rows(entries, ["place"], 2, [F.desc("place")])
    assert collect_sorted_rows(preview_df) == [(1, 5), (2, 4)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr(
        "concat('T', id) AS `a.b`", "id % 2 AS side", "id"
    )
    keys_df = df.filter("id % 10 = 0").drop("id")
    match_count = F.count_if(F.col("id") % 10 == 0)
    true_positives, positives = (
        joins.apply_bloom_filter(df, keys_df, 20_000)
        .agg(match_count, F.count("*"))
        .first()
    )
    assert true_positives == 20_000 and positives - true_positives < 0.01 * 180_000
    assert (
        joins.apply_bloom_filter(df, keys_df, 1).agg(match_count).first()[0] == 20_000
    )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_semi_join_is_exact_above_broadcast_threshold(spark, key_type):
    key_count = joins.MAX_BROADCAST_ROWS + 1
    keys_df = spark.range(key_count).select(
        (F.col("id") * 3).cast(key_type).alias("id")
    )
    matched_df = joins.semi_join(spark.range(4 * key_count), keys_df)
    assert tuple(matched_df.agg(F.count("*"), F.max(F.col("id") % 3)).first()) == (
        key_count,
        0,
    )


def test_key_audit_counts_keys_with_nulls(entries):
    audit_df = quality.key_audit(entries, {"short": ["key"], "long": ["key", "name"]})
    assert collect_sorted_rows(audit_df) == [
        ("long", 6, 4, 1, 2, 3),
        ("short", 6, 2, 1, 1, 5),
    ]


def test_join_audit_matches_actual_join(spark, entries):
    right_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    assert entries.join(right_df, "key").count() == 10
    assert collect_sorted_rows(quality.join_audit(entries, right_df, ["key"])) == [
        (6, 4, 10, 1, 2, 10)
    ]
