"""Tests for projection, filter and unnest operators."""

import pytest

from flatseat.operators import columns, filters, unnest
from flatseat.operators.columns import NameClashError
from flatseat.operators.unnest import Level
from flatseat.schema import message_schema
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(
        [
            (1, [("a", [1, 2]), None, ("b", None), ("c", [3])], ["x", "y"]),
            (2, [], ["z"]),
            (3, None, None),
        ],
        "id int, parts array<struct<`na.me`: string, legs: array<int>>>, tags array<string>",
    )


def named(spark, *col_names):
    return spark.range(1).selectExpr(*map(str, range(len(col_names)))).toDF(*col_names)


def test_renames_do_not_chain(spark):
    assert columns.sanitize_names(named(spark, "a.b.c", "d")).columns == ["a-b-c", "d"]
    stripped_df = columns.strip_prefix(named(spark, "f_f_a", "f_a", "b_f_"), "f_")
    assert stripped_df.columns == ["f_a", "a", "b_f_"]
    prefixed_df = columns.prefix_columns(
        named(spark, "id", "a", "p_a"), "p_", exclude=["id"]
    )
    assert prefixed_df.columns == ["id", "p_a", "p_p_a"]


def test_renames_and_aliases_reject_name_collisions(spark):
    with pytest.raises(NameClashError):
        columns.sanitize_names(named(spark, "a.b", "A-b"))
    with pytest.raises(NameClashError):
        columns.alias_columns(named(spark, "a", "b"), {"B": "a"})


def test_special_characters_in_column_names_are_escaped(spark):
    df = columns.alias_columns(named(spark, "a.b", "c`d"), {"e f": "a.b"})
    assert columns.select_drop(df, drop=["a.b", "unknown"]).first().asDict() == {
        "c`d": 1,
        "e f": 0,
    }
    assert columns.select_drop(df, keep=["e f", "a.b"]).columns == ["e f", "a.b"]


def test_field_extraction_handles_empty_and_null_arrays(trips):
    first_df = columns.promote_first_element(trips, "parts", ["na.me"], "first_")
    assert collect_sorted_rows(first_df, "id", "`first_na.me`") == [
        (1, "a"),
        (2, None),
        (3, None),
    ]
    extracted_df = columns.pluck_field(trips, "parts", "na.me")
    assert collect_sorted_rows(extracted_df, "id", "parts") == [
        (1, ["a", None, "b", "c"]),
        (2, []),
        (3, None),
    ]


def test_extract_field_supports_dotted_names(trips):
    parts_df = columns.extract_field(
        unnest.unnest(trips, "parts", "part"), "part", "na.me", "name"
    )
    assert collect_sorted_rows(parts_df, "name") == [("a",), ("b",), ("c",), (None,)]


def test_filters_treat_empty_array_as_non_null(trips):
    assert collect_sorted_rows(filters.filter_null(trips, "parts"), "id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        filters.filter_null(trips, "parts", keep_null=True), "id"
    ) == [(3,)]
    assert collect_sorted_rows(filters.filter_values(trips, "id", [1, 3, 5]), "id") == [
        (1,),
        (3,),
    ]


def test_prefix_filter_treats_wildcards_as_literals(spark):
    names_df = spark.createDataFrame(
        ["a_b1", "axb1", "kept", "Kept", None], "string"
    ).toDF("name")
    filtered_df = filters.filter_prefix_or_names(names_df, "name", "a_b", ["kept"])
    assert collect_sorted_rows(filtered_df) == [("a_b1",), ("kept",)]


@pytest.mark.parametrize(
    ("match", "expected"),
    [("any", [("j", 2), ("k", 1), ("k", 2)]), ("all", [("k", 2)])],
)
def test_filter_scope_with_passenger_and_segment_reference(spark, match, expected):
    df = spark.createDataFrame(
        [
            (passenger, segment, None, "k", 2)
            for passenger in "jk"
            for segment in (1, 2)
        ],
        "passenger string, segment int, flag boolean, who string, place int",
    )
    filtered_df = filters.filter_scope(
        df, "flag", [("who", "passenger"), ("place", "segment")], match
    )
    assert collect_sorted_rows(filtered_df, "passenger", "segment") == expected


def test_outer_unnest_keeps_rows_with_empty_or_null_arrays(trips):
    path = {"part": "parts", "leg": "legs"}
    assert collect_sorted_rows(unnest.unnest_path(trips, path), "id", "leg") == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]
    outer_rows = collect_sorted_rows(
        unnest.unnest_path(trips, path, outer=True), "id", "leg"
    )
    assert outer_rows == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, None),
        (1, None),
        (2, None),
        (3, None),
    ]


def test_unnest_indexes_count_null_elements_and_reset_per_parent(trips):
    levels = [Level("parts", "i", "part"), Level("legs", "j", "leg")]
    legs_df = unnest.unnest_indexed_path(trips, levels)
    assert collect_sorted_rows(legs_df, "i", "j", "leg") == [
        (0, 0, 1),
        (0, 1, 2),
        (3, 0, 3),
    ]


def test_unnest_deep_skips_null_branches(trips):
    assert collect_sorted_rows(
        unnest.unnest_deep(trips, "parts.legs", "leg"), "leg"
    ) == [(1,), (2,), (3,)]


def test_unnest_product_computes_cartesian_product_per_row(trips):
    pairs_df = unnest.unnest_product(trips, {"part": "parts", "tag": "tags"})
    assert collect_sorted_rows(pairs_df, "id", "tag") == [(1, "x")] * 4 + [(1, "y")] * 4


def test_unnest_zip_pads_shorter_array_with_nulls(trips):
    array_cols = {"name": "parts.`na.me`", "tag": "tags"}
    expected = [
        (1, 0, "a", "x"),
        (1, 1, None, "y"),
        (1, 2, "b", None),
        (1, 3, "c", None),
        (2, 0, None, "z"),
    ]
    assert (
        collect_sorted_rows(
            unnest.unnest_zip_indexed(trips, array_cols, "i"), "id", "i", *array_cols
        )
        == expected
    )
    assert unnest.unnest_zip(trips, array_cols).count() == len(expected)


def test_message_schema_is_pruned_to_requested_paths():
    pruned_schema = message_schema(
        "pricings.optionalservices.price", "passengers", "pricings.pricingid"
    )
    assert pruned_schema.simpleString() == (
        "struct<passengers:array<struct<id:string,ptcs:array<string>>>,"
        "pricings:array<struct<pricingid:string,optionalservices:array<struct<price:string>>>>>"
    )
    with pytest.raises(ValueError, match="cost"):
        message_schema("pricings.optionalservices.cost")
