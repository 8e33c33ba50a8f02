from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flatseat.functions import arrays, scalars, times
from flatseat.functions.scope import in_scope


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to each input. Tuples span several columns."""

    def evaluate(function, schema, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = spark.createDataFrame(rows, schema)
        return [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]

    return evaluate


def test_lenient_int_parses_only_integer_strings(apply):
    valid = {"0": 0, " +12 ": 12, "-007": -7, "2147483647": 2**31 - 1}
    invalid = ["2147483648", "1.0", "1e2", "\t1", "1\n", "", "x", "٣", None]
    numbers = apply(scalars.lenient_int, "t string", [*valid, *invalid])
    assert numbers == [*valid.values()] + [None] * len(invalid)


def test_amount_parses_only_plain_decimal_amounts(apply):
    valid = ["5", "-0.5", "999999999.99"]
    invalid = ["1234567890", "1.234", "+1", " 1", "1\n", ".5", "5.", "1e2", "N/A", None]
    amounts = apply(scalars.amount, "t string", valid + invalid)
    assert amounts == [*map(Decimal, valid)] + [None] * len(invalid)


def test_leading_date_requires_valid_iso_date(apply):
    texts = ["2024-02-29T25:61", "2025-02-29T10:00", "2025-4-1", "TBD", None]
    assert (
        apply(scalars.leading_date, "t string", texts)
        == [date(2024, 2, 29)] + [None] * 4
    )


def test_slice_code_handles_short_and_null_strings(apply):
    texts = ["101MAW", "101MAWX", "101M", "77", None]
    sliced = apply(lambda text: scalars.slice_code(text, 4, 3), "t string", texts)
    assert sliced == ["MAW", "MAW", "M", "", None]


def test_merge_typed_value_prefers_numeric_value(apply):
    pairs = [(900.0, "x"), (1e7, None), (None, "GOLD"), (None, None)]
    merged = apply(scalars.merge_typed_value, "n double, t string", pairs)
    assert merged == ["900.0", "1.0E7", "GOLD", None]


def test_status_flag_is_zero_for_null(apply):
    flags = apply(
        lambda status: scalars.status_flag(status, "ON"), "s string", ["ON", "on", None]
    )
    assert flags == [1, 0, 0]


def test_annotation_label_extracts_code_from_prefixed_names(apply):
    names = ["a_b_1GL", "a_b_1GLX", "a_b", "axb_1GL"]
    labels = apply(
        lambda name: scalars.annotation_label(name, "a_b"), "n string", names
    )
    assert labels == ["1GL", "1GL", "", "axb_1GL"]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (arrays.first_element, [2**31 - 1, None, None, None]),
        (arrays.array_length, [3, 2, 0, 0]),
        (arrays.array_sum, [2**31 + 1, 1, 0, 0]),
        (lambda numbers: arrays.count_equal(numbers, 1), [2, 1, 0, 0]),
    ],
)
def test_array_functions_accept_null_and_empty_arrays(apply, function, expected):
    assert (
        apply(function, "a array<int>", [[2**31 - 1, 1, 1], [None, 1], [], None])
        == expected
    )


def test_zip_arrays_pads_short_and_null_arrays(apply):
    inputs = [([1, 2], ["x"]), (None, ["y"])]
    schema = "a array<int>, b array<string>"
    zipped = apply(lambda a, b: arrays.zip_arrays(n=a, t=b), schema, inputs)
    assert zipped == [[(1, "x"), (2, None)], [(None, "y")]]
    assert zipped[0][0].asDict() == {"n": 1, "t": "x"}


def test_concat_lists_skips_null_arrays_but_keeps_null_elements(apply):
    lists = [[1, None], None, [2]]
    assert apply(arrays.concat_lists, "a array<array<int>>", [lists]) == [[1, None, 2]]


@pytest.mark.parametrize(
    ("reference", "loosely", "strictly"),
    [
        ((True, "other", 9), True, True),
        ((False, None, None), True, False),
        ((False, "k", None), True, True),
        ((None, "k", 2), True, True),
        ((None, "k", 1), True, False),
        ((None, None, 2), True, True),
        ((None, "j", 1), False, False),
        ((None, None, None), False, False),
    ],
)
def test_in_scope_with_any_and_all_match_modes(apply, reference, loosely, strictly):
    def check_scope(flag, passenger, segment):
        pairs = [(passenger, F.lit("k")), (segment, F.lit(2))]
        return F.array(in_scope(flag, pairs, "any"), in_scope(flag, pairs, "all"))

    (results,) = apply(
        check_scope, "flag boolean, passenger string, segment int", [reference]
    )
    assert [bool(result) for result in results] == [loosely, strictly]


def test_time_functions_ignore_session_time_zone_dst_gap(apply):
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    hour_starts = apply(times.hour_start, "t timestamp_ntz", timestamps)
    assert hour_starts == [datetime(2025, 3, 30, 2), datetime(1969, 12, 31, 23)]
    assert apply(times.epoch_micros, "t timestamp_ntz", timestamps) == [
        1743301800_000007,
        -1_000_000,
    ]
