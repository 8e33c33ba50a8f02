"""Property-based tests for invariants that hold for arbitrary messages."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from flatseat.flatten.layout import Layout
from flatseat.flatten.request import build_attribute_rows
from flatseat.plans.tables.offers import flatten_envelopes
from tests.awkward import NullableRandom, generate_edge_case_message
from tests.support import archived, assert_same_table, envelope, make_df

random_generators = st.integers(0, 2**32).map(NullableRandom)
message_batches = random_generators.map(
    lambda rng: [generate_edge_case_message(rng) for _ in range(40)]
)
fast_settings = settings(max_examples=3, deadline=None, derandomize=True, database=None)


@fast_settings
@given(message_batches)
def test_flatten_envelopes_is_invariant_to_duplicates_and_order(spark, messages):
    rows = [envelope(i, message) for i, message in enumerate(messages)]
    redelivered = [
        envelope(len(rows) + i, message) for i, message in enumerate(messages)
    ]
    flattened_df = flatten_envelopes(make_df(spark, "offer_envelopes", rows))
    expected = flattened_df.toArrow()
    reordered_df = make_df(
        spark, "offer_envelopes", redelivered + rows[::-1] + rows
    ).repartition(5)
    assert_same_table(flatten_envelopes(reordered_df).toArrow(), expected)
    for row in expected.to_pylist():
        for seat_type in Layout.of_table(flattened_df.schema).seat_types:
            assert row[f"{seat_type}_available"] <= row[f"{seat_type}_count"]


@fast_settings
@given(message_batches)
def test_match_all_assignments_are_subset_of_match_any(spark, messages):
    messages_df = make_df(
        spark, "offer_messages", [archived(*entry) for entry in enumerate(messages)]
    )

    def count_assignments(match):
        rows = build_attribute_rows(messages_df, match).collect()
        return Counter((*key, value) for *key, values in rows for value in values)

    assert count_assignments("all") <= count_assignments("any")
