"""Tests for audits and reports on the example message, with results verifiable by hand."""

from decimal import Decimal

import pytest

from flatseat.plans.audits.feed import late_arrival_audit, redelivery_audit
from flatseat.plans.audits.keys import duplicate_row_keys, unpriced_seat_keys
from flatseat.plans.audits.losses import missing_children, row_funnel
from flatseat.plans.audits.request import scope_rule_difference
from flatseat.plans.reports.catalog import (
    catalog_frequent_sets,
    catalog_price_conflicts,
)
from flatseat.plans.reports.choices import choice_sets
from flatseat.plans.reports.prices import route_price_summary
from flatseat.plans.tables.pricings import annotation_vector_pairs
from tests.example import make_example_message
from tests.support import (
    archived,
    to_datetime,
    envelope,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write tables where T1 is delivered twice (repriced from 25 to 30) and T2 once (at 30)."""
    messages = [
        make_example_message(),
        make_example_message(price="30"),
        make_example_message("T2", "30"),
    ]
    timestamps = ["2025-03-26 12:00", "2025-03-26 09:59:59.5", "2025-03-26 11:00"]
    choice_key = {
        "transaction_id": "T1",
        "passenger_id": "P0",
        "segment_no": 0,
        "leg_no": 0,
    }
    choices = {"2025-03-10 10:09": "MAW", "2025-03-10 10:05": None}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        offer_messages=[archived(*entry) for entry in enumerate(messages)],
        offer_envelopes=[
            *map(envelope, range(3), messages, timestamps),
            envelope(3, None, timestamps[0]),
        ],
        seat_choices=[
            choice_key
            | {
                "choice_id": i,
                "chosen_at": to_datetime(chosen_at),
                "seat_type": seat_type,
            }
            for i, (chosen_at, seat_type) in enumerate(choices.items())
        ],
        seat_types=[
            {"seat_type": "MAW", "cabin_zone": "forward", "placement": "window"}
        ],
    )


def test_row_funnel_reports_fan_out_and_dropped_rows(spark, data_dir):
    counts = [
        count
        for _, count in collect_sorted_rows(
            row_funnel(spark, data_dir), "stage_no", "row_count"
        )
    ]
    per_transaction = [1, 2, 6, 6, 30, 20, 6, 6, 18, 12]
    assert counts == [4, 3, *(2 * count for count in per_transaction)]


def test_scope_rules_differ_only_for_composite_references(spark, data_dir):
    assert collect_sorted_rows(scope_rule_difference(spark, data_dir)) == [
        ("miles", 36, 18, 18, 0),
        ("promo", 18, 15, 6, 3),
        ("tier", 18, 9, 9, 0),
        ("trip", 18, 18, 18, 0),
    ]


def test_missing_children_counts_segments_without_seat_map(spark, data_dir):
    assert ("request_legs", 9, 3, 0, 9) in collect_sorted_rows(
        missing_children(spark, data_dir)
    )


def test_audits_detect_seats_double_counted_by_redelivery(spark, data_dir):
    duplicates_df = duplicate_row_keys(spark, data_dir)
    assert (
        collect_sorted_rows(
            duplicates_df, "transactionId", "summed_marks", "first_marks"
        )
        == [("T1", 8, 4)] * 6
    )
    unpriced = collect_sorted_rows(
        unpriced_seat_keys(spark, data_dir), "transactionId", "unpriced_marks"
    )
    assert unpriced == [("T1", 2)] * 6 + [("T2", 1)] * 6
    redelivered_df = redelivery_audit(spark, data_dir)
    assert collect_sorted_rows(
        redelivered_df, "transactionId", "versions", "cause"
    ) == [("T1", 2, "changed")]


def test_late_arrival_one_hour_threshold_is_exclusive(spark, data_dir):
    assert collect_sorted_rows(late_arrival_audit(spark, data_dir)) == [
        ("desk", 4, 2, 1, 7200)
    ]


def test_multi_valued_annotation_misaligns_vectors(spark, data_dir):
    pairs_df = annotation_vector_pairs(spark, data_dir).filter(
        "message_id = 0 AND pricing_idx = 0"
    )
    assert collect_sorted_rows(pairs_df.drop("message_id", "pricing_idx")) == [
        (0, "1GL", "7", True),
        (1, "rfisc", "0B5", True),
        (2, "2AB", "3", True),
        (3, None, "4", False),
    ]


def test_identical_rule_rows_with_different_prices_conflict(spark, data_dir):
    conflicts = collect_sorted_rows(catalog_price_conflicts(spark, data_dir))
    assert conflicts == [("MAW", "1GL:7,2AB:3,2AB:4", 3, 2, 25, 30, 30, 1)]


@pytest.mark.parametrize(("min_pricings", "sets"), [(3, 7), (4, 0)])
def test_frequent_itemset_min_support_is_inclusive(spark, data_dir, min_pricings, sets):
    assert (
        catalog_frequent_sets(spark, data_dir, min_pricings=min_pricings).count()
        == sets
    )


def test_route_prices_count_legs_and_first_deliveries(spark, data_dir):
    summary_df = route_price_summary(spark, data_dir)
    assert collect_sorted_rows(
        summary_df, "seat_type", "offers", "transactions", "median_price"
    ) == [
        ("MAW", 4, 2, 27.5),
        ("PPP", 2, 2, 40.0),
    ]


def test_choice_sets_use_latest_choice(spark, data_dir):
    options_df = choice_sets(spark, data_dir)
    assert collect_sorted_rows(
        options_df, "transactionId", "passengerId", "seg_idx", "price", "chosen"
    ) == [
        ("T1", "P0", 0, Decimal(25), True),
        ("T1", "P1", 0, Decimal(25), False),
        ("T2", "P0", 0, Decimal(30), False),
        ("T2", "P1", 0, Decimal(30), False),
    ]
