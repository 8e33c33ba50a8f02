"""Test flattened tables and streaming aggregations against manually calculated rows."""

from datetime import datetime
from decimal import Decimal

from flatseat.plans.tables import lookups, offers, pricings, seats
from flatseat.streaming import registers
from tests.example import (
    FREE,
    ROW,
    TAKEN,
    attribute,
    make_example_message,
    make_flight_message,
    pricing,
    make_seat_map_from_statuses,
    seat,
    make_seat_map,
    make_message_with_overrides,
)
from tests.support import choice


def test_legs_with_parent_uses_lowest_message_id_regardless_of_timestamp(worked):
    duplicate_message = (
        make_flight_message(
            "T1", make_seat_map_from_statuses(), sales_city="NYC", pricings=None
        ),
        "2025-03-01 00:00",
    )
    expected_parent = (0, datetime(2025, 3, 10, 10), "BOS", 3)
    assert worked(
        lookups.legs_with_parent,
        make_example_message(),
        duplicate_message,
        make_message_with_overrides(None),
    ) == [
        (0, 0, 0, "T1", None, *expected_parent),
        (0, 1, 0, "T1", None, *expected_parent),
        (0, 1, 1, "T1", None, *expected_parent),
        (1, 0, 0, "T1", "F1", *expected_parent),
    ]


def test_choice_offer_join_matches_all_pricings_of_seat_type_in_first_message(worked):
    first_message = make_message_with_overrides(
        pricings=[pricing("101MAW", "25"), pricing("102MAW", "N/A"), pricing(None)]
    )
    seat_choices = [choice(1, "MAW", 30)] * 2 + [
        choice(2, None),
        choice(3, "MAW", key=("T1", "P0", 2, 0)),
    ]
    assert worked(
        lookups.choice_offer_join,
        first_message,
        make_example_message(),
        seat_choices=seat_choices,
    ) == [
        (1, 0, "T1", "P0", 0, 0, "MAW", 25, 30, 5),
        (1, 1, "T1", "P0", 0, 0, "MAW", None, 30, None),
    ]


def test_choice_leg_lookup_keeps_duplicate_and_unmatched_choices(worked):
    join_keys = [
        ("T1", "P1", 1, 1),
        ("T1", "p1", 1, 1),
        ("T1", "P1", 2, 0),
        (None, "P0", 0, 0),
    ]
    seat_choices = [
        choice(choice_id, "MAW", key=key) for choice_id, key in enumerate(join_keys)
    ]
    messages = make_example_message(), make_message_with_overrides(None)
    assert worked(
        lookups.choice_leg_lookup,
        *messages,
        seat_choices=seat_choices + seat_choices[:1],
    ) == [
        *[(0, "8A", True, 0, None, None, "E3")] * 2,
        *((choice_id, "8A", False, None, None, None, None) for choice_id in (1, 2, 3)),
    ]


def test_pivot_domains_include_only_names_present_in_leg_rows(worked):
    unmatched_attribute = attribute("unused", "x", {"paxReference": "P9"})
    case_collision_message = make_flight_message(
        None,
        make_seat_map_from_statuses(FREE),
        service_matches=[attribute("Tier", "x"), unmatched_attribute],
    )
    missing_ptc_message = make_message_with_overrides(
        passengers=[{"id": "P0"}], service_matches=[attribute("lost", "x")]
    )
    assert worked(
        offers.pivot_domains,
        make_example_message(),
        case_collision_message,
        missing_ptc_message,
    ) == [
        ("attribute", "Tier", "osm_Tier", 1, True),
        ("attribute", "miles", "osm_miles", 1, False),
        ("attribute", "promo", "osm_promo", 1, False),
        ("attribute", "tier", "osm_tier", 1, True),
        ("attribute", "trip", "osm_trip", 1, False),
        ("seat_type", "MAW", "MAW_count", 2, False),
        ("seat_type", "PPP", "PPP_count", 1, False),
    ]


def test_catalog_row_vectors_parse_each_row_annotation_as_integer_or_null(worked):
    edge_case_pricing = pricing(
        "77", annotations={f"{ROW}_AAA": [], f"{ROW}_BBB": ["x"], f"{ROW}_CCC": [" +5"]}
    )
    assert worked(
        pricings.catalog_row_vectors,
        make_example_message(),
        make_message_with_overrides(pricings=[edge_case_pricing]),
    ) == [
        (0, 0, "MAW", ["1GL", "2AB"], [7, 3]),
        (1, 0, "", ["AAA", "BBB", "CCC"], [None, None, 5]),
    ]


def test_offer_itinerary_joins_request_legs_by_segment_and_leg_index(worked):
    leg = {"distance": 500, "duration": 90, "aircraft": "A1", "aircraftFamily": "A"}
    offer = pricing(
        "101MAW", segments=[{"legs": [leg, None]}, {"legs": [{"distance": 7}]}, None]
    )
    assert worked(
        pricings.offer_itinerary,
        make_message_with_overrides(pricings=[pricing("202PPP"), offer]),
    ) == [
        (0, 1, 0, 0, "T1", "MAW", 500, 90, "A1", "A", "E1"),
        (0, 1, 0, 1, "T1", "MAW", None, None, None, None, None),
        (0, 1, 1, 0, "T1", "MAW", 7, None, None, None, "E2"),
    ]


def test_offer_tax_lines_keep_null_and_unparseable_taxes(worked):
    tax = {
        "code": "US",
        "country": "QQ",
        "displayPrice": "2",
        "price": "-1.5",
        "salePrice": "3",
    }
    offer = pricing("101MAW", taxes=[tax, None, {"price": "1.234"}])
    assert worked(
        pricings.offer_tax_lines, make_message_with_overrides(pricings=[offer])
    ) == [
        (0, 0, 0, 0, "MAW", "USD", "US", "QQ", "2", "-1.5", "3", Decimal("-1.5")),
        (0, 0, 0, 1, "MAW", "USD", None, None, None, None, None, None),
        (0, 0, 0, 2, "MAW", "USD", None, None, None, "1.234", None, None),
    ]


def test_ancillary_offers_include_unlisted_types_on_segments_without_legs(worked):
    ancillary_pricings = [
        pricing("505BAG", "N/A", commercialName="Bag"),
        pricing(None),
        pricing("101maw"),
    ]
    message = make_message_with_overrides(
        None, segments=[{"seatMaps": []}], pricings=ancillary_pricings
    )
    assert worked(pricings.ancillary_offers, make_example_message(), message) == [
        (0, 2, 2, "T1", "F30", "PAW", None, 10),
        (1, 0, 0, None, None, "BAG", "Bag", None),
        (1, 0, 2, None, None, "maw", None, 1),
    ]


def test_seat_availability_repeats_message_level_status_counts_on_each_leg(worked):
    multi_status_seat = seat("A", [FREE, TAKEN], ["101BHA"])
    unlisted_type_seat = seat("A", [FREE], ["9"])
    legs = make_seat_map("1", multi_status_seat), make_seat_map("2", unlisted_type_seat)
    passengers = [{"id": None, "ptcs": ["ADT", "MIL"]}, {"id": "without a code"}]
    messages = make_flight_message(
        "T1", *legs, passengers=passengers
    ), make_flight_message("T2", make_seat_map_from_statuses("SEAT_BLOCKED"))
    counts = (2, 1, *[0] * 28)
    expected = [(0, "T1", None, 0, leg_index, *counts) for leg_index in (0, 1)]
    assert worked(seats.seat_availability, *messages) == expected


def test_seat_availability_by_leg_includes_unlisted_types_and_response_only_legs(
    worked,
):
    response_segments = [
        {"seatMaps": [make_seat_map("1", seat("A", [FREE, FREE], ["101ZZZ"]))]}
    ]
    message = make_message_with_overrides(
        segments=None, response_segments=response_segments
    )
    assert worked(seats.seat_availability_by_leg, make_example_message(), message) == [
        (0, 0, 0, "MAW", None, "E1", "forward", 2, 1),
        (0, 1, 0, "PPP", None, "E2", "exit", 1, 1),
        (0, 1, 1, "MAW", None, "E3", "forward", 1, 0),
        (1, 0, 0, "ZZZ", None, None, None, 2, 2),
    ]


def test_latest_availability_selects_snapshot_by_time_then_message_then_leg(worked):
    noon = datetime(2025, 3, 10, 12)
    tied_messages = make_flight_message(
        "A", make_seat_map_from_statuses(FREE)
    ), make_flight_message(
        "B",
        make_seat_map_from_statuses(FREE, FREE),
        make_seat_map_from_statuses(FREE, TAKEN, TAKEN),
    )
    late_message = make_flight_message("C", make_seat_map_from_statuses(TAKEN))
    no_status_message = (
        make_flight_message("D", make_seat_map_from_statuses()),
        "2025-03-11 00:00",
    )
    messages = (
        *((message, noon) for message in tied_messages),
        late_message,
        no_status_message,
    )
    assert worked(registers.stream_latest_availability, *messages) == [
        ("F1", "2025-03-12T08:00:00", "Y", 1, noon, 3, 1, 4)
    ]


def test_column_registry_counts_each_message_once_and_includes_late_data(worked):
    earlier_time = datetime(2025, 3, 1)
    default_time = datetime(2025, 3, 10, 10)
    first_message = make_flight_message(
        "A",
        make_seat_map_from_statuses(FREE, FREE),
        service_matches=[attribute("a", "1")] * 2,
    )
    late_message = make_flight_message(
        "B",
        make_seat_map_from_statuses(),
        service_matches=[{"key": key} for key in ("a", "A", "", None)],
    )
    assert worked(
        registers.stream_column_registry, first_message, (late_message, earlier_time)
    ) == [
        ("attribute", "", 1, earlier_time, earlier_time),
        ("attribute", "A", 1, earlier_time, earlier_time),
        ("attribute", "a", 2, earlier_time, default_time),
        ("seat_type", "MAW", 1, default_time, default_time),
    ]
