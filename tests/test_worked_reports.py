"""Test reports on small inputs against manually calculated values and tie-breaks."""

from datetime import date, datetime

from flatseat.plans.reports import availability, catalog, choices, prices, volume
from tests.example import (
    FREE,
    ROW,
    TAKEN,
    attribute,
    make_example_message,
    make_flight_message,
    pricing,
    make_seat_map_from_statuses,
    make_message_with_overrides,
)
from tests.support import choice

# P0 selects a no-charge seat, then a paid seat with the same timestamp. P1 selects a sold-out type.
SEAT_CHOICES = [
    choice(1, None),
    choice(2, "MAW", 20),
    choice(3, "MAW", 9, key=("T1", "P1", 1, 0)),
]


def test_availability_curve_keeps_first_message_and_excludes_invalid_dates(worked):
    messages = [
        make_flight_message(
            "A",
            make_seat_map_from_statuses(FREE, TAKEN, TAKEN),
            make_seat_map_from_statuses(TAKEN),
        ),
        make_flight_message("A", make_seat_map_from_statuses(FREE)),
        (
            make_flight_message("B", make_seat_map_from_statuses(FREE)),
            "2025-03-13 00:00",
        ),
        make_flight_message(
            "C", make_seat_map_from_statuses(FREE), departure="2025-02-30T08:00:00"
        ),
    ]
    assert worked(availability.availability_curve, *messages) == [
        ("F1", -1, 1, 1, 1, 1.0),
        ("F1", 2, 2, 4, 1, 0.25),
    ]


def test_seat_status_changes_order_by_time_then_message_and_prefer_occupied_on_ties(
    worked,
):
    messages = [
        make_flight_message(
            "A",
            make_seat_map_from_statuses(TAKEN, FREE),
            make_seat_map_from_statuses(FREE),
        ),
        make_flight_message("B", make_seat_map_from_statuses(FREE, TAKEN)),
        (
            make_flight_message(None, make_seat_map_from_statuses(FREE)),
            "2025-03-09 00:00",
        ),
    ]
    assert worked(availability.seat_status_changes, *messages) == [
        ("F1", "2025-03-12T08:00:00", "Y", 2, 5, 2, 1)
    ]


def test_catalog_row_usage_classifies_rows_and_counts_hits_outside_validity_period(
    worked,
):
    first_seen = datetime(2025, 3, 10, 23, 59)
    last_seen = datetime(2025, 3, 11)
    catalog_rows = [
        {"table_code": "1GL", "row_no": 7, "valid_to": first_seen.date()},
        {"table_code": "2AB", "row_no": 3, "valid_from": first_seen.date()},
        {"table_code": "2AB", "row_no": 9},
    ]
    messages = (make_example_message(), first_seen), (
        make_message_with_overrides(None),
        last_seen,
    )
    assert worked(catalog.catalog_row_usage, *messages, catalog_rows=catalog_rows) == [
        ("1GL", 7, "used", 2, 1, 1, first_seen, last_seen),
        ("2AB", 3, "used", 2, 1, 0, first_seen, last_seen),
        ("2AB", 4, "unlisted", 2, 1, 0, first_seen, last_seen),
        ("2AB", 9, "unused", 0, 0, 0, None, None),
    ]


def test_catalog_heavy_hitters_include_rows_at_one_percent_threshold(worked):
    row_annotations = [["1", "01"]] * 197 + [["2"]] * 2 + [["3"]]
    offers = [
        pricing("101MAW", annotations={f"{ROW}_AAA": values})
        for values in row_annotations
    ]
    assert worked(
        catalog.catalog_heavy_hitters, make_message_with_overrides(pricings=offers)
    ) == [
        ("AAA", 1, 197, 200),
        ("AAA", 2, 2, 200),
    ]


def test_seat_decisions_report_latest_choice_and_whether_it_was_offered(worked):
    assert worked(
        choices.seat_decisions, make_example_message(), seat_choices=SEAT_CHOICES
    ) == [
        ("T1", "P0", 0, 0, ["MAW"], 25, 25, "MAW", 25, 20),
        ("T1", "P0", 1, 0, ["PPP"], 40, 40, None, None, None),
        ("T1", "P1", 0, 0, ["MAW"], 25, 25, None, None, None),
        ("T1", "P1", 1, 0, ["PPP"], 40, 40, "MAW", None, 9),
    ]


def test_take_rate_groups_by_twenty_percent_availability_bands(worked):
    assert worked(
        choices.take_rate_by_availability,
        make_example_message(),
        seat_choices=SEAT_CHOICES * 2,
    ) == [
        ("exit", 5, 2, 0, 0.0, 0),
        ("forward", 2, 2, 1, 0.5, 20),
    ]


def test_price_breakdown_counts_offer_once_per_applicable_string_attribute_value(
    worked,
):
    gold_tier = attribute("tier", "GOLD", {"paxReference": "P0"})
    message = make_flight_message(
        "T2",
        make_seat_map_from_statuses(),
        service_matches=[gold_tier, gold_tier],
        pricings=[pricing("101MAW", "5")],
    )
    assert worked(
        prices.attribute_price_breakdown, make_example_message(), message
    ) == [
        ("promo", "X", "exit", 5, 1, 40.0),
        ("promo", "X", "forward", 5, 1, 25.0),
        ("tier", "GOLD", "exit", 3, 1, 40.0),
        ("tier", "GOLD", "forward", 4, 2, 20.0),
        ("trip", "OW", "exit", 6, 1, 40.0),
        ("trip", "OW", "forward", 6, 1, 25.0),
    ]


def test_seat_price_changes_compare_against_previous_day_with_quotes(worked):
    quotes = [(1, "10"), (3, "10.00"), (7, "12"), (7, "11"), (8, "N/A")]
    messages = [
        (
            make_flight_message(
                None,
                make_seat_map_from_statuses(TAKEN),
                pricings=[pricing("101MAW", price)],
            ),
            datetime(2025, 3, day),
        )
        for day, price in reversed(quotes)
    ]
    assert worked(prices.seat_price_changes, *messages) == [
        ("F1", "MAW", date(2025, 3, 7), 11, 2, date(2025, 3, 3), 10)
    ]


def test_volume_rollup_groups_null_city_separately_and_always_includes_grand_total(
    worked,
):
    day = date(2025, 3, 10)
    unpriced_message = make_message_with_overrides(sales_city=None, pricings=[])
    assert worked(
        volume.offer_volume_rollup, make_example_message(), unpriced_message
    ) == [
        (0, None, None, None, 2, 1, 18, 1),
        (1, "BOS", None, None, 1, 1, 18, 0),
        (1, None, None, None, 1, 1, 0, 1),
        (2, "BOS", "WEB", None, 1, 1, 18, 0),
        (2, None, "WEB", None, 1, 1, 0, 1),
        (3, "BOS", "WEB", day, 1, 1, 18, 0),
        (3, None, "WEB", day, 1, 1, 0, 1),
    ]
    assert worked(volume.offer_volume_rollup) == [(0, None, None, None, 0, 0, 0, 0)]
