"""Tests for audits on small inputs, with a handwritten case for each issue they can report."""

from datetime import date

from flatseat.plans.audits import captures, feed, keys, losses, request, response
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
from tests.support import envelope


def test_schema_drift_reports_each_json_type_and_first_seen_date(worked):
    monday = date(2025, 3, 24)
    tuesday = date(2025, 3, 25)
    first = envelope(1, {"x": 1, "response.pricings": []}, f"{monday} 23:59")
    values = [1.5, "1", True, None, {}]
    later = [
        envelope(n, {"x": value}, f"{tuesday} 00:00")
        for n, value in enumerate(values, 2)
    ]
    assert worked(
        feed.payload_schema_drift, offer_envelopes=[first, first, *later]
    ) == [
        (monday, "response.pricings", "array", 1, True, monday),
        (monday, "x", "number", 1, False, monday),
        (tuesday, "x", "boolean", 1, False, tuesday),
        (tuesday, "x", "null", 1, False, tuesday),
        (tuesday, "x", "number", 1, False, monday),
        (tuesday, "x", "object", 1, False, tuesday),
        (tuesday, "x", "string", 1, False, tuesday),
    ]


def test_dropped_message_gets_first_matching_loss_reason(worked):
    empty_segment_ref = {"tripSegmentReference": "2"}
    cases = {
        "no_transaction_id": make_message_with_overrides(None, passengers=None),
        "no_passenger": make_message_with_overrides(
            passengers=[{"id": "P0"}, {"ptcs": ["ADT"]}], segments=None
        ),
        "no_segment": make_message_with_overrides(segments=[]),
        "no_leg": make_message_with_overrides(
            segments=[{"seatMaps": []}], service_matches=None
        ),
        "no_attribute": make_message_with_overrides(
            service_matches=[attribute("a", "x", empty_segment_ref)]
        ),
        "no_seats": make_flight_message(
            "T1", make_seat_map("1", seat("A", [FREE])), pricings=None
        ),
        "no_pricing": make_message_with_overrides(pricings=[]),
        "no_annotation": make_message_with_overrides(
            pricings=[pricing("101MAW", annotations={"RFISC": ["x"]})]
        ),
        "kept": make_example_message(),
    }
    outcomes = [row[2:] for row in worked(losses.message_loss_reasons, *cases.values())]
    assert outcomes == [(reason, 12 * (reason == "kept")) for reason in cases]


def test_first_element_loss_compares_by_text_seat_type_or_price(worked):
    same_type_seat_map = make_seat_map("1", seat("A", [], ["101MAW", "999MAW", None]))
    passengers = [{"ptcs": [None, None, "ADT"]}]
    message = make_flight_message(
        "T2", same_type_seat_map, account_codes=[], passengers=passengers, pricings=None
    )
    assert worked(losses.first_element_loss, make_example_message(), message) == [
        ("account_codes", 1, 1, 1, 1),
        ("pricing_references", 6, 2, 3, 2),
        ("ptcs", 3, 1, 2, 1),
        ("services", 3, 1, 1, 1),
    ]


def test_reference_audit_reports_passenger_and_segment_issues_separately(worked):
    references = [
        {"isJourney": False},
        {"paxReference": "P0", "tripSegmentReference": " +2 "},
        None,
        {"paxReference": "p0", "tripSegmentReference": "1.0"},
        {"tripSegmentReference": "3"},
    ]
    message = make_message_with_overrides(
        service_matches=[attribute("k", "v", *references)]
    )
    assert worked(request.attribute_reference_audit, message) == [
        (0, 0, 2, "no_target", "k", None, None),
        (0, 0, 3, "bad_segment_text", "k", "p0", "1.0"),
        (0, 0, 3, "unknown_passenger", "k", "p0", "1.0"),
        (0, 0, 4, "unknown_segment", "k", None, "3"),
    ]


def test_reports_segment_leg_differences_with_or_without_aircraft_change(worked):
    first_leg = {"flight": "F1", "aircraftEquipmentId": "E1"}
    changed = {
        "flight": "F1",
        "seatMaps": [first_leg, {"flight": "f1", "aircraftEquipmentId": "E2"}],
    }
    unchanged = {"flight": "F1", "seatMaps": [first_leg | {"cabin": "Y"}, None]}
    assert worked(
        request.segment_leg_differences,
        make_message_with_overrides(segments=[changed, unchanged]),
    ) == [
        (0, 0, 1, "flight", "F1", "f1", 2, True),
        (0, 1, 0, "cabin", None, "Y", 2, False),
        (0, 1, 1, "flight", "F1", None, 2, False),
    ]


def test_reconciles_request_seat_counts_with_seat_map(worked):
    one_seat_leg = {"exitAvailableSeatCount": 0, "regularAvailableSeatCount": 1}
    duplicate_status_map = make_seat_map("1", seat("A", [FREE, FREE]))
    message = make_message_with_overrides(
        segments=[
            {
                "seatMaps": [
                    one_seat_leg,
                    one_seat_leg,
                    {"exitAvailableSeatCount": 1},
                    one_seat_leg,
                ]
            }
        ],
        response_segments=[
            {
                "seatMaps": [
                    duplicate_status_map,
                    make_seat_map_from_statuses(TAKEN),
                    None,
                ]
            },
            {"seatMaps": [{}]},
        ],
    )
    assert worked(response.seat_count_reconciliation, message) == [
        (0, 0, 1, "differs", 1, 0),
        (0, 0, 2, "not_stated", None, 0),
        (0, 0, 3, "request_only", 1, None),
        (0, 1, 0, "response_only", None, 0),
    ]


def test_reports_missing_duplicate_and_unreferenced_pricing_ids(worked):
    message = make_message_with_overrides(
        pricings=[pricing(i) for i in ("101MAW", "404", "404", None)]
    )
    assert worked(
        response.pricing_reference_audit, make_example_message(), message
    ) == [
        (0, "303PAW", "unreferenced", 0, 1),
        (1, "202PPP", "missing_pricing", 2, 0),
        (1, "404", "repeated_pricing", 0, 2),
    ]


def test_catalog_table_requires_one_id_version_and_integer_row(worked):
    rows = {
        "OK": [[" 7"]],
        "A": [],
        "B": [["1"], ["x"]],
        "C": [["1", "2"]],
        "LONG": [[None]],
    }
    annotations = [
        {"name": f"__rule_lookup_{kind}_{table}"}
        for table in rows
        for kind in ("id", "ver")
    ]
    annotations += [
        {"name": f"{ROW}_{table}", "values": values}
        for table in rows
        for values in rows[table]
    ]
    message = make_message_with_overrides(
        pricings=[{"optionalServices": [None, {"annotations": annotations}]}]
    )
    assert worked(response.annotation_audit, message) == [
        (0, 0, 1, "A", "incomplete", 1, 0, 1),
        (0, 0, 1, "B", "repeated", 1, 2, 1),
        (0, 0, 1, "C", "value_count", 1, 1, 1),
        (0, 0, 1, "LONG", "not_integer", 1, 1, 1),
    ]


def test_offer_field_audit_returns_one_row_per_pricing_issue(worked):
    def make_pricing(total, *taxes):
        tax_entries = [{"displayPrice": tax} for tax in taxes]
        return pricing(
            "101MAW",
            subcode="MAW",
            displayPrice="10",
            displayTotal=total,
            taxes=tax_entries,
        )

    valid = make_pricing("11.50", "1", "0.5"), make_pricing("99", "N/A")
    invalid = (
        make_pricing("11", "0.99"),
        {"pricingId": "101maw"},
        pricing("101MAW", "-1"),
    )
    assert worked(
        response.offer_field_audit,
        make_message_with_overrides(pricings=[*valid, *invalid]),
    ) == [
        (0, 2, "total", "101MAW"),
        (0, 3, "bad_id", "101maw"),
        (0, 3, "no_service", "101maw"),
        (0, 4, "bad_price", "101MAW"),
        (0, 4, "subcode", "101MAW"),
    ]


def test_key_joins_seats_and_attributes_across_messages_in_same_file(worked):
    p0_attributes = [attribute("tier", "GOLD", {"paxReference": "P0"})]
    bodies = [
        make_message_with_overrides(service_matches=None),
        make_message_with_overrides(
            response_segments=None, service_matches=p0_attributes
        ),
    ]
    envelopes = [
        envelope(*entry, file="a")
        for entry in enumerate([*bodies, make_message_with_overrides(None)])
    ]
    envelopes += [envelopes[0], envelope(9, None, file="b")]
    assert worked(captures.capture_quality_report, offer_envelopes=envelopes) == [
        ("a", 2, 1, 12, 4, 12, 6, 6, 6, 3, 3),
        ("b", 0, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_approx_key_audit_returns_total_row_even_without_leg_rows(worked):
    assert worked(keys.approx_key_audit) == [(None, 0, 0, 0)]
    assert worked(
        keys.approx_key_audit, make_example_message(), make_example_message()
    ) == [
        (date(2025, 3, 10), 12, 6, 1),
        (None, 12, 6, 1),
    ]
