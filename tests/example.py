"""A synthetic message small enough to derive its flattened rows by hand.

It has two passengers and three segments, with one, two and zero legs respectively.
"""

from flatseat.schema import STORED_COLUMNS

ROW = "__rule_lookup_row"
FREE, TAKEN = "SEAT_AVAILABLE", "SEAT_OCCUPIED"


def attribute(key, value, *references) -> dict:
    field = "value.stringValue" if isinstance(value, str) else "value.numberValue"
    return {
        "key": key,
        field: value,
        "references": list(references) or [{"isJourney": True}],
    }


def seat(seat_id, features, pricing_ids=None) -> dict:
    references = (
        None if pricing_ids is None else [{"pricingId": i} for i in pricing_ids]
    )
    feature_structs = [{"description": feature} for feature in features]
    return {
        "seatId": seat_id,
        "features": feature_structs,
        "pricingReferences": references,
    }


def make_seat_map(row_id, *seats) -> dict:
    return {"seatRows": [{"id": row_id, "seats": list(seats)}]}


def service(price, annotations, **extra_fields) -> dict:
    annotation_structs = [
        {"name": name, "values": values} for name, values in annotations.items()
    ]
    return {"price": price, "annotations": annotation_structs, **extra_fields}


def make_example_message(transaction_id="T1", price="25.00") -> dict:
    first_leg = make_seat_map(
        "8",
        seat("A", ["SEAT_AVAILABLE"], ["101MAW"]),
        seat("B", ["SEAT_OCCUPIED"], ["101MAW"]),
        seat("C", ["SEAT_AVAILABLE"]),
    )
    second_leg = make_seat_map(
        "9",
        seat("A", ["WINDOW", "SEAT_AVAILABLE"], ["202PPP", "101MAW"]),
        seat("B", ["SEAT_BLOCKED"], ["202PPP"]),
    )
    third_leg = make_seat_map("3", seat("A", ["SEAT_OCCUPIED"], ["101MAW"]))
    services = {
        "101MAW": [
            service(
                price,
                {"__rule_lookup_id_1GL": ["99"], f"{ROW}_1GL": ["7"], "rfisc": ["0B5"]},
                taxes=[{"displayPrice": "1.88"}, {"displayPrice": "0.50"}],
            ),
            service("99.00", {f"{ROW}_2AB": ["3", "4"]}),
        ],
        "202PPP": [service("40.00", {"BE 7Day": ["Y"]})],
        "303PAW": [service("10.00", {"__rule_lookup_ver_1GL": ["2"]})],
    }
    return {
        "request.transactionId": transaction_id,
        "request.criteria.accountCodes": ["AC1", "AC2"],
        "request.criteria.displayCurrency": "USD",
        "request.criteria.merchandisingPos": "WEB",
        "request.criteria.salesCity": "BOS",
        "request.criteria.passengers": [
            {"id": "P0", "ptcs": ["ADT"]},
            {"id": "P1", "ptcs": ["CHD"]},
        ],
        "request.criteria.segments": [
            {"flight": "F10", "seatMaps": [{"aircraftEquipmentId": "E1"}]},
            {
                "flight": "F20",
                "seatMaps": [{"aircraftEquipmentId": e} for e in ("E2", "E3")],
            },
            {"flight": "F30"},
        ],
        "request.criteria.optionalServiceMatches": [
            attribute("trip", "OW"),
            attribute("tier", "GOLD", {"paxReference": "P0"}),
            attribute("miles", 500.5, {"tripSegmentReference": "0"}),
            attribute("miles", 900, {"tripSegmentReference": "1"}),
            attribute(
                "promo", "X", {"paxReference": "P1", "tripSegmentReference": "1"}
            ),
        ],
        "response.segments": [
            {"seatMaps": [first_leg]},
            {"seatMaps": [second_leg, third_leg]},
            {},
        ],
        "response.pricings": [
            {"pricingId": i, "optionalServices": s} for i, s in services.items()
        ],
    }


def make_message_with_overrides(transaction_id="T1", **parts) -> dict:
    """Build the example message, overriding top-level fields by their stored column names."""
    keys_by_column = {column: key for key, column in STORED_COLUMNS.items()}
    return make_example_message(transaction_id) | {
        keys_by_column[name]: value for name, value in parts.items()
    }


def pricing(pricing_id, price="1", annotations=None, **extra_fields) -> dict:
    services = [service(price, annotations or {}, **extra_fields)]
    return {"pricingId": pricing_id, "optionalServices": services}


def make_flight_message(
    transaction_id, *seat_maps, departure="2025-03-12T08:00:00", **parts
) -> dict:
    """Build a message with one leg of flight F1 per seat map."""
    leg = {"flight": "F1", "departureTime": departure, "cabin": "Y"}
    request = [{"seatMaps": [leg] * len(seat_maps)}]
    response = [{"seatMaps": list(seat_maps)}]
    return make_message_with_overrides(
        transaction_id, segments=request, response_segments=response, **parts
    )


def make_seat_map_from_statuses(*statuses) -> dict:
    """Build a seat map with one MAW seat per status, lettered from A."""
    return make_seat_map(
        "1", *(seat(seat_id, [s], ["101MAW"]) for seat_id, s in zip("ABCDEF", statuses))
    )
