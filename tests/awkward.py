"""Small edge-case tables in which nearly every message has a data quality issue.

All data is synthetic, and the malformed bodies are intentional. Values are sampled from short
lists so that IDs, timestamps and prices collide often.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import archived, envelope

PASSENGERS = ["P0", "P0", "P1", "P1", "p1", ""]
PRICING_IDS = (
    ["101FZW"] * 4 + ["202XTM"] * 3 + ["303FZW", "404LRAx", "505BAG", "77", "1é3FZW"]
)
PRICES = [
    "25.00",
    "25",
    "40.5",
    "0",
    "-3.10",
    "N/A",
    "1,200",
    "12.345",
    "1234567890",
    "9\n",
    " 9",
]
NUMBERS = [
    "0",
    "0",
    "1",
    "1",
    " 1 ",
    "+2",
    "007",
    "-1",
    "10",
    "x",
    "1.0",
    "\t1",
    "",
    "9999999999",
]
TIMES = ["2025-04-01T12:05:00"] * 3 + [
    "2025-05-02T08:00:00",
    "2025-02-30T08:00:00",
    "TBD",
    "",
]
FEATURES = ["SEAT_AVAILABLE"] * 3 + ["SEAT_OCCUPIED"] * 2 + ["seat_available", "WINDOW"]
KEYS = [
    "tier",
    "tier",
    "miles",
    "promo",
    "meal.kind v2",
    "région",
    "a`b",
    "salesCity",
    "",
]
ANNOTATIONS = [
    *(f"__rule_lookup_{kind}_1GL" for kind in ("id", "row", "row", "ver")),
    "__rule_lookup_row_2AB",
    "__rule_lookup_row_2ABC",
    "__rule_lookup_row",
    "_rule_lookup_row_1GL",
    "BE 7Day",
    "rfisc",
    "RFISC",
]
MALFORMED_BODIES = [
    None,
    b"",
    b"  ",
    b"\xff\xfe\x00",
    b"no answer",
    b"null",
    b"17",
    b'{"request.transactionId": "T1"',
    b'{"request.transactionId": "T1"} trailing',
    b'{"request.transactionId": "T1"}{"request.transactionId": "T2"}',
    b'[{"request.transactionId": "T1"}]',
    b'{"request.transactionId": "T\xff"}',
]


class NullableRandom(random.Random):
    """Random generator that occasionally returns nulls in place of values."""

    def value(self, choices):
        return None if self.random() < 0.06 else self.choice(choices)

    def items(self, factory, max_items=3):
        if self.random() < 0.08:
            return self.choice([None, []])
        return [
            None if self.random() < 0.04 else factory()
            for _ in range(self.randint(1, max_items))
        ]

    def time(self, first_day: int, num_days: int) -> datetime:
        return datetime(2025, 3, first_day) + timedelta(
            days=self.randrange(num_days),
            minutes=self.choice([0, 0, 29, 30, 60, 150, 179, 1439]),
            microseconds=self.choice([0, 0, 0, 1, 999_999]),
        )


def generate_edge_case_message(rng: NullableRandom, case_clashes: bool = False) -> dict:
    keys = KEYS + ["Tier"] * case_clashes
    pricing_ids = PRICING_IDS + ["101fzw"] * case_clashes

    def make_flight_fields():
        return {
            "flight": rng.value(["F1", "F1", "F2"]),
            "cabin": rng.value(["Y", "Y", "Y", "y "]),
            "departureTime": rng.value(TIMES),
            "originAirport": rng.value(["AAA"]),
            "destinationAirport": rng.value(["BBB", "CCC"]),
        }

    def make_leg():
        return make_flight_fields() | {
            "aircraftEquipmentId": rng.value(["E1", "E2"]),
            "exitAvailableSeatCount": rng.value([0, 1]),
            "regularAvailableSeatCount": rng.value([0, 1, 2]),
        }

    def make_reference():
        return {
            "isJourney": rng.choice([None, None, None, True, False]),
            "paxReference": rng.choice([None, None, None, "P9", *PASSENGERS]),
            "tripSegmentReference": rng.choice([None] * 8 + NUMBERS),
        }

    def make_attribute():
        return {
            "key": rng.value(keys),
            "value.numberValue": rng.choice(
                [None] * 6 + [900, 500.5, 1e7, 0.0001, -2.5]
            ),
            "value.stringValue": rng.choice([None, "GOLD", "GOLD", "gold ", ""]),
            "references": rng.items(make_reference, 2),
        }

    def make_features():
        return rng.items(lambda: {"description": rng.value(FEATURES)}, 2)

    def make_seat():
        return {
            "seatId": rng.value("AB"),
            "features": make_features(),
            "pricingReferences": rng.items(
                lambda: {"pricingId": rng.value(pricing_ids)}, 2
            ),
        }

    def make_seat_map():
        def make_seat_row():
            return {
                "id": rng.value("12"),
                "features": make_features(),
                "seats": rng.items(make_seat),
            }

        return {"seatRows": rng.items(make_seat_row, 2)}

    def make_annotation():
        name = rng.value(ANNOTATIONS)
        return {"name": name, "values": rng.items(lambda: rng.value(NUMBERS), 2)}

    def make_itinerary():
        return {
            "legs": rng.items(
                lambda: {"distance": rng.value([100]), "aircraft": "A1"}, 2
            )
        }

    def make_tax():
        price = rng.value(PRICES)
        display_price = rng.value(["0", "15.5"])
        return {"code": "US", "price": price, "displayPrice": display_price}

    def make_service():
        return {
            "price": rng.value(PRICES[:5] * 2 + PRICES),
            "displayPrice": rng.value(PRICES),
            "displayTotal": rng.value(PRICES),
            "subcode": rng.value(["FZW", "XTM"]),
            "commercialName": rng.value(["Seat", "Bag"]),
            "mustCheckAvailability": rng.value([True, False]),
            "taxes": rng.items(make_tax, 2),
            "annotations": rng.items(make_annotation, 7),
            "segments": rng.items(make_itinerary, 2),
        }

    def make_passenger():
        codes = rng.items(lambda: rng.value(["ADT", "CHD"]), 2)
        return {"id": rng.value(PASSENGERS), "ptcs": codes}

    def make_pricing():
        return {
            "pricingId": rng.value(pricing_ids),
            "optionalServices": rng.items(make_service, 2),
        }

    return {
        "request.transactionId": rng.value(
            ["HOT", *(f"T{rng.randrange(90)}" for _ in range(2))]
        ),
        "request.criteria.accountCodes": rng.items(lambda: rng.value(["AC1", "AC2"])),
        "request.criteria.displayCurrency": rng.value(["QDL", "qdl"]),
        "request.criteria.merchandisingPos": rng.value(["WEB", "APP"]),
        "request.criteria.salesCity": rng.value(["XQM", " XQM"]),
        "request.criteria.passengers": rng.items(make_passenger),
        "request.criteria.segments": rng.items(
            lambda: make_flight_fields() | {"seatMaps": rng.items(make_leg, 2)}
        ),
        "request.criteria.optionalServiceMatches": rng.items(make_attribute, 4),
        "response.segments": rng.items(
            lambda: {"seatMaps": rng.items(make_seat_map, 2)}
        ),
        "response.pricings": rng.items(make_pricing, 4),
    }


def generate_edge_case_tables(seed: int, size: int = 150) -> dict[str, list[dict]]:
    rng = NullableRandom(seed)
    messages = [
        archived(
            message_id,
            generate_edge_case_message(rng, case_clashes=True),
            rng.time(19, 10),
        )
        for message_id in rng.sample(range(-50, 10 * size), size)
    ]

    def make_body():
        extra_fields = {
            "note": rng.choice([1, 2.5, "x", True, None]),
            "trace": {"hops": [], "id": None},
        }
        message = generate_edge_case_message(rng) | (
            extra_fields if rng.random() < 0.2 else {}
        )
        return json.dumps(
            message, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )

    bodies = (
        [make_body().encode() for _ in range(size)]
        + MALFORMED_BODIES
        + [b"{}", b' {"beat": 1}\n']
    )
    bodies += rng.sample(bodies, size // 8)
    envelope_ids = rng.sample(range(-(2**40), 2**40), len(bodies))
    files = [
        "0/2025/03/26/000000",
        "0/2025/03/26/000000.avro",
        "1/2025/03/30/120000",
        "../loose",
    ]
    envelopes = [
        envelope(
            envelope_id, body, rng.time(26, 6), rng.value(["a", "b"]), rng.choice(files)
        )
        for envelope_id, body in zip(envelope_ids, bodies)
    ]

    def make_choice(choice_id):
        message = rng.choice(messages)
        delay = timedelta(
            minutes=rng.choice([-1, 0, 5, 30]), microseconds=rng.choice([0, 0, 1])
        )
        return {
            "choice_id": choice_id,
            "chosen_at": message["received_at"] + delay,
            "transaction_id": rng.value([message["transaction_id"]] * 9 + ["unknown"]),
            "passenger_id": rng.value(PASSENGERS),
            "segment_no": rng.value([0, 0, 0, 1, 1, -1, 5]),
            "leg_no": rng.value([0, 0, 0, 1, -1]),
            "seat_no": rng.value(["1A", "2B"]),
            "seat_type": rng.choice(["FZW", "FZW", "XTM", "BAG", "", None]),
            "paid": rng.value([Decimal("25.00"), Decimal("31.75")]),
        }

    choices = [make_choice(choice_id) for choice_id in range(2 * size)]
    return {
        "offer_messages": messages,
        "offer_envelopes": envelopes + rng.choices(envelopes, k=size // 6),
        "seat_choices": choices + rng.choices(choices, k=size // 3),
        "seat_types": [
            {"seat_type": "FZW", "cabin_zone": "forward", "placement": "window"},
            {"seat_type": "XTM", "cabin_zone": "exit", "placement": "middle"},
            {"seat_type": "LRA", "cabin_zone": "forward", "placement": "aisle"},
        ],
        "catalog_rows": [
            {"table_code": "1GL", "row_no": 0, "valid_from": date(2025, 3, 22)},
            {"table_code": "1GL", "row_no": 1, "valid_to": date(2025, 3, 24)},
            {"table_code": "2AB", "row_no": 7},
            {"table_code": "9ZZ", "row_no": 1},
        ],
    }
