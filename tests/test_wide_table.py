"""Tests for the wide offer table, using one hand-verified message and small variations of it."""

import pytest

from flatseat.flatten.layout import Layout
from flatseat.flatten.options import FlattenOptions
from flatseat.flatten.request import header_rows, leg_rows, passenger_rows, segment_rows
from flatseat.flatten.seats import inventory_rows
from flatseat.operators.aggregates import DomainTooLargeError
from flatseat.operators.columns import NameClashError
from flatseat.plans.tables.offers import flatten_envelopes
from tests.example import attribute, make_example_message, seat
from tests.support import archived, envelope, make_df, setting

LAYOUT = Layout(["miles", "promo", "tier", "trip"], ["MAW", "PPP"], keep_others=False)
PASSENGERS = "request.criteria.passengers"
SEGMENTS = "request.criteria.segments"
ATTRIBUTES = "request.criteria.optionalServiceMatches"
SEAT_COLUMNS = ("MAW_count", "MAW_available", "PPP_count", "PPP_available")


@pytest.fixture
def message():
    return make_example_message()


@pytest.fixture
def flatten(spark):
    def flatten_to_rows(*messages, layout=LAYOUT, **options):
        rows = [
            envelope(envelope_id, body) for envelope_id, body in enumerate(messages)
        ]
        envelopes = make_df(spark, "offer_envelopes", rows)
        table = flatten_envelopes(envelopes, layout, FlattenOptions(**options))
        return table.drop("envelope_id", "pricing_idx").toArrow().to_pylist()

    return flatten_to_rows


def distinct(rows, *columns):
    def to_hashable(value):
        return tuple(value) if isinstance(value, list) else value

    return {tuple(to_hashable(row[column]) for column in columns) for row in rows}


def get_first_row_seats(message):
    return message["response.segments"][0]["seatMaps"][0]["seatRows"][0]["seats"]


def test_row_counts_at_each_flattening_level(spark, message):
    messages = make_df(spark, "offer_messages", [archived(1, message)])
    transforms = (header_rows, passenger_rows, segment_rows, leg_rows, inventory_rows)
    assert [transform(messages).count() for transform in transforms] == [1, 2, 6, 6, 4]


def test_builds_full_table_with_inferred_layout(flatten, message):
    rows = flatten(message, layout=None)
    assert (len(rows), len(rows[0])) == (12, 44)
    assert list(rows[0])[18:26] == [
        "osm_miles",
        "osm_promo",
        "osm_tier",
        "osm_trip",
        *SEAT_COLUMNS,
    ]
    assert distinct(rows, "accountCodes", "osm_trip") == {("AC1", ("OW",))}
    assert distinct(rows, *SEAT_COLUMNS) == {(3, 1, 1, 1)}
    assert distinct(
        rows, "passengerId", "seg_idx", "osm_miles", "osm_tier", "osm_promo"
    ) == {
        ("P0", 0, ("500.5",), ("GOLD",), ()),
        ("P0", 1, ("900.0",), ("GOLD",), ("X",)),
        ("P1", 0, ("500.5",), (), ("X",)),
        ("P1", 1, ("900.0",), (), ("X",)),
    }
    offer_columns = (
        "resp_pricing_pricingId",
        "optionalServices_price",
        "optionalServices_taxes",
    )
    assert distinct(rows, *offer_columns, "annotation_names", "annotation_values") == {
        (
            "MAW",
            "25.00",
            ("1.88", "0.50"),
            ("1GL", "rfisc", "2AB"),
            ("7", "0B5", "3", "4"),
        ),
        ("PPP", "40.00", None, ("BE 7Day",), ("Y",)),
    }


def test_match_all_requires_every_referenced_target_to_match(flatten, message):
    promo_rows = [row for row in flatten(message, match="all") if row["osm_promo"]]
    assert distinct(promo_rows, "passengerId", "seg_idx") == {("P1", 1)}


@pytest.mark.parametrize(("match", "expected"), [("any", ("OW",)), ("all", ())])
def test_false_journey_flag_applies_only_with_match_any(
    flatten, message, match, expected
):
    message[ATTRIBUTES][0] = attribute("trip", "OW", {"isJourney": False})
    assert distinct(flatten(message, match=match), "osm_trip") == {(expected,)}


def test_attribute_repeats_per_reference_and_prefers_numeric_value(flatten, message):
    two_ref_attribute = attribute("trip", 2, {"isJourney": True}, {"isJourney": True})
    message[ATTRIBUTES][0] = two_ref_attribute | {"value.stringValue": "OW"}
    message[ATTRIBUTES].append(
        attribute("trip", "never", {"tripSegmentReference": "x"})
    )
    assert distinct(flatten(message), "osm_trip") == {(("2.0", "2.0"),)}


def test_seats_can_be_counted_per_leg(flatten, message):
    rows = flatten(message, layout=None, seat_scope="leg", leg_fields=True)
    assert len(rows[0]) == 52
    assert distinct(rows, "seg_seatMaps_aircraftEquipmentId", *SEAT_COLUMNS) == {
        ("E1", 2, 1, 0, 0),
        ("E2", 0, 0, 1, 1),
        ("E3", 1, 0, 0, 0),
    }


def test_keeps_only_first_valid_delivery(flatten, message):
    rows = flatten(
        b'{"request.transactionId": "T1"',
        message,
        message,
        make_example_message(price="1"),
    )
    assert len(rows) == 12
    assert distinct(rows, "optionalServices_price", "MAW_count") == {
        ("25.00", 3),
        ("40.00", 3),
    }


@pytest.mark.parametrize(
    ("ptcs", "size", "codes"), [("first", 12, "ADT CHD"), ("all", 18, "ADT CHD MIL")]
)
def test_extra_ptcs_do_not_inflate_seat_counts(flatten, message, ptcs, size, codes):
    message[PASSENGERS].append({"id": "P0", "ptcs": ["MIL", "ADT"]})
    rows = flatten(message, ptcs=ptcs)
    assert len(rows) == size
    assert distinct(rows, "ptcs", "MAW_count") == {(code, 3) for code in codes.split()}


def test_incomplete_messages_are_dropped_unless_keep_empty_is_set(flatten):
    array_fields = (
        PASSENGERS,
        SEGMENTS,
        ATTRIBUTES,
        "response.segments",
        "response.pricings",
    )
    overrides = [{key: value} for key in array_fields for value in (None, [])]
    incomplete = [
        make_example_message(str(override)) | override for override in overrides
    ]
    null_id_messages = [make_example_message(None), make_example_message(None)]
    assert flatten(*incomplete, *null_id_messages) == []

    rows = flatten(*incomplete, *null_id_messages, keep_empty=True)
    assert len(distinct(rows, "transactionId")) == len(incomplete) + 1
    assert sum(row["transactionId"] is None for row in rows) == 2 * (2 * 4 * 3)


def test_passenger_without_attributes_is_dropped(flatten, message):
    message[ATTRIBUTES] = [attribute("tier", "GOLD", {"paxReference": "P0"})]
    assert [row["passengerId"] for row in flatten(message)] == ["P0"] * 6


def test_counts_status_entries_of_seats_with_seat_type(flatten, message):
    get_first_row_seats(message)[0] = seat(
        "A", ["SEAT_AVAILABLE", "SEAT_OCCUPIED"], ["101MAW"]
    )
    get_first_row_seats(message)[2] = seat("C", ["SEAT_AVAILABLE"], [])
    get_first_row_seats(message).append(seat("D", ["SEAT_AVAILABLE"], [None, "101MAW"]))
    assert distinct(flatten(message), "MAW_count", "MAW_available") == {(4, 1)}


def test_annotations_require_exact_match_and_allow_missing_values(flatten, message):
    message["response.pricings"][1]["optionalServices"][0]["annotations"] = [
        {"name": "_rule_lookup_row_9XX", "values": ["1"]},
        {"name": "rfisc"},
    ]
    rows = [row for row in flatten(message) if row["resp_pricing_pricingId"] == "PPP"]
    assert distinct(rows, "annotation_names", "annotation_values") == {(("rfisc",), ())}


def test_annotation_prefix_and_names_are_configurable(flatten, message):
    rows = flatten(message, annotation_prefix="__rule_lookup_ver", annotation_names=[])
    assert distinct(rows, "resp_pricing_pricingId", "annotation_names") == {
        ("PAW", ("1GL",))
    }


def test_pricings_with_same_seat_type_produce_separate_rows(flatten, message):
    message["response.pricings"][1]["pricingId"] = "202MAW"
    message["request.criteria.accountCodes"] = []
    rows = flatten(message)
    assert len(rows) == 12
    assert distinct(rows, "resp_pricing_pricingId", "accountCodes") == {("MAW", None)}


def test_pivot_column_names_support_arbitrary_strings(flatten, message):
    get_first_row_seats(message).append(seat("D", ["SEAT_AVAILABLE"], ["101123"]))
    keys = ("a.b c", "x`y", "salesCity", "${z}", None)
    message[ATTRIBUTES] += [attribute(key, "v") for key in keys]
    row = flatten(message, layout=None)[0]
    assert row["123_count"] == 1
    assert (
        row["osm_a.b c"]
        == row["osm_x`y"]
        == row["osm_salesCity"]
        == row["osm_${z}"]
        == ["v"]
    )
    assert row["salesCity"] == "BOS"


def test_inferred_name_collision_raises_or_suffixes_less_frequent_name(
    flatten, message
):
    message[ATTRIBUTES].append(attribute("Tier", "rare"))
    with pytest.raises(NameClashError, match="osm_Tier"):
        flatten(message, layout=None, number_clashes=False)
    rows = flatten(message, make_example_message("T2"), layout=None)
    assert distinct(rows, "transactionId", "osm_Tier_2") == {
        ("T1", ("rare",)),
        ("T2", ()),
    }
    assert distinct(rows, "osm_tier") == {(("GOLD",),), ((),)}


def test_keys_outside_declared_layout_are_kept_in_map_columns(flatten, message):
    row = flatten(message, layout=Layout(["tier"], ["PPP"]))[0]
    assert (row["passengerId"], row["osm_tier"], row["PPP_count"]) == (
        "P0",
        ["GOLD"],
        1,
    )
    assert dict(row["other_attributes"]) == {"trip": ["OW"], "miles": ["500.5"]}
    assert dict(row["other_seats"]) == {"MAW": {"seat_count": 3, "seats_available": 1}}


def test_extending_layout_preserves_existing_column_names():
    initial = Layout().widened(["tier", "Tier"], ["osm"])
    extended = initial.widened(["Tier_2", "count", "tier"], ["OSM"])
    assert initial.plain_names.items() < extended.plain_names.items()
    assert extended.attribute_columns == [
        "osm_tier",
        "osm_Tier_2",
        "osm_Tier_2_2",
        "osm_count_2",
    ]
    assert extended.seat_columns == [
        "osm_count",
        "osm_available",
        "OSM_count_3",
        "OSM_available_2",
    ]


def test_options_add_itinerary_fields_and_aligned_row_vectors(flatten, message):
    legs_by_segment = [{"distance": 10, "aircraft": "A1"}], [
        None,
        {"distance": 30, "aircraftFamily": "F"},
    ]
    service = message["response.pricings"][0]["optionalServices"][0]
    service["segments"] = [{"legs": legs} for legs in legs_by_segment]
    service["annotations"].append({"name": "__rule_lookup_row_9ZZ", "values": ["x"]})
    rows = flatten(message, itinerary=True, row_vectors=True)
    assert distinct(rows, "resp_pricing_pricingId", "table_names", "table_rows") == {
        ("MAW", ("1GL", "9ZZ", "2AB"), (7, None, 3)),
        ("PPP", (), ()),
    }
    maw_rows = [row for row in rows if row["resp_pricing_pricingId"] == "MAW"]
    fields = ("seg_idx", "seg_seatMaps_idx", "distance", "aircraft", "aircraftFamily")
    assert distinct(maw_rows, *fields) == {
        (0, 0, 10, "A1", None),
        (1, 0, None, None, None),
        (1, 1, 30, None, "F"),
    }


def test_declared_layout_rejects_name_collisions():
    with pytest.raises(NameClashError, match="osm_Tier"):
        Layout(["tier", "Tier"])
    with pytest.raises(NameClashError):
        Layout(["count"], ["osm"])


def test_exceeding_pivot_max_values_raises(spark, flatten, message):
    with setting(spark, "spark.sql.pivotMaxValues", 5), pytest.raises(
        DomainTooLargeError
    ):
        flatten(message, layout=None)


def test_rejects_unknown_option_values():
    with pytest.raises(ValueError, match="seat_scope"):
        FlattenOptions(seat_scope="segment")
