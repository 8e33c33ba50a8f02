"""Expressions for the request fields of a stored message: header, passengers, legs, attributes."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatseat.functions.arrays import (
    ColumnOrName,
    array_length,
    as_column,
    flatten_nested,
    distinct_non_null,
    first_element,
    flat_map,
    make_struct,
)
from flatseat.functions.scalars import lenient_int, merge_typed_value
from flatseat.functions.scope import Match, in_scope

# Sentinel for a segment reference that is present but unparseable; it matches no segment index.
_NO_SEGMENT = -1


def transaction_id() -> Column:
    """Return the transaction id aliased to its flat-table column name."""
    return F.col("transaction_id").alias("transactionId")


def extract_header(get_field: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Return the header columns keyed by flat-table name. Only the first account code is kept."""
    return {
        "transactionId": get_field("transaction_id"),
        "accountCodes": first_element(get_field("account_codes")),
        "displayCurrency": get_field("display_currency"),
        "merchandisingPos": get_field("merchandising_pos"),
        "salesCity": get_field("sales_city"),
    }


def passenger_ids() -> Column:
    """Return the distinct non-null passenger ids, with or without a passenger type code."""
    return distinct_non_null("passengers.id")


def coded_passenger_ids() -> Column:
    """Return the distinct ids of passengers that have a type code; null counts as one id."""
    with_codes = F.filter(
        "passengers", lambda passenger: array_length(passenger["ptcs"]) > 0
    )
    return F.array_distinct(with_codes["id"])


def passenger_id_per_code() -> Column:
    """Repeat each passenger entry's id once for each of its type codes."""
    return flat_map(
        "passengers", lambda p: F.array_repeat(p["id"], array_length(p["ptcs"]))
    )


def travellers(passengers: ColumnOrName = "passengers") -> Column:
    """Group passenger entries by id into (passengerId, codes) structs, concatenating the codes."""

    def merge_entries(passenger_id: Column) -> Column:
        entries = F.filter(
            passengers, lambda entry: entry["id"].eqNullSafe(passenger_id)
        )
        return make_struct(
            passengerId=passenger_id, codes=flatten_nested(entries, "ptcs")
        )

    return F.transform(F.array_distinct(as_column(passengers)["id"]), merge_entries)


def map_legs(
    segments: ColumnOrName, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply `func(leg, seg_idx, leg_idx)` to every leg of a request or response."""
    return flat_map(
        segments,
        lambda segment, seg_idx: F.transform(
            segment["seatmaps"], lambda leg, leg_idx: func(leg, seg_idx, leg_idx)
        ),
    )


def leg_at(
    segments: ColumnOrName, seg_idx: ColumnOrName, leg_idx: ColumnOrName
) -> Column:
    """Return the request or response leg at the given indices, or null if there is none."""
    return F.get(F.get(segments, seg_idx)["seatmaps"], leg_idx)


def leg_positions() -> Column:
    """Return one (seg_idx, seg_seatMaps_idx) struct per request leg."""
    return map_legs(
        "segments", lambda _, seg, leg: make_struct(seg_idx=seg, seg_seatMaps_idx=leg)
    )


def leg_count() -> Column:
    """Count the request legs across all segments."""
    return array_length(flatten_nested("segments", "seatmaps"))


def passenger_legs(ids: ColumnOrName) -> Column:
    """Return one (passengerId, seg_idx, seg_seatMaps_idx) struct per id and request leg."""
    return flat_map(
        ids,
        lambda passenger_id: map_legs(
            "segments",
            lambda _, seg, leg: make_struct(
                passengerId=passenger_id, seg_idx=seg, seg_seatMaps_idx=leg
            ),
        ),
    )


def attribute_references(attributes: ColumnOrName = "service_matches") -> Column:
    """Return one (key, value, is_journey, passenger, segment) struct per attribute reference."""

    def extract_references(attribute: Column) -> Column:
        value = merge_typed_value(
            attribute["value_numbervalue"], attribute["value_stringvalue"]
        )
        fields = {"key": attribute["key"], "value": value}
        return F.transform(
            attribute["references"],
            lambda r: make_struct(**fields, **_extract_scope(r)),
        )

    return flat_map(attributes, extract_references)


def reference_scopes(attributes: ColumnOrName = "service_matches") -> Column:
    """Return `attribute_references` without key and value, for jobs that only check coverage."""
    return F.transform(
        flatten_nested(attributes, "references"),
        lambda r: make_struct(**_extract_scope(r)),
    )


def filter_references_by_key(references: ColumnOrName, key: Column) -> Column:
    """Return the `attribute_references` with the given key and a non-null value, in source order."""
    return F.filter(references, lambda r: (r["key"] == key) & r["value"].isNotNull())


def filter_applicable_references(
    references: ColumnOrName,
    passenger_id: Column,
    seg_idx: Column,
    match: Match = "any",
) -> Column:
    """Return the `attribute_references` that apply to a passenger on a segment."""
    return F.filter(
        references,
        lambda reference: reference_applies(reference, passenger_id, seg_idx, match),
    )


def reference_applies(
    reference: Column, passenger_id: Column, seg_idx: Column, match: Match = "any"
) -> Column:
    """Check whether an `attribute_references` element applies to a passenger on a segment."""
    pairs = [
        (reference["passenger"], passenger_id.cast("string")),
        (reference["segment"], seg_idx),
    ]
    return in_scope(reference["is_journey"], pairs, match)


def covered(leg_keys: ColumnOrName, references: ColumnOrName) -> Column:
    """Return the `passenger_legs` to which at least one reference applies."""
    return F.filter(
        leg_keys,
        lambda key: F.exists(
            references,
            lambda reference: reference_applies(
                reference, key["passengerId"], key["seg_idx"]
            ),
        ),
    )


def _extract_scope(reference: Column) -> dict[str, Column]:
    segment_ref = reference["tripsegmentreference"]
    seg_idx = F.coalesce(lenient_int(segment_ref), F.lit(_NO_SEGMENT))
    return {
        "is_journey": reference["isjourney"],
        "passenger": reference["paxreference"].cast("string"),
        "segment": F.when(segment_ref.isNotNull(), seg_idx),
    }
