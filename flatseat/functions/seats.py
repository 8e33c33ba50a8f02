"""Expressions for response seat maps.

A *status feature* is a seat feature that flags the seat as available or occupied. Counts are of
status features, so a seat with both is counted twice and a blocked seat is not counted. A seat is
*typed* if its first pricing reference has an id.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatseat.functions.arrays import (
    ColumnOrName,
    as_column,
    bind,
    count_equal,
    count_where,
    flatten_nested,
    distinct_non_null,
    first_element,
    flat_map,
    make_struct,
)
from flatseat.functions.request import leg_at
from flatseat.functions.scalars import slice_code

# Feature descriptions that indicate a seat's status.
AVAILABLE = "SEAT_AVAILABLE"
OCCUPIED = "SEAT_OCCUPIED"
SEAT_STATUSES = (AVAILABLE, OCCUPIED)


def seat_type(pricing_id: ColumnOrName) -> Column:
    """Extract the three letters after a pricing id's three digits, e.g. `FZW` from `101FZW`."""
    return slice_code(pricing_id, 4, 3)


def get_seat_type(seat: Column) -> Column:
    """Return the seat type from a seat's first pricing reference."""
    return seat_type(first_element(seat["pricingreferences"])["pricingid"])


def message_seats(segments: ColumnOrName = "response_segments") -> Column:
    """Return all seats across all legs of the response."""
    return flatten_nested(segments, "seatmaps", "seatrows", "seats")


def leg_seats(response_leg: Column) -> Column:
    """Return all seats of one response leg."""
    return flatten_nested(response_leg["seatrows"], "seats")


def seats_at(seg_idx: ColumnOrName, leg_idx: ColumnOrName) -> Column:
    """Return all seats of the response leg at the given segment and leg indices."""
    return leg_seats(leg_at("response_segments", seg_idx, leg_idx))


def typed_seats(seats: ColumnOrName) -> Column:
    """Return the seats that have a seat type."""
    return F.filter(seats, lambda seat: get_seat_type(seat).isNotNull())


def has_status(seat: Column, statuses: Sequence[str] = SEAT_STATUSES) -> Column:
    """Check whether a seat has any of the given statuses; a null result means false."""
    return F.exists(
        seat["features"], lambda feature: feature["description"].isin(*statuses)
    )


def count_statuses(
    seats: ColumnOrName, statuses: Sequence[str] = SEAT_STATUSES
) -> Column:
    """Count the seat features that match any of the given statuses."""
    return count_where(
        flatten_nested(seats, "features"), lambda f: f["description"].isin(*statuses)
    )


def has_typed_seat_status(seats: ColumnOrName) -> Column:
    """Check whether any typed seat has a status feature. The result is never null."""
    found = F.exists(
        seats, lambda seat: get_seat_type(seat).isNotNull() & has_status(seat)
    )
    return found.eqNullSafe(True)


def seat_types_with_status(seats: ColumnOrName) -> Column:
    """Return the distinct types of the seats that have a status feature."""
    return distinct_non_null(
        F.transform(seats, lambda s: F.when(has_status(s), get_seat_type(s)))
    )


def seat_tally(seats: Column) -> Column:
    """Return (seat_type, seat_count, seats_available) for each seat type with a status feature."""

    def get_status_keys(seat: Column) -> Column:
        def encode_status(description: Column) -> Column:
            available, occupied = (
                F.concat(F.lit(flag), get_seat_type(seat)) for flag in "10"
            )
            return F.when(description == AVAILABLE, available).when(
                description == OCCUPIED, occupied
            )

        return F.transform(seat["features"]["description"], encode_status)

    # Keys are "1" (available) or "0" (occupied) plus the seat type, so array functions can count them.
    def count_by_type(status_keys: Column) -> Column:
        def build_entry(type_code: Column) -> Column:
            available, occupied = (
                count_equal(status_keys, F.concat(F.lit(flag), type_code))
                for flag in "10"
            )
            return bind(
                available,
                lambda n: make_struct(
                    seat_type=type_code, seat_count=n + occupied, seats_available=n
                ),
            )

        type_codes = F.transform(
            F.array_distinct(status_keys), lambda key: F.substr(key, F.lit(2))
        )
        return F.transform(F.array_distinct(type_codes), build_entry)

    return bind(F.array_compact(flat_map(seats, get_status_keys)), count_by_type)


def tally_counts(tally: ColumnOrName, type_codes: Column) -> Column:
    """Return a flat array of each given type's seat and available counts; zeros if it is absent."""
    tally = as_column(tally)
    counts = F.transform(
        tally, lambda e: F.array(e["seat_count"], e["seats_available"])
    )

    def look_up_counts(counts_by_type: Column) -> Column:
        return flat_map(
            type_codes, lambda code: F.coalesce(counts_by_type[code], F.lit([0, 0]))
        )

    return bind(F.map_from_arrays(tally["seat_type"], counts), look_up_counts)
