"""Flatten the response's seat maps into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import get_delivery_columns
from flatseat.functions.arrays import make_struct
from flatseat.functions.request import map_legs, leg_at, transaction_id
from flatseat.functions.scalars import status_flag
from flatseat.functions.seats import (
    AVAILABLE,
    SEAT_STATUSES,
    leg_seats,
    seat_tally,
    get_seat_type,
)
from flatseat.operators.columns import promote_fields
from flatseat.operators.filters import filter_null, filter_values
from flatseat.operators.unnest import Level, unnest_indexed_path
from flatseat.schema import stored_names

RESPONSE_LEG_PATH = (
    Level("response_segments", "seg_idx", "response_segment"),
    Level("seatmaps", "seg_seatMaps_idx", "response_leg"),
)
SEAT_ROW_PATH = (*RESPONSE_LEG_PATH, Level("seatrows", "row_idx", "seat_row"))
SEAT_PATH = (*SEAT_ROW_PATH, Level("seats", "seat_idx", "seat"))
FEATURE_PATH = (*SEAT_PATH, Level("features", "feature_idx", "feature"))

# The fields of a request leg that identify one cabin of one departure.
DEPARTURE_KEY = ("flight", "departureTime", "cabin")


def explode_departure_legs(messages: DataFrame) -> DataFrame:
    """Explode response legs, adding the request leg's `DEPARTURE_KEY`; drop incomplete keys."""
    legs = unnest_indexed_path(messages, RESPONSE_LEG_PATH).withColumn(
        "leg", leg_at("segments", "seg_idx", "seg_seatMaps_idx")
    )
    return promote_fields(legs, "leg", stored_names(DEPARTURE_KEY)).dropna(
        subset=DEPARTURE_KEY
    )


def explode_seat_statuses(messages: DataFrame) -> DataFrame:
    """Explode statuses of typed seats, adding `seat_type`, `is_available` and each nested level."""
    statuses = filter_values(
        unnest_indexed_path(messages, FEATURE_PATH),
        "feature.description",
        SEAT_STATUSES,
    )
    enriched_statuses = statuses.withColumns(
        {
            "seat_type": get_seat_type(F.col("seat")),
            "is_available": status_flag("feature.description", AVAILABLE),
        }
    )
    return filter_null(enriched_statuses, "seat_type")


def inventory_rows(messages: DataFrame) -> DataFrame:
    """Return one flat row per status of each typed seat, identified by five array indices."""
    return explode_seat_statuses(messages).select(
        *get_delivery_columns(messages),
        *(level.index for level in FEATURE_PATH),
        transaction_id(),
        F.col("seat_row.id").alias("seat_row_id"),
        F.col("seat_row.features.description").alias("seat_row_features"),
        F.col("seat.seatid").alias("seatId"),
        "seat_type",
        "is_available",
    )


def leg_tallies() -> Column:
    """Return one (seg_idx, seg_seatMaps_idx, tally) struct per response leg; see `seat_tally`."""
    return map_legs(
        "response_segments",
        lambda leg, seg_idx, leg_idx: make_struct(
            seg_idx=seg_idx, seg_seatMaps_idx=leg_idx, tally=seat_tally(leg_seats(leg))
        ),
    )
