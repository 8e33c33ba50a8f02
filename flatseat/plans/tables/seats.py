"""Flat tables of the seat maps in responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.layout import STANDARD_LAYOUT
from flatseat.flatten.request import ROW_KEY
from flatseat.flatten.seats import inventory_rows, leg_tallies
from flatseat.flatten.wide import seat_counts
from flatseat.functions.arrays import array_length
from flatseat.functions.request import (
    coded_passenger_ids,
    leg_at,
    passenger_legs,
    transaction_id,
)
from flatseat.functions.seats import message_seats, seat_tally
from flatseat.operators.columns import compute_once, spread_array
from flatseat.operators.joins import join_lookup
from flatseat.operators.unnest import unnest_fields
from flatseat.schema import LEG_FLIGHTS, PASSENGER_LEGS, SEAT_MARKS
from flatseat.sources.tables import read_messages, read_seat_types


def seat_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per priced seat and status, with the seat type and a 0/1 availability flag."""
    messages = read_messages(spark, data_dir, "transaction_id", "response_segments")
    return inventory_rows(messages).drop("received_at")


def seat_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger and leg with message-level total and available seat counts by type.

    Messages in which no seat has both a type and a status produce no rows.
    """
    digests = compute_once(
        read_messages(spark, data_dir, *PASSENGER_LEGS, *SEAT_MARKS),
        "message_id",
        transaction_id(),
        slots=passenger_legs(coded_passenger_ids()),
        tally=seat_tally(message_seats()),
    )
    with_counts = digests.filter(array_length("tally") > 0).withColumn(
        "counts", seat_counts("tally", STANDARD_LAYOUT)
    )
    rows = unnest_fields(with_counts, "slots").select("message_id", *ROW_KEY, "counts")
    return spread_array(rows, "counts", STANDARD_LAYOUT.seat_columns).drop("counts")


def seat_availability_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and available seats per response leg and seat type, including unknown types."""
    messages = read_messages(
        spark,
        data_dir,
        *LEG_FLIGHTS,
        "segments.seatmaps.aircraftequipmentid",
        *SEAT_MARKS
    )
    request_leg = leg_at("segments", "seg_idx", "seg_seatMaps_idx")
    legs = unnest_fields(messages, leg_tallies()).select(
        "message_id",
        "seg_idx",
        "seg_seatMaps_idx",
        request_leg["flight"].alias("flight"),
        request_leg["aircraftequipmentid"].alias("aircraftEquipmentId"),
        F.inline("tally"),
    )
    cabin_zones = read_seat_types(spark, data_dir).select("seat_type", "cabin_zone")
    return join_lookup(legs, cabin_zones, ["seat_type"], "left").select(
        "message_id",
        "seg_idx",
        "seg_seatMaps_idx",
        "seat_type",
        "flight",
        "aircraftEquipmentId",
        "cabin_zone",
        "seat_count",
        "seats_available",
    )
