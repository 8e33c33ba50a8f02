"""Jobs that explode a message's nested arrays into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.request import LEG_PATH
from flatseat.flatten.seats import SEAT_ROW_PATH
from flatseat.operators.unnest import (
    unnest,
    unnest_deep,
    unnest_indexed,
    unnest_indexed_path,
    unnest_path,
    unnest_product,
    unnest_zip,
    unnest_zip_indexed,
)
from flatseat.schema import LEG_FLIGHTS, PRICES, SEATS
from flatseat.sources.tables import read_messages


def passenger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per passenger entry, keeping its passenger type codes as an array."""
    passengers = unnest(
        read_messages(spark, data_dir, "passengers"), "passengers", "passenger"
    )
    return passengers.select(
        "message_id", F.col("passenger.id").alias("passengerId"), "passenger.ptcs"
    )


def passenger_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per passenger entry and passenger type code."""
    messages = read_messages(spark, data_dir, "passengers")
    codes = unnest_path(messages, {"passenger": "passengers", "code": "ptcs"})
    return codes.select(
        "message_id", F.col("passenger.id").alias("passengerId"), "code"
    )


def numbered_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request segment with the index that attributes use to reference it."""
    messages = read_messages(spark, data_dir, "segments.flight")
    segments = unnest_indexed(messages, "segments", "seg_idx", "segment")
    return segments.select("message_id", "seg_idx", "segment.flight")


def numbered_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request leg with its segment index and its index within that segment."""
    legs = unnest_indexed_path(read_messages(spark, data_dir, *LEG_FLIGHTS), LEG_PATH)
    return legs.select("message_id", "seg_idx", "seg_seatMaps_idx", "leg.flight")


def attribute_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-message cross product of passenger entries, segments and attribute keys."""
    arrays = {
        "passengerId": "passengers.id",
        "seg_flight": "segments.flight",
        "attribute_key": "service_matches.key",
    }
    messages = read_messages(spark, data_dir, *arrays.values())
    return unnest_product(messages, arrays).select("message_id", *arrays)


def response_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode four array levels into one row per response seat, with features and pricing ids."""
    return unnest_deep(read_messages(spark, data_dir, SEATS), SEATS, "seat").select(
        "message_id",
        F.col("seat.seatid").alias("seatId"),
        F.col("seat.features.description").alias("features"),
        F.col("seat.pricingreferences.pricingid").alias("pricing_ids"),
    )


def seats_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each seat row's ids, features and pricing references and explode to one row per seat."""
    seat_rows = unnest_indexed_path(
        read_messages(spark, data_dir, SEATS), SEAT_ROW_PATH
    )
    arrays = {
        "seatId": "seat_row.seats.seatid",
        "features": "seat_row.seats.features",
        "references": "seat_row.seats.pricingreferences",
    }
    return unnest_zip(seat_rows, arrays).select(
        "message_id",
        *(level.index for level in SEAT_ROW_PATH),
        "seatId",
        F.col("features.description").alias("features"),
        F.col("references.pricingid").alias("pricing_ids"),
    )


def numbered_pricings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pricing's id and service prices, with an index to distinguish duplicate ids."""
    arrays = {
        "pricingId": "pricings.pricingid",
        "services": "pricings.optionalservices",
    }
    return unnest_zip_indexed(
        read_messages(spark, data_dir, *PRICES), arrays, "pricing_idx"
    ).select(
        "message_id",
        "pricing_idx",
        "pricingId",
        F.col("services.price").alias("service_prices"),
    )
