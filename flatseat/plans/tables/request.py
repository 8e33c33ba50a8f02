"""Flat tables of request passengers, itineraries and attributes."""

from pyspark.sql import DataFrame, SparkSession

from flatseat.flatten.deliveries import keep_first_delivery
from flatseat.flatten.digest import REQUEST_JSON, digest_envelopes
from flatseat.flatten.layout import STANDARD_LAYOUT
from flatseat.flatten.request import (
    build_attribute_rows,
    header_rows,
    leg_rows,
    passenger_rows,
    segment_rows,
)
from flatseat.flatten.wide import build_request_rows
from flatseat.schema import HEADER, PASSENGER_LEGS
from flatseat.sources.payloads import readable_messages
from flatseat.sources.tables import read_envelopes, read_messages


def request_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's transaction, first account code, currency, point of sale and city."""
    return header_rows(read_messages(spark, data_dir, *HEADER)).drop("received_at")


def request_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per passenger entry and passenger type code, with the header columns."""
    return passenger_rows(read_messages(spark, data_dir, *HEADER, "passengers")).drop(
        "received_at"
    )


def request_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's indexed segments, including segments without seat maps."""
    messages = read_messages(spark, data_dir, *HEADER, "passengers", "segments")
    return segment_rows(messages).drop("received_at")


def request_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's legs, parsed directly from the raw payloads.

    Readable envelopes are deduplicated by envelope id, so repeated captures count once.
    """
    messages = readable_messages(
        read_envelopes(spark, data_dir), *HEADER, "passengers", "segments"
    )
    return leg_rows(messages.drop("enqueued_at").dropDuplicates(["envelope_id"]))


def scoped_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each attribute to the passengers and legs it applies to, with one row per key."""
    messages = read_messages(spark, data_dir, *PASSENGER_LEGS, "service_matches")
    return build_attribute_rows(messages).drop("received_at")


def flatten_request_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per passenger, type code and leg, pivoting the standard attribute keys.

    Only the first readable envelope of each transaction is used. The response is never parsed.
    """
    digests = digest_envelopes(read_envelopes(spark, data_dir), schema=REQUEST_JSON)
    first_deliveries = keep_first_delivery(digests.drop("enqueued_at"), "envelope_id")
    return build_request_rows(first_deliveries.drop("envelope_id"), STANDARD_LAYOUT)
