"""Flatten the request at each nesting level: header, passengers, segments, legs and attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import get_delivery_columns
from flatseat.functions.arrays import bind, distinct_non_null, make_struct
from flatseat.functions.request import (
    filter_applicable_references,
    attribute_references,
    coded_passenger_ids,
    extract_header,
    passenger_legs,
    transaction_id,
    filter_references_by_key,
)
from flatseat.functions.scope import Match
from flatseat.operators.columns import compute_once, promote_fields
from flatseat.operators.unnest import Level, unnest_fields, unnest_indexed_path
from flatseat.schema import LEG_FIELDS, SEGMENT_FIELDS, STORED_COLUMNS, stored_names

# Composite key intended to identify a passenger on a leg.
ROW_KEY = ("transactionId", "passengerId", "seg_idx", "seg_seatMaps_idx")

SALE_COLUMNS = ("accountCodes", "displayCurrency", "merchandisingPos", "salesCity")
SEGMENT_COLUMNS = tuple(f"seg_{name}" for name in SEGMENT_FIELDS)
LEG_COLUMNS = tuple(f"seg_seatMaps_{name}" for name in LEG_FIELDS)

CODE_PATH = (
    Level("passengers", "passenger_idx", "passenger"),
    Level("ptcs", "ptc_idx", "ptcs"),
)
SEGMENT_PATH = (Level("segments", "seg_idx", "segment"),)
LEG_PATH = (*SEGMENT_PATH, Level("seatmaps", "seg_seatMaps_idx", "leg"))
ATTRIBUTE_PATH = (Level("service_matches", "attribute_idx", "attribute"),)
REFERENCE_PATH = (*ATTRIBUTE_PATH, Level("references", "reference_idx", "reference"))

_CODE_POSITIONS = ("passenger_idx", "ptc_idx")
_PASSENGER_COLUMNS = ("transactionId", "passengerId", "ptcs", *SALE_COLUMNS)


def header_rows(messages: DataFrame) -> DataFrame:
    """Return one row per message with its header fields and delivery columns."""
    return messages.withColumns(extract_header()).drop(*STORED_COLUMNS.values())


def passenger_rows(messages: DataFrame) -> DataFrame:
    """Return one row per passenger entry and passenger type code, with the header fields."""
    passengers = _explode_passengers(messages.withColumns(extract_header()))
    return passengers.select(
        *get_delivery_columns(messages), *_CODE_POSITIONS, *_PASSENGER_COLUMNS
    )


def segment_rows(messages: DataFrame) -> DataFrame:
    """Explode each passenger row by segment, including segments with no legs."""
    segments = unnest_indexed_path(
        _explode_passengers(messages.withColumns(extract_header())), SEGMENT_PATH
    )
    return with_segment_fields(segments).select(
        *get_delivery_columns(messages),
        *_CODE_POSITIONS,
        "seg_idx",
        *_PASSENGER_COLUMNS,
        *SEGMENT_COLUMNS,
    )


def leg_rows(messages: DataFrame) -> DataFrame:
    """Explode each passenger row by leg, adding the segment and leg fields."""
    legs = unnest_indexed_path(
        _explode_passengers(messages.withColumns(extract_header())), LEG_PATH
    )
    return with_leg_fields(with_segment_fields(legs)).select(
        *get_delivery_columns(messages),
        *_CODE_POSITIONS,
        *ROW_KEY,
        "ptcs",
        *SALE_COLUMNS,
        *SEGMENT_COLUMNS,
        *LEG_COLUMNS,
    )


def build_keyed_leg_rows(messages: DataFrame) -> DataFrame:
    """Explode to the grain of `leg_rows` with the row key, keeping `segment` and `leg` as structs.

    Supports messages read with a pruned schema and preserves all input columns.
    """
    return unnest_indexed_path(
        _explode_passengers(messages.select("*", transaction_id())), LEG_PATH
    )


def build_attribute_rows(messages: DataFrame, match: Match = "any") -> DataFrame:
    """Return one row per passenger, leg and applicable attribute key, with the key's values.

    This long format supports arbitrary keys, including ones that differ only in case.
    """

    def group_by_key(references: Column) -> Column:
        def build_entry(key: Column) -> Column:
            return make_struct(
                attribute_key=key,
                attribute_values=filter_references_by_key(references, key)["value"],
            )

        return F.transform(distinct_non_null(references["key"]), build_entry)

    delivery_columns = get_delivery_columns(messages)
    digests = compute_once(
        messages,
        *delivery_columns,
        transaction_id(),
        slots=passenger_legs(coded_passenger_ids()),
        references=attribute_references(),
    )
    applicable_refs = filter_applicable_references(
        "references", F.col("passengerId"), F.col("seg_idx"), match
    )
    return unnest_fields(digests, "slots").select(
        *delivery_columns, *ROW_KEY, F.inline(bind(applicable_refs, group_by_key))
    )


def with_segment_fields(df: DataFrame) -> DataFrame:
    """Add the `SEGMENT_COLUMNS` from the struct column `segment`."""
    return promote_fields(df, "segment", stored_names(SEGMENT_FIELDS), "seg_")


def with_leg_fields(df: DataFrame) -> DataFrame:
    """Add the `LEG_COLUMNS` from the struct column `leg`."""
    return promote_fields(df, "leg", stored_names(LEG_FIELDS), "seg_seatMaps_")


def _explode_passengers(messages: DataFrame) -> DataFrame:
    return unnest_indexed_path(messages, CODE_PATH).withColumn(
        "passengerId", F.col("passenger.id")
    )
