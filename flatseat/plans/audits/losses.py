"""Audits of rows and values dropped when flattening messages into the wide offer table.

Counts are derived from each message's array lengths, so the rows are never materialised.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.functions.arrays import (
    array_length,
    array_sum,
    count_where,
    flatten_nested,
)
from flatseat.functions.pricings import selected_annotations
from flatseat.functions.request import (
    filter_applicable_references,
    attribute_references,
    coded_passenger_ids,
    covered,
    leg_count,
    passenger_id_per_code,
    passenger_legs,
    transaction_id,
)
from flatseat.functions.scalars import first_matching_label
from flatseat.functions.seats import has_typed_seat_status, message_seats, seat_type
from flatseat.operators import quality
from flatseat.operators.columns import compute_once
from flatseat.schema import (
    LEG_FLIGHTS,
    PASSENGER_LEGS,
    SEAT_MARKS,
    SEATS,
    SERVICES,
    wire_schema,
)
from flatseat.sources.payloads import parse_envelopes
from flatseat.sources.tables import MessageReader, read_envelopes, read_messages

_CARDINALITY_PATHS = (
    *PASSENGER_LEGS,
    "service_matches",
    *SEAT_MARKS,
    f"{SERVICES}.annotations.name",
)


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each of the twelve stages from envelopes to the wide offer table."""
    parsed = parse_envelopes(
        read_envelopes(spark, data_dir), wire_schema(*_CARDINALITY_PATHS)
    )
    stages = _rows_per_stage()
    per_envelope = _profile_messages(parsed, "envelope_id", "readable").select(
        "transactionId",
        "envelope_id",
        "readable",
        F.array(*stages.values()).alias("rows"),
    )
    # Envelopes without a transaction ID form one group, which counts in the first two stages only.
    has_transaction_id = F.isnotnull("transactionId")
    per_transaction = per_envelope.groupBy("transactionId").agg(
        F.count("*").alias("envelopes"),
        F.count_if("readable").alias("readable"),
        F.when(has_transaction_id, F.min_by("rows", "envelope_id")).alias("rows"),
    )
    return quality.row_funnel(
        per_transaction,
        {
            "envelopes": F.col("envelopes"),
            "readable": F.col("readable"),
            "transactions": has_transaction_id.cast("int"),
            **{stage: F.get("rows", index) for index, stage in enumerate(stages)},
        },
    )


def message_loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message's wide offer row count, or the first reason it produces no rows."""
    profiles = _profile_messages(
        read_messages(spark, data_dir, *_CARDINALITY_PATHS), "message_id"
    )
    outcome = first_matching_label(
        no_transaction_id=F.isnull("transactionId"),
        no_passenger=array_length("usable_ids") == 0,
        no_segment=array_length("segments") == 0,
        no_leg=leg_count() == 0,
        no_attribute=F.col("row_keys") == 0,
        no_seats=~F.col("has_seats"),
        no_pricing=F.col("pricing_count") == 0,
        no_annotation=F.col("annotated") == 0,
        kept=F.lit(True),
    )
    flat_row_count = F.when(
        F.col("outcome") == "kept", F.col("row_keys") * F.col("annotated")
    )
    return profiles.withColumn("outcome", outcome).select(
        "message_id",
        "transactionId",
        "outcome",
        flat_row_count.otherwise(0).alias("flat_rows"),
    )


def missing_children(
    spark: SparkSession, data_dir: str, read: MessageReader = read_messages
) -> DataFrame:
    """For each nested array, count the parents unnesting would drop because it is null or empty."""
    messages = read(
        spark,
        data_dir,
        "passengers.ptcs",
        *LEG_FLIGHTS,
        "service_matches.references.isjourney",
        f"{SEATS}.seatid",
        f"{SERVICES}.taxes.code",
        f"{SERVICES}.annotations.name",
    )
    services = flatten_nested("pricings", "optionalservices")
    arrays = {
        "passengers": F.array("passengers"),
        "segments": F.array("segments"),
        "attributes": F.array("service_matches"),
        "response_segments": F.array("response_segments"),
        "pricings": F.array("pricings"),
        "ptcs": "passengers.ptcs",
        "request_legs": "segments.seatmaps",
        "response_legs": "response_segments.seatmaps",
        "references": "service_matches.references",
        "seat_rows": flatten_nested("response_segments", "seatmaps")["seatrows"],
        "seats": flatten_nested("response_segments", "seatmaps", "seatrows")["seats"],
        "services": "pricings.optionalservices",
        "taxes": services["taxes"],
        "annotations": services["annotations"],
    }
    return quality.missing_children(messages, arrays)


def first_element_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the wide table loses by keeping only the first element of four arrays.

    Codes are compared as strings, pricing references by seat type, and services by price string.
    """
    paths = (
        "account_codes",
        "passengers.ptcs",
        f"{SEATS}.pricingreferences",
        f"{SERVICES}.price",
    )
    arrays = {
        "account_codes": F.array("account_codes"),
        "ptcs": "passengers.ptcs",
        "pricing_references": F.transform(
            message_seats(),
            lambda seat: F.transform(seat["pricingreferences"]["pricingid"], seat_type),
        ),
        "services": F.transform(
            "pricings", lambda pricing: pricing["optionalservices"]["price"]
        ),
    }
    return quality.first_element_loss(read_messages(spark, data_dir, *paths), arrays)


def _profile_messages(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute the columns that determine how many rows each message produces."""
    profiles = compute_once(
        messages,
        *passthrough_cols,
        transaction_id(),
        "segments",
        id_per_code=passenger_id_per_code(),
        usable_ids=F.array_compact(coded_passenger_ids()),
        references=attribute_references(),
        has_seats=has_typed_seat_status(message_seats()),
        pricing_count=array_length("pricings"),
        annotated=count_where(
            "pricings", lambda p: array_length(selected_annotations(p)) > 0
        ),
    )
    row_key_count = array_length(covered(passenger_legs("usable_ids"), "references"))
    return profiles.withColumn("row_keys", row_key_count.cast("bigint"))


def _rows_per_stage() -> dict[str, Column]:
    code_count = array_length("id_per_code").cast("bigint")
    match_counts = F.transform(
        passenger_legs("id_per_code"),
        lambda pax_leg: array_length(
            filter_applicable_references(
                "references", pax_leg["passengerId"], pax_leg["seg_idx"]
            )
        ),
    )
    keys_with_seats = F.when(F.col("has_seats"), F.col("row_keys")).otherwise(0)
    return {
        "passenger_codes": code_count,
        "segments": code_count * array_length("segments"),
        "legs": code_count * leg_count(),
        "candidates": code_count * leg_count() * array_length("references"),
        "matches": array_sum(match_counts),
        "row_keys": F.col("row_keys"),
        "with_seats": keys_with_seats,
        "offers": keys_with_seats * F.col("pricing_count"),
        "flat_rows": keys_with_seats * F.col("annotated"),
    }
