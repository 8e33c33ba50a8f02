"""Jobs that extract scalar values and small arrays from messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.pricings import PRICING_PATH
from flatseat.flatten.request import ATTRIBUTE_PATH, REFERENCE_PATH
from flatseat.flatten.seats import FEATURE_PATH
from flatseat.functions.arrays import (
    array_length,
    array_sum,
    flatten_nested,
    first_element,
    zip_arrays,
)
from flatseat.functions.pricings import ROW_PREFIX
from flatseat.functions.scalars import (
    annotation_label,
    lenient_int,
    merge_typed_value,
    slice_code,
    status_flag,
)
from flatseat.functions.seats import AVAILABLE, seat_type
from flatseat.operators.unnest import unnest_indexed_path
from flatseat.plans.steps.selections import kept_annotations
from flatseat.schema import SEATS
from flatseat.sources.tables import read_messages


def pricing_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pricing id into its numeric prefix and seat type."""
    messages = read_messages(spark, data_dir, "pricings.pricingid")
    return unnest_indexed_path(messages, PRICING_PATH).select(
        "message_id",
        "pricing_idx",
        slice_code("pricing.pricingid", 1, 3).alias("pricing_number"),
        seat_type("pricing.pricingid").alias("seat_type"),
    )


def referenced_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute's raw segment references and, if they are integers, their indexes."""
    messages = read_messages(
        spark, data_dir, "service_matches.references.tripsegmentreference"
    )
    segment_ref = F.col("reference.tripsegmentreference")
    return unnest_indexed_path(messages, REFERENCE_PATH).select(
        "message_id",
        "attribute_idx",
        "reference_idx",
        segment_ref.alias("tripSegmentReference"),
        lenient_int(segment_ref).alias("seg_idx"),
    )


def attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute with its numeric or string value in a single string column."""
    fields = ("key", "value_numbervalue", "value_stringvalue")
    messages = read_messages(
        spark, data_dir, *(f"service_matches.{name}" for name in fields)
    )
    value = merge_typed_value(
        "attribute.value_numbervalue", "attribute.value_stringvalue"
    )
    return unnest_indexed_path(messages, ATTRIBUTE_PATH).select(
        "message_id",
        "attribute_idx",
        F.col("attribute.key").alias("attribute_key"),
        value.alias("attribute_value"),
    )


def availability_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each seat feature with 1 if it marks the seat as available, otherwise 0."""
    messages = read_messages(spark, data_dir, f"{SEATS}.features")
    return unnest_indexed_path(messages, FEATURE_PATH).select(
        "message_id",
        *(level.index for level in FEATURE_PATH),
        status_flag("feature.description", AVAILABLE).alias("is_available"),
    )


def labelled_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected annotation with its label in the wide table."""
    label = annotation_label("annotation_name", ROW_PREFIX)
    return (
        kept_annotations(spark, data_dir)
        .drop("annotation_values")
        .withColumn("label", label)
    )


def first_account_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's first account code, or null if it has none."""
    messages = read_messages(spark, data_dir, "account_codes")
    return messages.select(
        "message_id", first_element("account_codes").alias("account_code")
    )


def itinerary_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each message's origins and destinations into an array of hops such as `QQC-QNW`."""
    airport_paths = {
        "origin": "segments.originairport",
        "destination": "segments.destinationairport",
    }
    hops = F.transform(
        zip_arrays(**airport_paths),
        lambda hop: F.concat(hop["origin"], F.lit("-"), hop["destination"]),
    )
    return read_messages(spark, data_dir, *airport_paths.values()).select(
        "message_id", hops.alias("hops")
    )


def list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passenger entries, segments, attributes and pricings in each message."""
    arrays = {
        "passengers": "passengers.id",
        "segments": "segments.flight",
        "attributes": "service_matches.key",
        "pricings": "pricings.pricingid",
    }
    return read_messages(spark, data_dir, *arrays.values()).select(
        "message_id", *(array_length(path).alias(name) for name, path in arrays.items())
    )


def stated_free_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the available exit-row and regular seat counts reported on each request's legs."""
    count_fields = {
        "exit_seats": "exitavailableseatcount",
        "regular_seats": "regularavailableseatcount",
    }
    messages = read_messages(
        spark,
        data_dir,
        *(f"segments.seatmaps.{field}" for field in count_fields.values()),
    )
    legs = flatten_nested("segments", "seatmaps")
    return messages.select(
        "message_id",
        *(array_sum(legs[field]).alias(name) for name, field in count_fields.items()),
    )
