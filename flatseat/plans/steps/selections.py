"""Steps that filter segments, seats, attributes and annotations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.pricings import ANNOTATION_PATH
from flatseat.flatten.request import SEGMENT_PATH
from flatseat.flatten.seats import FEATURE_PATH
from flatseat.functions.pricings import DEFAULT_ANNOTATION_NAMES, ROW_PREFIX
from flatseat.functions.request import (
    attribute_references,
    coded_passenger_ids,
    passenger_legs,
)
from flatseat.functions.seats import SEAT_STATUSES
from flatseat.operators.columns import compute_once
from flatseat.operators.filters import (
    filter_null,
    filter_prefix_or_names,
    filter_scope,
    filter_values,
)
from flatseat.operators.unnest import unnest_fields, unnest_indexed, unnest_indexed_path
from flatseat.schema import ANNOTATIONS, LEG_FLIGHTS, SEATS
from flatseat.sources.tables import read_messages


def segments_without_seat_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request segments whose seat map array is null. Empty arrays do not match."""
    messages = read_messages(spark, data_dir, "segments.flight", *LEG_FLIGHTS)
    segments = unnest_indexed_path(messages, SEGMENT_PATH)
    return filter_null(segments, "segment.seatmaps", keep_null=True).select(
        "message_id", "seg_idx", F.col("segment.flight").alias("seg_flight")
    )


def seat_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seat status features, including those of seats without a seat type."""
    messages = read_messages(spark, data_dir, f"{SEATS}.features")
    features = unnest_indexed_path(messages, FEATURE_PATH)
    return filter_values(features, "feature.description", SEAT_STATUSES).select(
        "message_id", *(level.index for level in FEATURE_PATH), "feature.description"
    )


def applying_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per passenger, leg and applicable attribute reference.

    `reference_no` is the index of the reference across all of a message's attributes.
    """
    summaries = compute_once(
        read_messages(spark, data_dir, "passengers", *LEG_FLIGHTS, "service_matches"),
        "message_id",
        slots=passenger_legs(coded_passenger_ids()),
        references=attribute_references(),
    )
    passenger_leg_rows = unnest_fields(summaries, "slots")
    candidates = unnest_indexed(passenger_leg_rows, "references", "reference_no", "ref")
    scope_pairs = [("ref.passenger", "passengerId"), ("ref.segment", "seg_idx")]
    return filter_scope(candidates, "ref.is_journey", scope_pairs).select(
        "message_id",
        "passengerId",
        "seg_idx",
        "seg_seatMaps_idx",
        "reference_no",
        F.col("ref.key").alias("attribute_key"),
        F.col("ref.value").alias("attribute_value"),
    )


def kept_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog row annotations and the others retained in the wide table, one per row."""
    annotations = unnest_indexed_path(
        read_messages(spark, data_dir, *ANNOTATIONS), ANNOTATION_PATH
    )
    filtered_annotations = filter_prefix_or_names(
        annotations, "annotation.name", ROW_PREFIX, DEFAULT_ANNOTATION_NAMES
    )
    return filtered_annotations.select(
        "message_id",
        *(level.index for level in ANNOTATION_PATH),
        F.col("annotation.name").alias("annotation_name"),
        F.col("annotation.values").alias("annotation_values"),
    )
