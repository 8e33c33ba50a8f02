"""Consistency and referential integrity checks within a request."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.request import LEG_PATH, REFERENCE_PATH
from flatseat.functions.arrays import (
    array_length,
    count_where,
    distinct_non_null,
    make_struct,
)
from flatseat.functions.request import (
    reference_applies,
    attribute_references,
    passenger_id_per_code,
    passenger_legs,
)
from flatseat.functions.scalars import all_matching_labels, lenient_int
from flatseat.functions.scope import Match
from flatseat.operators.columns import compute_once
from flatseat.operators.unnest import unnest, unnest_indexed_path
from flatseat.schema import LEG_FIELDS, LEG_FLIGHTS, SEGMENT_FIELDS, stored_names
from flatseat.sources.tables import read_messages

# Fields present on both a leg and its segment.
_SHARED_FIELDS = stored_names(name for name in LEG_FIELDS if name in SEGMENT_FIELDS)


def scope_rule_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loose and strict reference match counts for each attribute key.

    Shows the impact of switching the wide table from `match="any"` to `match="all"`. A candidate
    is a leg row paired with a reference from the same message.
    """
    profiles = compute_once(
        read_messages(spark, data_dir, "passengers", *LEG_FLIGHTS, "service_matches"),
        "message_id",
        slots=passenger_legs(passenger_id_per_code()),
        references=attribute_references(),
    )

    def count_matches(rule: Match) -> Column:
        reference = F.col("reference")
        return count_where(
            "slots",
            lambda pax_leg: reference_applies(
                reference, pax_leg["passengerId"], pax_leg["seg_idx"], rule
            ),
        )

    references = unnest(
        profiles.filter(array_length("slots") > 0), "references", "reference"
    ).select(
        "message_id",
        F.col("reference.key").alias("attribute_key"),
        array_length("slots").alias("candidates"),
        count_matches("any").alias("loose"),
        count_matches("all").alias("strict"),
    )
    affected_message_id = F.when(F.col("loose") > F.col("strict"), F.col("message_id"))
    return references.groupBy("attribute_key").agg(
        F.sum("candidates").alias("candidates"),
        F.sum("loose").alias("loose_matches"),
        F.sum("strict").alias("strict_matches"),
        F.count_distinct(affected_message_id).alias("messages_affected"),
    )


def attribute_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attribute references that do not resolve to a passenger or segment in their message."""
    attribute_paths = ("service_matches.key", "service_matches.references")
    messages = read_messages(
        spark, data_dir, "passengers.id", "segments.flight", *attribute_paths
    )
    passenger_ref = F.col("reference.paxreference")
    segment_ref = F.col("reference.tripsegmentreference")
    segment_index = lenient_int(segment_ref)
    problems = all_matching_labels(
        no_target=F.isnull("reference.isjourney")
        & passenger_ref.isNull()
        & segment_ref.isNull(),
        unknown_passenger=passenger_ref.isNotNull()
        & ~F.array_contains("passengers.id", passenger_ref).eqNullSafe(True),
        bad_segment_text=segment_ref.isNotNull() & segment_index.isNull(),
        unknown_segment=~segment_index.between(0, array_length("segments") - 1),
    )
    return unnest_indexed_path(messages, REFERENCE_PATH).select(
        "message_id",
        "attribute_idx",
        "reference_idx",
        F.explode(problems).alias("problem"),
        F.col("attribute.key").alias("attribute_key"),
        passenger_ref.alias("paxReference"),
        segment_ref.alias("tripSegmentReference"),
    )


def segment_leg_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that differ between a leg and its segment, and flag aircraft changes."""
    paths = [
        f"{parent}.{field}"
        for parent in ("segments", "segments.seatmaps")
        for field in _SHARED_FIELDS.values()
    ]
    messages = read_messages(
        spark, data_dir, *paths, "segments.seatmaps.aircraftequipmentid"
    )
    comparisons = [
        make_struct(
            field_name=F.lit(name),
            segment_value=f"segment.{field}",
            leg_value=f"leg.{field}",
        )
        for name, field in _SHARED_FIELDS.items()
    ]
    equipment_ids = distinct_non_null("segment.seatmaps.aircraftequipmentid")
    return (
        unnest_indexed_path(messages, LEG_PATH)
        .select(
            "message_id",
            "seg_idx",
            "seg_seatMaps_idx",
            F.inline(F.array(*comparisons)),
            array_length("segment.seatmaps").alias("legs"),
            (array_length(equipment_ids) > 1).alias("change_of_gauge"),
        )
        .filter(~F.equal_null("segment_value", "leg_value"))
    )
