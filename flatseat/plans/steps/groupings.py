"""Steps that aggregate long-format rows into arrays, pivoted columns and counts.

Arrays are collected by keys that include `message_id`, so no group is larger than one message.
"""

from pyspark.sql import DataFrame, SparkSession

from flatseat.flatten.request import ROW_KEY, build_keyed_leg_rows
from flatseat.flatten.seats import explode_seat_statuses
from flatseat.operators.aggregates import (
    collect_flatten,
    collect_values,
    count_by_key,
    count_rows,
    distinct_values,
    pivot_counts,
    pivot_lists,
)
from flatseat.plans.steps.selections import applying_references, kept_annotations
from flatseat.schema import PASSENGER_LEGS, SEAT_MARKS
from flatseat.sources.tables import read_messages

LEG_ROW_KEY = ("message_id", "passengerId", "seg_idx", "seg_seatMaps_idx")

_PRICING_KEY = ("message_id", "pricing_idx")
_SOURCE_ORDER = ("service_idx", "annotation_idx")


def attribute_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot attribute values into one array column per key in the data, for each passenger and leg."""
    return pivot_lists(
        applying_references(spark, data_dir),
        LEG_ROW_KEY,
        "attribute_key",
        "attribute_value",
        order_by=["reference_no"],
    )


def seat_counts_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total and available seat counts by seat type for each response leg."""
    statuses = explode_seat_statuses(read_messages(spark, data_dir, *SEAT_MARKS))
    leg_key = ["message_id", "seg_idx", "seg_seatMaps_idx"]
    return pivot_counts(statuses, leg_key, "seat_type", "is_available")


def annotation_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the full names of each pricing's retained annotations, in source order."""
    annotations = kept_annotations(spark, data_dir)
    names = annotations.withColumnRenamed("annotation_name", "annotation_names")
    return collect_values(names, _PRICING_KEY, "annotation_names", _SOURCE_ORDER)


def annotation_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the values of each pricing's retained annotations into one array, in source order."""
    annotations = kept_annotations(spark, data_dir)
    return collect_flatten(
        annotations, _PRICING_KEY, "annotation_values", _SOURCE_ORDER
    )


def seat_types_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct types of seats that have a status."""
    return distinct_values(
        explode_seat_statuses(read_messages(spark, data_dir, *SEAT_MARKS)),
        ["seat_type"],
    )


def leg_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows produced by exploding passengers, type codes, segments and legs."""
    return count_rows(
        build_keyed_leg_rows(read_messages(spark, data_dir, *PASSENGER_LEGS))
    )


def leg_rows_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exploded leg rows per row key."""
    return count_by_key(
        build_keyed_leg_rows(read_messages(spark, data_dir, *PASSENGER_LEGS)), ROW_KEY
    )
