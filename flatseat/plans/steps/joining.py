"""Steps that join flattened rows on the row key."""

from pyspark.sql import DataFrame, SparkSession

from flatseat.flatten.deliveries import keep_first_delivery
from flatseat.flatten.request import ROW_KEY, build_keyed_leg_rows
from flatseat.functions.request import (
    coded_passenger_ids,
    passenger_legs,
    transaction_id,
)
from flatseat.functions.seats import (
    AVAILABLE,
    count_statuses,
    message_seats,
    typed_seats,
)
from flatseat.operators.joins import join_composite_key, join_left_mapped
from flatseat.operators.unnest import unnest_fields
from flatseat.plans.tables.lookups import unique_leg_rows
from flatseat.schema import PASSENGER_LEGS, SEAT_MARKS
from flatseat.sources.tables import CHOICE_KEY, read_choices, read_messages


def legs_with_first_seat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every delivery's leg rows to the seat totals from the transaction's first delivery."""
    legs = build_keyed_leg_rows(read_messages(spark, data_dir, *PASSENGER_LEGS))
    summaries = (
        read_messages(spark, data_dir, *PASSENGER_LEGS, *SEAT_MARKS)
        .withColumn("seats", typed_seats(message_seats()))
        .select(
            "message_id",
            transaction_id(),
            passenger_legs(coded_passenger_ids()).alias("slots"),
            count_statuses("seats").alias("seat_count"),
            count_statuses("seats", [AVAILABLE]).alias("seats_available"),
        )
    )
    totals = unnest_fields(keep_first_delivery(summaries, "message_id"), "slots")
    return join_composite_key(
        legs.select(*ROW_KEY, "message_id", "ptcs"),
        totals.select(*ROW_KEY, "seat_count", "seats_available"),
        ROW_KEY,
    )


def choices_with_passenger_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each seat choice to its passenger type code and flight, with nulls if unmatched."""
    return join_left_mapped(
        read_choices(spark, data_dir),
        unique_leg_rows(spark, data_dir),
        dict(zip(CHOICE_KEY, ROW_KEY)),
        ["ptcs", "seg_flight"],
    )
