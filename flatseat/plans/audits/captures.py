"""Data quality checks for each capture file, computed from the ingested tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.functions.arrays import array_length, count_where
from flatseat.functions.request import (
    reference_applies,
    coded_passenger_ids,
    leg_count,
    passenger_id_per_code,
    passenger_legs,
    reference_scopes,
)
from flatseat.functions.scalars import total
from flatseat.functions.seats import has_status, has_typed_seat_status, message_seats
from flatseat.loads.ingest import ingest, read_ingested
from flatseat.operators.columns import compute_once
from flatseat.operators.unnest import unnest_indexed
from flatseat.schema import PASSENGER_LEGS, SCOPES, SEAT_MARKS
from flatseat.sources.avro import read_captures
from flatseat.sources.replay import create_capture_tree
from flatseat.sources.workspace import new_work_dir


def check_ingested(spark: SparkSession, ingested: str) -> DataFrame:
    """Report what flattening would drop, with one row per capture file in an ingested directory.

    Counts rejected bodies, segments without seat maps, and distinct row keys: in total, with
    unpriced seats, with priced seats, with an attribute, and in the inner join of the last two.
    Runs in a single scan and distributes each file's key counting across tasks.
    """
    is_valid = F.col("status") == "ok"
    code_count = F.when(is_valid, array_length(passenger_id_per_code())).cast("bigint")
    message_metrics = {
        "messages": is_valid.cast("int"),
        "rejected": (~is_valid).cast("int"),
        "segment_rows": code_count * array_length("segments"),
        "no_seat_maps": code_count
        * count_where("segments", lambda s: s["seatmaps"].isNull()),
        "leg_rows": code_count * leg_count(),
    }
    profiles = compute_once(
        read_ingested(spark, ingested, *PASSENGER_LEGS, *SCOPES, *SEAT_MARKS),
        "capture_file",
        "transaction_id",
        slots=F.when(is_valid, passenger_legs(coded_passenger_ids())),
        scopes=reference_scopes(),
        unpriced=F.exists(
            message_seats(), lambda s: s["pricingreferences"].isNull() & has_status(s)
        ),
        seated=has_typed_seat_status(message_seats()),
        **message_metrics,
    )
    pax_leg = F.col("slot")
    has_attribute = F.exists(
        "scopes",
        lambda scope: reference_applies(
            scope, pax_leg["passengerId"], pax_leg["seg_idx"]
        ),
    )
    # Count message metrics once: on the first row key, or on the only row if there are no keys.
    is_first_row = F.zeroifnull("slot_no") == 0
    per_key = (
        unnest_indexed(profiles, "slots", "slot_no", "slot", outer=True)
        .groupBy("capture_file", "transaction_id", "slot")
        .agg(
            *(
                F.sum(F.when(is_first_row, F.col(name))).alias(name)
                for name in message_metrics
            ),
            F.bool_or("unpriced").alias("unpriced"),
            F.bool_or("seated").alias("seated"),
            F.bool_or(has_attribute).alias("covered"),
        )
    )
    key_conditions = {
        "row_keys": F.lit(True),
        "unpriced_keys": F.col("unpriced"),
        "seat_keys": F.col("seated"),
        "attribute_keys": F.col("covered"),
        "joined_keys": F.col("seated")
        & F.col("covered")
        & pax_leg["passengerId"].isNotNull(),
    }
    return per_key.groupBy("capture_file").agg(
        *(total(name).alias(name) for name in message_metrics),
        *(
            F.count_if(pax_leg.isNotNull() & condition).alias(name)
            for name, condition in key_conditions.items()
        ),
    )


def capture_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest envelopes from Avro files and report data quality for each capture file."""
    ingested_dir = new_work_dir(spark, "ingested")
    ingest(read_captures(spark, create_capture_tree(spark, data_dir)), ingested_dir)
    return check_ingested(spark, ingested_dir)
