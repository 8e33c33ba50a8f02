"""Seat availability and column registry tables, maintained from a stream of typed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flatseat.flatten.domains import distinct_names_by_kind
from flatseat.flatten.seats import DEPARTURE_KEY, explode_departure_legs
from flatseat.functions.scalars import leading_date
from flatseat.functions.seats import (
    AVAILABLE,
    leg_seats,
    count_statuses,
    seat_types_with_status,
    message_seats,
)
from flatseat.operators.columns import compute_once
from flatseat.schema import DEPARTURES, SEAT_MARKS, SEATS
from flatseat.sources.replay import Replay, run_replays, out_of_order_wave
from flatseat.sources.tables import read_messages
from flatseat.sources.workspace import new_work_dir
from flatseat.streaming.state import summary_writer, read_summary

_SNAPSHOT_ORDER = ("received_at", "message_id", "seg_idx", "seg_seatMaps_idx")


def availability_writer(messages: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that upserts the `latest` seat map snapshot for each departure and cabin.

    The table is partitioned by departure month, so flights from past months are not rewritten.
    """
    seats = leg_seats(F.col("response_leg"))
    snapshots = compute_once(
        explode_departure_legs(messages),
        *DEPARTURE_KEY,
        *_SNAPSHOT_ORDER,
        seat_count=count_statuses(seats),
        seats_available=count_statuses(seats, [AVAILABLE]),
    )
    facts = snapshots.filter(F.col("seat_count") > 0).select(
        F.trunc(leading_date("departureTime"), "month").alias("month"),
        *DEPARTURE_KEY,
        F.struct(*_SNAPSHOT_ORDER, "seat_count", "seats_available").alias("latest"),
        F.lit(1).cast("bigint").alias("snapshots"),
    )
    merge_exprs = {"latest": F.max("latest"), "snapshots": F.sum("snapshots")}
    return summary_writer(facts, path, "month", DEPARTURE_KEY, merge_exprs)


def column_registry_writer(messages: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that registers attribute keys and seat types to detect new columns."""
    names = distinct_names_by_kind(
        attribute=F.col("service_matches.key"),
        seat_type=seat_types_with_status(message_seats()),
    )
    facts = messages.select(
        F.inline(names),
        F.lit(1).cast("bigint").alias("messages"),
        F.col("received_at").alias("first_seen"),
        F.col("received_at").alias("last_seen"),
    )
    merge_exprs = {
        "messages": F.sum("messages"),
        "first_seen": F.min("first_seen"),
        "last_seen": F.max("last_seen"),
    }
    return summary_writer(facts, path, "kind", ["kind", "name"], merge_exprs)


def stream_latest_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into the availability table. Late messages never overwrite newer ones."""
    messages = read_messages(spark, data_dir, *DEPARTURES, f"{SEATS}.features")
    replay = Replay.of_table(messages, out_of_order_wave("message_id"))
    path = new_work_dir(spark, "availability")
    run_replays(availability_writer(replay.stream, path), replay)
    return read_summary(spark, path).select(
        *DEPARTURE_KEY,
        "latest.message_id",
        "latest.received_at",
        "latest.seat_count",
        "latest.seats_available",
        "snapshots",
    )


def stream_column_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into the registry of attribute keys and seat types and return it."""
    messages = read_messages(spark, data_dir, "service_matches.key", *SEAT_MARKS)
    replay = Replay.of_table(messages, out_of_order_wave("message_id"))
    path = new_work_dir(spark, "column-registry")
    run_replays(column_registry_writer(replay.stream, path), replay)
    return read_summary(spark, path)
