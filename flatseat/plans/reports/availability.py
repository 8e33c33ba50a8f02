"""Reports on seat availability over time, derived from successive seat maps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import keep_first_delivery
from flatseat.flatten.seats import DEPARTURE_KEY, explode_departure_legs
from flatseat.functions.arrays import array_sum, bind, make_struct
from flatseat.functions.request import map_legs, transaction_id
from flatseat.functions.scalars import leading_date
from flatseat.functions.seats import SEAT_STATUSES, OCCUPIED, seat_tally, seats_at
from flatseat.functions.times import hour_start
from flatseat.operators.filters import filter_values
from flatseat.operators.ordered import count_flips
from flatseat.operators.unnest import unnest_path
from flatseat.schema import DEPARTURES, LEG_FLIGHTS, SEAT_MARKS, SEATS
from flatseat.sources.tables import read_messages


def availability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each flight's paid seats still available, by days before departure.

    Each transaction's first message contributes one observation per leg that has paid seats.
    """
    received_date = F.to_date("received_at")

    def build_observation(leg: Column, seg_idx: Column, leg_idx: Column) -> Column:
        return bind(
            seat_tally(seats_at(seg_idx, leg_idx)),
            lambda seat_counts: make_struct(
                flight=leg["flight"],
                days_before=F.datediff(
                    leading_date(leg["departuretime"]), received_date
                ),
                seat_count=array_sum(seat_counts["seat_count"]),
                seats_available=array_sum(seat_counts["seats_available"]),
            ),
        )

    paths = (
        "transaction_id",
        *LEG_FLIGHTS,
        "segments.seatmaps.departuretime",
        *SEAT_MARKS,
    )
    summaries = read_messages(spark, data_dir, *paths).select(
        "message_id",
        transaction_id(),
        map_legs("segments", build_observation).alias("observations"),
    )
    return (
        keep_first_delivery(summaries, "message_id")
        .select(F.inline("observations"))
        .dropna()
        .filter(F.col("seat_count") > 0)
        .groupBy("flight", "days_before")
        .agg(
            F.count("*").alias("observations"),
            F.sum("seat_count").alias("seat_count"),
            F.sum("seats_available").alias("seats_available"),
            (F.sum("seats_available") / F.sum("seat_count")).alias("available_share"),
        )
    )


def seat_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often seats were taken or released between consecutive seat maps, per departure.

    Each message yields one observation per seat, which is occupied if any of that seat's statuses
    in the message is occupied.
    """
    seat_paths = (
        "response_segments.seatmaps.seatrows.id",
        f"{SEATS}.seatid",
        f"{SEATS}.features",
    )
    messages = read_messages(spark, data_dir, *DEPARTURES, *seat_paths)
    legs = explode_departure_legs(
        messages.withColumn("hour", hour_start("received_at"))
    )
    features = unnest_path(
        legs,
        {"seat_row": "response_leg.seatrows", "seat": "seats", "feature": "features"},
    )
    statuses = filter_values(features, "feature.description", SEAT_STATUSES).select(
        *DEPARTURE_KEY,
        F.col("seat_row.id").alias("row_id"),
        F.col("seat.seatid").alias("seat_id"),
        "hour",
        "received_at",
        "message_id",
        (F.col("feature.description") == OCCUPIED).alias("occupied"),
    )
    seat_key = [*DEPARTURE_KEY, "row_id", "seat_id"]
    order_by = ["received_at", "message_id"]
    # Repartition once so the per-message aggregation and the ordering within an hour share a shuffle.
    observations = (
        statuses.dropna(subset=seat_key)
        .repartition(*seat_key, "hour")
        .groupBy(*seat_key, "hour", *order_by)
        .agg(F.bool_or("occupied").alias("occupied"))
    )
    return (
        count_flips(observations, seat_key, "hour", order_by, "occupied")
        .groupBy(*DEPARTURE_KEY)
        .agg(
            F.count("*").alias("seats"),
            F.sum("observations").alias("sightings"),
            F.sum("rises").alias("taken"),
            F.sum("falls").alias("released"),
        )
    )
