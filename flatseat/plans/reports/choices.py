"""Reports on the seat options offered to passengers and the choices they made.

A *decision* is a passenger on a response leg of a transaction's first message. Its *options* are
the paid seat types that are priced and still have an available seat on that leg. Its outcome is
the passenger's latest seat choice for the leg.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import keep_first_delivery
from flatseat.flatten.request import ROW_KEY
from flatseat.flatten.seats import leg_tallies
from flatseat.functions.arrays import first_element
from flatseat.functions.pricings import prices_for_seat_type, quoted_prices
from flatseat.functions.request import passenger_ids, transaction_id
from flatseat.functions.scalars import total
from flatseat.operators.aggregates import dedupe_by_key
from flatseat.operators.columns import compute_once
from flatseat.operators.joins import join_lookup, shuffle_join
from flatseat.operators.unnest import unnest, unnest_fields
from flatseat.schema import PRICES, SEAT_MARKS
from flatseat.sources.tables import (
    CHOICE_KEY,
    read_choices,
    read_messages,
    read_seat_types,
)

DECISION_PATHS = ("transaction_id", "passengers.id", *SEAT_MARKS, *PRICES)

_OPTION_FIELDS = (
    "seat_type",
    "price",
    "seat_count",
    "seats_available",
    "cabin_zone",
    "placement",
)
_SCARCITY_BANDS = 5


def decisions(
    messages: DataFrame, choices: DataFrame, seat_types: DataFrame
) -> DataFrame:
    """Build one row per decision that has options: the row key, `options`, `picked` and `paid`.

    `picked` is the seat type of the latest choice, which might not be among the options.
    """
    summaries = compute_once(
        messages,
        "message_id",
        transaction_id(),
        passenger_ids=passenger_ids(),
        legs=leg_tallies(),
        quotes=quoted_prices(),
    )
    seat_counts = unnest_fields(
        unnest_fields(keep_first_delivery(summaries, "message_id"), "legs"), "tally"
    )
    leg_key = ["transactionId", "passenger_ids", "seg_idx", "seg_seatMaps_idx"]
    available_options = compute_once(
        seat_counts.filter(F.col("seats_available") > 0),
        *leg_key,
        "seat_type",
        "seat_count",
        "seats_available",
        price=F.array_min(prices_for_seat_type("quotes", F.col("seat_type"))),
    ).filter(F.isnotnull("price"))
    # Each group holds the options for one leg of one message. Rows are still partitioned by
    # transaction, so this aggregation needs no shuffle.
    leg_options = (
        join_lookup(available_options, seat_types, ["seat_type"])
        .groupBy(*leg_key)
        .agg(F.sort_array(F.collect_list(F.struct(*_OPTION_FIELDS))).alias("options"))
    )
    passenger_options = unnest(leg_options, "passenger_ids", "passengerId").select(
        *ROW_KEY, "options"
    )
    return shuffle_join(
        passenger_options, _get_latest_choices(choices), ROW_KEY, "left"
    )


def read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `decisions` from the tables in `data_dir`."""
    return decisions(
        read_messages(spark, data_dir, *DECISION_PATHS),
        read_choices(spark, data_dir),
        read_seat_types(spark, data_dir),
    )


def seat_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decision with its price range and the offered price of the chosen seat type.

    A choice with a null `offered_price` is a sale of a seat type that was not offered on that leg.
    """
    return read_decisions(spark, data_dir).select(
        *ROW_KEY,
        F.col("options.seat_type").alias("seat_types"),
        F.array_min("options.price").alias("lowest_price"),
        F.array_max("options.price").alias("highest_price"),
        "picked",
        first_element(prices_for_seat_type("options", F.col("picked"))).alias(
            "offered_price"
        ),
        "paid",
    )


def choice_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each option with its price, availability and `chosen` flag, for choice modeling."""
    return _explode_options(read_decisions(spark, data_dir)).select(
        *ROW_KEY,
        "seat_type",
        "price",
        "seat_count",
        "seats_available",
        F.array_size("options").alias("options"),
        "chosen",
    )


def take_rate_by_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the option take rate by cabin zone and seat availability, in bands of 20%."""
    band = F.floor(
        _SCARCITY_BANDS * F.col("seats_available") / F.col("seat_count")
    ).cast("int")
    return (
        _explode_options(read_decisions(spark, data_dir))
        .groupBy("cabin_zone", band.alias("band"))
        .agg(
            F.count("*").alias("options"),
            F.count_if("chosen").alias("chosen"),
            (F.count_if("chosen") / F.count("*")).alias("take_rate"),
            total(F.when(F.col("chosen"), F.col("paid"))).alias("revenue"),
        )
    )


def _get_latest_choices(choices: DataFrame) -> DataFrame:
    keyed_choices = choices.select(
        *CHOICE_KEY, "chosen_at", "choice_id", "seat_type", "paid"
    ).toDF(*ROW_KEY, "chosen_at", "choice_id", "picked", "paid")
    valid_choices = keyed_choices.dropna(subset=ROW_KEY)
    latest_choices = dedupe_by_key(
        valid_choices, ROW_KEY, ["chosen_at", "choice_id"], last=True
    )
    return latest_choices.select(*ROW_KEY, "picked", "paid")


def _explode_options(decisions_df: DataFrame) -> DataFrame:
    options = unnest_fields(decisions_df, "options")
    return options.withColumn("chosen", F.equal_null("seat_type", "picked"))
