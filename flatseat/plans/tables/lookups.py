"""Tables that match rows across deliveries or join seat choices to their offers.

Joins use the transaction id as the key and run before legs and pricings are exploded, so the
shuffle moves one compact row per message instead of one per passenger, leg and pricing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import keep_first_delivery
from flatseat.flatten.request import LEG_PATH, ROW_KEY, build_keyed_leg_rows
from flatseat.functions.arrays import array_length, make_struct
from flatseat.functions.pricings import base_price
from flatseat.functions.request import leg_at, passenger_ids, transaction_id
from flatseat.functions.seats import seat_type
from flatseat.operators.aggregates import dedupe_by_key
from flatseat.operators.filters import filter_null
from flatseat.operators.joins import join_left_mapped, join_parent
from flatseat.operators.unnest import unnest_fields, unnest_indexed_path
from flatseat.schema import LEG_FLIGHTS, PRICES
from flatseat.sources.tables import CHOICE_KEY, read_choices, read_messages

_EQUIPMENT_PATH = "segments.seatmaps.aircraftequipmentid"


def unique_leg_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate leg rows by key across deliveries, keeping the first message, entry and code."""
    paths = ("transaction_id", "passengers", "segments.flight", _EQUIPMENT_PATH)
    rows = build_keyed_leg_rows(read_messages(spark, data_dir, *paths)).select(
        *ROW_KEY,
        "message_id",
        "passenger_idx",
        "ptc_idx",
        "ptcs",
        F.col("segment.flight").alias("seg_flight"),
        F.col("leg.aircraftequipmentid").alias("seg_seatMaps_aircraftEquipmentId"),
    )
    deduplicated = dedupe_by_key(
        rows, ROW_KEY, ["message_id", "passenger_idx", "ptc_idx"]
    )
    return deduplicated.drop("passenger_idx", "ptc_idx")


def legs_with_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the legs of every delivery to the first message of their transaction."""
    paths = ("transaction_id", "sales_city", *LEG_FLIGHTS, "pricings.pricingid")
    messages = filter_null(read_messages(spark, data_dir, *paths), "transaction_id")
    deliveries = messages.select(
        transaction_id(),
        F.col("message_id").alias("parent_message_id"),
        F.col("received_at").alias("parent_received_at"),
        F.col("sales_city").alias("salesCity"),
        array_length("pricings").alias("parent_pricings"),
    )
    parents = keep_first_delivery(deliveries, "parent_message_id")
    children = messages.select("message_id", transaction_id(), "segments")
    return unnest_indexed_path(
        join_parent(parents, children, "transactionId"), LEG_PATH
    ).select(
        "message_id",
        "seg_idx",
        "seg_seatMaps_idx",
        "transactionId",
        "leg.flight",
        "parent_message_id",
        "parent_received_at",
        "salesCity",
        "parent_pricings",
    )


def choice_offer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join seat choices to matching offers and compute the paid price minus the offered price.

    Choices are matched against the transaction's first message on transaction, passenger, segment,
    leg and seat type. Duplicate choices are counted once.
    """
    paths = ("transaction_id", "passengers.id", *LEG_FLIGHTS, *PRICES)
    offers = F.transform(
        "pricings",
        lambda pricing, index: make_struct(
            pricing_idx=index,
            offered=seat_type(pricing["pricingid"]),
            price=base_price(pricing),
        ),
    )
    first_messages = _get_first_messages(
        read_messages(spark, data_dir, *paths), offers.alias("offers")
    )
    choices = (
        read_choices(spark, data_dir)
        .dropna(subset=[*CHOICE_KEY, "seat_type"])
        .withColumnRenamed("transaction_id", "transactionId")
    )
    valid_choices = join_parent(first_messages, choices, "transactionId").filter(
        _has_passenger_and_leg()
    )
    matches = unnest_fields(valid_choices, "offers").filter(
        F.col("offered") == F.col("seat_type")
    )
    return matches.select(
        "choice_id",
        "pricing_idx",
        "transactionId",
        F.col("passenger_id").alias("passengerId"),
        F.col("segment_no").alias("seg_idx"),
        F.col("leg_no").alias("seg_seatMaps_idx"),
        "seat_type",
        "price",
        "paid",
        (F.col("paid") - F.col("price")).alias("difference"),
    ).distinct()


def choice_leg_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each seat choice to its flight and aircraft, with nulls if no message matches."""
    paths = (
        "transaction_id",
        "passengers.id",
        *LEG_FLIGHTS,
        "segments.seatmaps.departuretime",
    )
    joined = join_left_mapped(
        read_choices(spark, data_dir),
        _get_first_messages(read_messages(spark, data_dir, *paths, _EQUIPMENT_PATH)),
        {"transaction_id": "transactionId"},
        ["message_id", "passenger_ids", "segments"],
    )
    is_matched = F.col("matched")
    leg = F.when(is_matched, leg_at("segments", "segment_no", "leg_no"))
    return joined.withColumn("matched", _has_passenger_and_leg()).select(
        "choice_id",
        "seat_no",
        "matched",
        F.when(is_matched, F.col("message_id")).alias("message_id"),
        leg["flight"].alias("flight"),
        leg["departuretime"].alias("departureTime"),
        leg["aircraftequipmentid"].alias("aircraftEquipmentId"),
    )


def _get_first_messages(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    ids = passenger_ids().alias("passenger_ids")
    projected = messages.select(
        transaction_id(), "message_id", ids, "segments", *extra_columns
    )
    return keep_first_delivery(projected, "message_id")


def _has_passenger_and_leg() -> Column:
    # A null leg still occupies an index, so check against the array length.
    leg_count = array_length(F.get("segments", "segment_no")["seatmaps"])
    has_leg = F.col("leg_no").between(0, leg_count - 1)
    return (
        F.array_contains("passenger_ids", F.col("passenger_id")) & has_leg
    ).eqNullSafe(True)
