"""Reports on offered seat prices by route, by request attribute and over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import keep_first_delivery
from flatseat.flatten.pricings import explode_pricings
from flatseat.functions.arrays import (
    array_length,
    bind,
    concat_lists,
    count_where,
    make_struct,
)
from flatseat.functions.pricings import prices_for_seat_type, quoted_prices
from flatseat.functions.request import (
    attribute_references,
    covered,
    map_legs,
    passenger_ids,
    passenger_legs,
    transaction_id,
)
from flatseat.functions.scalars import amount
from flatseat.functions.seats import seat_types_with_status, seats_at
from flatseat.operators.columns import compute_once
from flatseat.operators.joins import join_lookup
from flatseat.operators.ordered import with_median
from flatseat.operators.unnest import unnest, unnest_fields, unnest_indexed
from flatseat.schema import LEG_FLIGHTS, PRICES, SEAT_MARKS, SERVICES, stored_name
from flatseat.sources.tables import read_messages, read_seat_types

_ROUTE_KEY = ("originAirport", "destinationAirport", "cabin")

# The rank error of approximate quantiles is at most 1 / accuracy of a group's row count.
_QUANTILE_ACCURACY = 1000


def route_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price statistics by route, cabin and seat type.

    Only each transaction's first message is used. An offer is a request leg paired with a pricing
    that has a price and whose seat type is on that leg's seat map.
    """
    route_paths = (f"segments.seatmaps.{stored_name(name)}" for name in _ROUTE_KEY)
    summaries = compute_once(
        read_messages(
            spark, data_dir, "transaction_id", *route_paths, *SEAT_MARKS, *PRICES
        ),
        "message_id",
        transaction_id(),
        cells=_leg_seat_types(_ROUTE_KEY),
        quotes=quoted_prices(),
    )
    # Collapse a message's legs in the same group into one weighted row, and count the transaction
    # only on that row's first price. Summing these counts avoids the shuffle of a distinct count.
    leg_groups = unnest(
        keep_first_delivery(summaries, "message_id"), F.array_distinct("cells"), "cell"
    ).select(
        "cell.*",
        count_where("cells", lambda group: group == F.col("cell")).alias("legs"),
        prices_for_seat_type("quotes", F.col("cell.seat_type")).alias("prices"),
    )
    group_key = [*_ROUTE_KEY, "seat_type"]
    histogram = (
        unnest_indexed(leg_groups, "prices", "price_idx", "price")
        .groupBy(*group_key, "price")
        .agg(
            F.sum("legs").alias("offers"),
            F.count_if(F.col("price_idx") == 0).alias("firsts"),
        )
    )
    return (
        with_median(histogram, group_key, "price", "offers", "median_price")
        .groupBy(*group_key)
        .agg(
            F.sum("offers").alias("offers"),
            F.sum("firsts").alias("transactions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            _mean_price("offers"),
            F.max("median_price").alias("median_price"),
        )
    )


def attribute_price_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean offered price by cabin zone and string attribute, e.g. loyalty tier or fare brand.

    An offer is a passenger, a leg and a seat pricing with a price in a transaction's first message.
    It is counted once for each attribute key-value pair that applies to it.
    """
    paths = (
        "transaction_id",
        "passengers.id",
        *LEG_FLIGHTS,
        "service_matches",
        *PRICES,
    )
    string_attributes = F.filter(
        "service_matches",
        lambda a: a["key"].isNotNull()
        & a["value_stringvalue"].isNotNull()
        & a["value_numbervalue"].isNull(),
    )
    summaries = compute_once(
        read_messages(spark, data_dir, *paths),
        "message_id",
        transaction_id(),
        slots=passenger_legs(passenger_ids()),
        references=attribute_references(string_attributes),
        quotes=quoted_prices(),
    )
    first_deliveries = keep_first_delivery(
        summaries.select(
            "message_id",
            "transactionId",
            "quotes",
            _attribute_slot_counts().alias("traits"),
        ),
        "message_id",
    )
    zones = read_seat_types(spark, data_dir).select("seat_type", "cabin_zone")
    quotes = join_lookup(
        unnest_fields(first_deliveries, "quotes").drop("quotes"), zones, ["seat_type"]
    )
    return (
        unnest_fields(quotes, "traits")
        .filter(F.col("reach") > 0)
        .groupBy("attribute_key", "attribute_value", "cabin_zone")
        .agg(
            F.sum("reach").alias("offers"),
            F.count_distinct("transactionId").alias("transactions"),
            _mean_price("reach"),
        )
    )


def seat_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the lowest quoted price changed, per flight and paid seat type."""
    summaries = compute_once(
        read_messages(spark, data_dir, *LEG_FLIGHTS, *SEAT_MARKS, *PRICES),
        F.to_date("received_at").alias("day"),
        cells=_leg_seat_types(["flight"]),
        quotes=quoted_prices(),
    )
    flight_seat_types = unnest_fields(summaries, "cells").filter(F.isnotnull("flight"))
    daily_prices = (
        unnest(flight_seat_types, "quotes", "quote")
        .filter(F.col("quote.seat_type") == F.col("seat_type"))
        .groupBy("flight", "seat_type", "day")
        .agg(F.min("quote.price").alias("lowest_price"), F.count("*").alias("quotes"))
    )
    paid_seat_prices = join_lookup(
        daily_prices,
        read_seat_types(spark, data_dir).select("seat_type"),
        ["seat_type"],
    )
    window = Window.partitionBy("flight", "seat_type").orderBy("day")
    return paid_seat_prices.select(
        *daily_prices.columns,
        F.lag("day").over(window).alias("previous_day"),
        F.lag("lowest_price").over(window).alias("previous_price"),
    ).filter(F.col("lowest_price") != F.col("previous_price"))


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of display totals per seat type and currency using quantile sketches."""
    paths = ("display_currency", "pricings.pricingid", f"{SERVICES}.displaytotal")
    totals = (
        explode_pricings(read_messages(spark, data_dir, *paths))
        .withColumn("total", amount("service.displaytotal"))
        .dropna(subset=["seat_type", "total"])
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = totals.groupBy(
        "seat_type", F.col("display_currency").alias("displayCurrency")
    ).agg(
        F.count("*").alias("pricings"),
        F.percentile_approx("total", probabilities, _QUANTILE_ACCURACY).alias("totals"),
    )
    return unnest_indexed(quantiles, "totals", "position", "display_total").select(
        "seat_type",
        "displayCurrency",
        F.get(F.lit(list(percentiles)), "position").alias("percentile"),
        "pricings",
        "display_total",
    )


def _leg_seat_types(leg_fields: Sequence[str]) -> Column:
    """Pair each request leg's `leg_fields` with each `seat_type` that has a status on its seat map."""

    def pair_with_seat_types(leg: Column, seg_idx: Column, leg_idx: Column) -> Column:
        fields = {name: leg[stored_name(name)] for name in leg_fields}
        seat_types = seat_types_with_status(seats_at(seg_idx, leg_idx))
        return F.transform(
            seat_types, lambda name: make_struct(**fields, seat_type=name)
        )

    return concat_lists(map_legs("segments", pair_with_seat_types))


def _attribute_slot_counts() -> Column:
    """Count the passenger legs in `slots` covered by each distinct key-value pair in `references`."""

    def to_attribute(reference: Column) -> Column:
        return make_struct(
            attribute_key=reference["key"], attribute_value=reference["value"]
        )

    def with_slot_count(attribute: Column) -> Column:
        matching_refs = F.filter(
            "references", lambda reference: to_attribute(reference) == attribute
        )
        return attribute.withField(
            "reach",
            bind(matching_refs, lambda refs: array_length(covered("slots", refs))),
        )

    return F.transform(
        F.array_distinct(F.transform("references", to_attribute)), with_slot_count
    )


def _mean_price(weight_col: str) -> Column:
    weighted_sum = F.sum(F.col("price") * F.col(weight_col)).cast("double")
    return (weighted_sum / F.sum(weight_col)).alias("mean_price")
