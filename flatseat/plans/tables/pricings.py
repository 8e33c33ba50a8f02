"""Flat tables of the pricings in responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.pricings import (
    explode_annotated_pricings,
    build_annotation_rows,
    build_itinerary_rows,
    explode_pricings,
    build_tax_rows,
)
from flatseat.flatten.request import SEGMENT_PATH
from flatseat.functions.arrays import array_length, flat_map
from flatseat.functions.pricings import (
    annotation_labels,
    annotation_values,
    row_numbers,
)
from flatseat.functions.request import transaction_id
from flatseat.functions.scalars import amount
from flatseat.operators.filters import filter_null
from flatseat.operators.joins import join_lookup
from flatseat.operators.unnest import unnest_indexed_path, unnest_zip_indexed
from flatseat.schema import ANNOTATIONS, LEG_FLIGHTS, PRICES, SERVICES
from flatseat.sources.tables import read_messages, read_seat_types


def annotation_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pricing's catalog table names and values as two arrays, for debugging."""
    messages = read_messages(
        spark, data_dir, "transaction_id", "pricings.pricingid", *ANNOTATIONS
    )
    return build_annotation_rows(messages).drop("received_at")


def catalog_row_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pricing's catalog table names and integer row numbers as two aligned arrays.

    The row number is the annotation's first value, or null if there is none.
    """
    messages = read_messages(spark, data_dir, "pricings.pricingid", *ANNOTATIONS)
    return explode_annotated_pricings(messages, names=()).select(
        "message_id",
        "pricing_idx",
        "seat_type",
        annotation_labels("selected").alias("table_names"),
        row_numbers("selected").alias("table_rows"),
    )


def annotation_vector_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip the annotation name and value arrays into rows, flagging whether each pair is aligned.

    The arrays become misaligned after any annotation that does not have exactly one value.
    """

    def repeat_index_per_value(annotation: Column, index: Column) -> Column:
        return F.array_repeat(index, array_length(annotation["values"]))

    arrays = {
        "annotation_name": annotation_labels("selected"),
        "annotation_value": annotation_values("selected"),
        "owner": flat_map("selected", repeat_index_per_value),
    }
    messages = read_messages(spark, data_dir, "pricings.pricingid", *ANNOTATIONS)
    return unnest_zip_indexed(
        explode_annotated_pricings(messages), arrays, "pair_idx"
    ).select(
        "message_id",
        "pricing_idx",
        "pair_idx",
        "annotation_name",
        "annotation_value",
        F.equal_null("owner", "pair_idx").alias("aligned"),
    )


def offer_itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer leg's distance, duration and aircraft, with the request's equipment id."""
    messages = read_messages(
        spark,
        data_dir,
        "transaction_id",
        "segments.seatmaps.aircraftequipmentid",
        "pricings.pricingid",
        f"{SERVICES}.segments",
    )
    return build_itinerary_rows(messages).drop("received_at")


def offer_tax_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full tax details for every service; the wide table keeps only display prices."""
    paths = ("display_currency", "pricings.pricingid", f"{SERVICES}.taxes")
    return build_tax_rows(read_messages(spark, data_dir, *paths)).drop("received_at")


def ancillary_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-seat offers, such as bags, for segments that have no seat map.

    These offers cannot be represented in tables with one row per leg.
    """
    messages = read_messages(
        spark,
        data_dir,
        "transaction_id",
        "segments.flight",
        *LEG_FLIGHTS,
        *PRICES,
        f"{SERVICES}.commercialname",
    )
    segments = unnest_indexed_path(messages, SEGMENT_PATH)
    offers = explode_pricings(
        segments.filter(array_length("segment.seatmaps") == 0)
    ).select(
        "message_id",
        "seg_idx",
        "pricing_idx",
        transaction_id(),
        F.col("segment.flight").alias("seg_flight"),
        F.col("seat_type").alias("offer_code"),
        F.col("service.commercialname").alias("commercialName"),
        amount("service.price").alias("price"),
    )
    seat_types = read_seat_types(spark, data_dir).select(
        F.col("seat_type").alias("offer_code")
    )
    non_seat_offers = join_lookup(
        filter_null(offers, "offer_code"), seat_types, ["offer_code"], "left_anti"
    )
    return non_seat_offers.select(*offers.columns)
