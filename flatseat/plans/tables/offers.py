"""Jobs that build the wide offer table and its intermediate tables."""

import string
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatseat.flatten.digest import (
    SUMMARY_PATHS,
    TERM_PATHS,
    digest,
    digest_envelopes,
    build_offer_json_schema,
)
from flatseat.flatten.domains import find_column_sources, discover_layout
from flatseat.flatten.layout import (
    ATTRIBUTE_PREFIX,
    SEAT_SUFFIXES,
    STANDARD_LAYOUT,
    Layout,
)
from flatseat.flatten.options import DEFAULT_OPTIONS, FlattenOptions
from flatseat.flatten.pricings import explode_pricings
from flatseat.flatten.wide import (
    OFFER_KEY,
    ROW_VECTOR_COLUMNS,
    SERVICE_COLUMNS,
    build_offer_rows,
    build_summary_rows,
    with_service_terms,
)
from flatseat.functions.arrays import array_length, first_element
from flatseat.functions.request import (
    reference_applies,
    leg_positions,
    reference_scopes,
    transaction_id,
    travellers,
)
from flatseat.functions.seats import has_typed_seat_status, message_seats
from flatseat.operators.aggregates import dedupe_by_key
from flatseat.operators.columns import compute_once
from flatseat.operators.diff import diff_tables
from flatseat.operators.filters import filter_null
from flatseat.operators.unnest import unnest_fields
from flatseat.schema import (
    ITINERARY_FIELDS,
    PASSENGER_LEGS,
    SCOPES,
    SEAT_MARKS,
    wire_schema,
)
from flatseat.sources.avro import read_captures
from flatseat.sources.files import exists
from flatseat.sources.inference import infer_schema
from flatseat.sources.parquet import WriteMode, parquet_sink
from flatseat.sources.payloads import payload_decode
from flatseat.sources.replay import create_capture_tree
from flatseat.sources.tables import capture_order, read_envelopes, read_messages
from flatseat.sources.workspace import (
    Scratch,
    cached,
    run_concurrently,
    stage,
    new_work_dir,
)

# Columns that define an offer's terms: the seat type and the scalar fields of the first service.
TERMS = ("resp_pricing_pricingId", *SERVICE_COLUMNS[:-1])


def flatten_envelopes(
    envelopes: DataFrame,
    layout: Layout | None = None,
    options: FlattenOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the wide offer table from the first readable envelope of each transaction.

    Payloads are parsed once, and only digests are shuffled. With a `layout`, the job runs in a
    single pass. Otherwise digests are staged, and every attribute key and seat type gets columns.
    """
    digests = _deduplicate_digests(envelopes, options)
    if layout is None:
        digests = stage(digests, "digests")
        layout = discover_layout(digests, options)
    return build_offer_rows(digests, layout, options)


def write_offers(
    envelopes: DataFrame,
    output: str,
    layout: Layout | None = None,
    options: FlattenOptions = DEFAULT_OPTIONS,
    *,
    schema: StructType | None = None,
    latest: bool = False,
    mode: WriteMode = "errorifexists",
) -> DataFrame:
    """Write the `flatten_envelopes` table to Parquet and read it back, leaving no staged data.

    If `latest` is set, use the last readable envelope of each transaction.
    """
    digests = _deduplicate_digests(envelopes, options, schema, latest)
    if layout is not None:
        return parquet_sink(build_offer_rows(digests, layout, options), output, mode)
    with cached(digests):
        rows = build_offer_rows(digests, discover_layout(digests, options), options)
        return parquet_sink(rows, output, mode)


def flatten_capture_files(
    spark: SparkSession,
    captures_path: str,
    output: str,
    layout: Layout | None = None,
    options: FlattenOptions = DEFAULT_OPTIONS,
    infer: bool = True,
    mode: WriteMode = "errorifexists",
) -> DataFrame:
    """Flatten Avro capture files into the wide offer table at `output` and return that table.

    If `infer` is set, an extra pass infers the types of the fields the table uses, so pass-through
    fields keep their source types.
    """
    if mode == "errorifexists" and exists(spark, output):
        # Fail fast: the writer would only detect this after schema inference and layout discovery.
        raise FileExistsError(output)
    with Scratch(spark, "captures") as scratch:
        envelopes, schema = read_captures(
            spark, captures_path, scratch
        ), build_offer_json_schema(options)
        if infer:
            # Skip inference for seat maps: they are only counted, so strings are sufficient.
            seat_map_schema = wire_schema(*SEAT_MARKS)
            fields_to_infer = StructType(
                [field for field in schema if field not in seat_map_schema]
            )
            inferred_schema = infer_schema(
                payload_decode(envelopes), "payload", fields_to_infer
            )
            schema = StructType([*inferred_schema, *seat_map_schema])
        return write_offers(
            envelopes, output, layout, options, schema=schema, mode=mode
        )


def diff_offer_tables(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    key_columns: Sequence[str] = OFFER_KEY,
    compare_columns: Sequence[str] = TERMS,
) -> DataFrame:
    """Return the offers that differ between two stored wide tables, with old and new prices.

    Attribute and seat columns are always compared. They are aligned and reported by attribute key
    or seat type, regardless of each table's column numbering. Missing columns count as empty or 0.
    """
    old_offers = spark.read.parquet(old_path)
    new_offers = spark.read.parquet(new_path)
    new_layout = Layout.of_table(new_offers.schema)
    layout = Layout.of_table(old_offers.schema).widened(
        new_layout.attribute_keys, new_layout.seat_types
    )
    if layout.keep_others or new_layout.keep_others:
        raise ValueError(
            "only tables with a column for every key and seat type can be compared"
        )
    labels = {name: name for name in compare_columns} | layout.plain_names
    report_columns = {"price": "optionalServices_price"}
    return diff_tables(
        layout.conformed(old_offers),
        layout.conformed(new_offers),
        key_columns,
        labels,
        report_columns,
    )


def flatten_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide offer table: one row per transaction, passenger, leg and annotated pricing.

    Every attribute key and seat type in the data is pivoted into columns.
    """
    return flatten_envelopes(read_envelopes(spark, data_dir)).drop(
        "envelope_id", "pricing_idx"
    )


def flatten_offers_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert Avro captures to the wide offer table in Parquet, inferring the schema and layout."""
    return flatten_capture_files(
        spark, create_capture_tree(spark, data_dir), new_work_dir(spark, "offers")
    )


def enrich_offer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide offer table with itinerary and aligned catalog row columns and select them."""
    options = FlattenOptions(itinerary=True, row_vectors=True)
    output = new_work_dir(spark, "offers")
    return write_offers(
        read_envelopes(spark, data_dir), output, options=options
    ).select(
        *OFFER_KEY, "resp_pricing_pricingId", *ITINERARY_FIELDS, *ROW_VECTOR_COLUMNS
    )


def offer_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers added, removed or changed between the first and last deliveries."""
    write = partial(write_offers, read_envelopes(spark, data_dir))
    old_path = new_work_dir(spark, "old-offers")
    new_path = new_work_dir(spark, "new-offers")
    run_concurrently(
        spark, [partial(write, old_path), partial(write, new_path, latest=True)]
    )
    return diff_offer_tables(spark, old_path, new_path)


def flatten_offers_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide offer table with attributes and seat counts scoped to each row.

    References must match in full, seats are counted per leg, leg fields are included, and every
    passenger type code produces rows.
    """
    options = FlattenOptions(match="all", seat_scope="leg", ptcs="all", leg_fields=True)
    return flatten_envelopes(read_envelopes(spark, data_dir), options=options)


def flatten_offers_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide offer table, preserving every readable transaction even if incomplete."""
    options = FlattenOptions(keep_empty=True)
    return flatten_envelopes(read_envelopes(spark, data_dir), options=options)


def leg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request attributes and seat availability per passenger, type code and leg."""
    messages = read_messages(spark, data_dir, *SUMMARY_PATHS).drop("received_at")
    return build_summary_rows(digest(messages), STANDARD_LAYOUT)


def pricing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per passenger, leg and pricing, with the terms of its first service."""
    messages = read_messages(
        spark, data_dir, *PASSENGER_LEGS, *SCOPES, *SEAT_MARKS, *TERM_PATHS
    )
    digests = compute_once(
        filter_null(messages, "transaction_id").filter(
            has_typed_seat_status(message_seats())
        ),
        "message_id",
        transaction_id(),
        "pricings",
        travellers=travellers(),
        legs=leg_positions(),
        scopes=reference_scopes(),
    )
    passenger_legs = unnest_fields(unnest_fields(digests, "travellers"), "legs").filter(
        F.isnotnull("passengerId")
        & (array_length("codes") > 0)
        & F.exists(
            "scopes",
            lambda scope: reference_applies(
                scope, F.col("passengerId"), F.col("seg_idx")
            ),
        )
    )
    return with_service_terms(explode_pricings(passenger_legs)).select(
        "message_id",
        *OFFER_KEY,
        first_element("codes").alias("ptcs"),
        F.col("seat_type").alias("resp_pricing_pricingId"),
        *SERVICE_COLUMNS,
    )


def pivot_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attribute keys and seat types to pivot, flagging column name collisions."""
    sources = find_column_sources(
        digest(read_messages(spark, data_dir, *SUMMARY_PATHS))
    )
    column_name = F.when(
        F.col("kind") == "attribute", F.concat(F.lit(ATTRIBUTE_PREFIX), "name")
    ).otherwise(F.concat("name", F.lit(SEAT_SUFFIXES[0])))
    lowercase_name = F.translate(
        column_name, string.ascii_uppercase, string.ascii_lowercase
    )
    name_count = F.count("*").over(Window.partitionBy(lowercase_name))
    return sources.select(
        "kind",
        "name",
        column_name.alias("column_name"),
        "messages",
        (name_count > 1).alias("clashes"),
    )


def _deduplicate_digests(
    envelopes: DataFrame,
    options: FlattenOptions,
    schema: StructType | None = None,
    latest: bool = False,
) -> DataFrame:
    digests = digest_envelopes(envelopes, options, schema)
    order_by = capture_order(envelopes)
    if options.keep_empty:
        # Messages with null transaction ids are not duplicates, so key them by envelope id.
        fallback_key = F.when(F.isnull("transactionId"), F.col("envelope_id"))
        digests = digests.withColumn("lone", fallback_key)
        keys = ["transactionId", "lone"]
    else:
        digests = filter_null(digests, "transactionId")
        keys = ["transactionId"]
    return dedupe_by_key(digests, keys, order_by, last=latest).drop(
        "lone", "enqueued_at"
    )
