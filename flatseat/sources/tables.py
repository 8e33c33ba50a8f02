"""Read the Parquet tables in a data folder using explicit schemas."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from flatseat.schema import message_schema

# A message reader with the same signature as `read_messages`: (spark, data_dir, *paths).
MessageReader = Callable[..., DataFrame]

ENVELOPE_SCHEMA = (
    "envelope_id bigint, enqueued_at timestamp_ntz, publisher string, capture_file string, "
    "body binary"
)
CHOICE_SCHEMA = (
    "choice_id bigint, chosen_at timestamp_ntz, transaction_id string, passenger_id string, "
    "segment_no int, leg_no int, seat_no string, seat_type string, paid decimal(12,2)"
)
# Composite key identifying the passenger and leg of a seat choice.
CHOICE_KEY = ("transaction_id", "passenger_id", "segment_no", "leg_no")
SEAT_TYPE_SCHEMA = "seat_type string, cabin_zone string, placement string"
CATALOG_SCHEMA = (
    "table_code string, row_no bigint, rule_text string, valid_from date, valid_to date"
)


def archive_schema(*paths: str) -> StructType:
    """Return the archive schema, with the message pruned to the given field paths, if any."""
    metadata_schema = (
        StructType()
        .add("message_id", LongType())
        .add("received_at", TimestampNTZType())
    )
    return StructType([*metadata_schema, *message_schema(*paths)])


def read_messages(spark: SparkSession, data_dir: str, *paths: str) -> DataFrame:
    """Read the typed message archive, scanning only the nested fields under the given paths."""
    return _read_table(spark, data_dir, "offer_messages", archive_schema(*paths))


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw envelopes captured from the feed. Rows with the same `envelope_id` are duplicates."""
    return _read_table(spark, data_dir, "offer_envelopes", ENVELOPE_SCHEMA)


def capture_order(envelopes: DataFrame) -> tuple[str, ...]:
    """Return the columns that sort envelopes in capture order.

    IDs assigned by the feed increase in capture order. Records that arrived without an ID have a
    `record_no`, and their generated `envelope_id` cannot be used for ordering.
    """
    if "record_no" in envelopes.columns:
        return ("enqueued_at", "capture_file", "record_no")
    return ("envelope_id",)


def read_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read passenger seat choices. Rows with the same `choice_id` are duplicates."""
    return _read_table(spark, data_dir, "seat_choices", CHOICE_SCHEMA)


def read_seat_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the paid seat types, one row per type."""
    return _read_table(spark, data_dir, "seat_types", SEAT_TYPE_SCHEMA)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pricing-rule catalog, one row per table code and row number."""
    return _read_table(spark, data_dir, "catalog_rows", CATALOG_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
