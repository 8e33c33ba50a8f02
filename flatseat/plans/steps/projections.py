"""Steps that promote nested fields to top-level columns and rename them."""

from pyspark.sql import DataFrame, SparkSession

from flatseat.flatten.layout import ATTRIBUTE_PREFIX
from flatseat.flatten.pricings import PRICING_PATH, SERVICE_PATH
from flatseat.flatten.request import (
    LEG_COLUMNS,
    LEG_PATH,
    SEGMENT_COLUMNS,
    SEGMENT_PATH,
    with_leg_fields,
    with_segment_fields,
)
from flatseat.operators.columns import (
    alias_columns,
    pluck_field,
    prefix_columns,
    promote_first_element,
    select_drop,
    strip_prefix,
)
from flatseat.operators.unnest import unnest_indexed_path
from flatseat.plans.steps.groupings import LEG_ROW_KEY, attribute_lists
from flatseat.schema import HEADER, SERVICE_FIELDS, SERVICES, stored_names
from flatseat.sources.tables import read_messages, read_envelopes


def aliased_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header columns under both their stored and their flat-table names."""
    aliases = {
        "transactionId": "transaction_id",
        "displayCurrency": "display_currency",
        "merchandisingPos": "merchandising_pos",
        "salesCity": "sales_city",
    }
    return alias_columns(read_messages(spark, data_dir, *HEADER), aliases)


def segment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request segment, with its nine fields as `seg_` columns."""
    segments = unnest_indexed_path(
        read_messages(spark, data_dir, "segments"), SEGMENT_PATH
    )
    return with_segment_fields(segments).select(
        "message_id", "seg_idx", *SEGMENT_COLUMNS
    )


def plainly_named_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request leg, with the prefix stripped from its index and field columns."""
    legs = unnest_indexed_path(
        read_messages(spark, data_dir, "segments.seatmaps"), LEG_PATH
    )
    index_cols = (level.index for level in LEG_PATH)
    prefixed_legs = with_leg_fields(legs).select(
        "message_id", *index_cols, *LEG_COLUMNS
    )
    return strip_prefix(prefixed_legs, "seg_seatMaps_")


def tax_display_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the display prices of each service's taxes as an array."""
    messages = read_messages(spark, data_dir, f"{SERVICES}.taxes.displayprice")
    services = unnest_indexed_path(messages, SERVICE_PATH)
    taxes = services.select("message_id", "pricing_idx", "service_idx", "service.taxes")
    return pluck_field(taxes, "taxes", "displayprice")


def first_service_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pricing with the scalar fields of its first service, or nulls if it has none."""
    fields = stored_names(SERVICE_FIELDS)
    messages = read_messages(
        spark, data_dir, *(f"{SERVICES}.{name}" for name in fields.values())
    )
    pricings = unnest_indexed_path(messages, PRICING_PATH).select(
        "message_id", "pricing_idx", "pricing.optionalservices"
    )
    first_services = promote_first_element(
        pricings, "optionalservices", fields, "optionalServices_"
    )
    return first_services.drop("optionalservices")


def prefixed_attribute_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `attribute_lists` with the pivoted columns prefixed to avoid name collisions."""
    return prefix_columns(
        attribute_lists(spark, data_dir), ATTRIBUTE_PREFIX, exclude=LEG_ROW_KEY
    )


def delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every captured record without its body."""
    return select_drop(read_envelopes(spark, data_dir), drop=["body"])
