"""Flatten the response's pricings into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import get_delivery_columns
from flatseat.functions.pricings import (
    DEFAULT_ANNOTATION_NAMES,
    ROW_PREFIX,
    annotation_labels,
    annotation_values,
    first_service,
    selected_annotations,
)
from flatseat.functions.request import leg_at, transaction_id
from flatseat.functions.scalars import amount
from flatseat.functions.seats import seat_type
from flatseat.operators.columns import compute_once, promote_fields
from flatseat.operators.unnest import Level, unnest_indexed_path
from flatseat.schema import ITINERARY_FIELDS, TAX_FIELDS, stored_names

PRICING_PATH = (Level("pricings", "pricing_idx", "pricing"),)
SERVICE_PATH = (*PRICING_PATH, Level("optionalservices", "service_idx", "service"))
TAX_PATH = (*SERVICE_PATH, Level("taxes", "tax_idx", "tax"))
ANNOTATION_PATH = (*SERVICE_PATH, Level("annotations", "annotation_idx", "annotation"))

_ITINERARY_PATH = (
    Level("service.segments", "seg_idx", "segment"),
    Level("legs", "leg_idx", "leg"),
)


def explode_pricings(messages: DataFrame) -> DataFrame:
    """Explode pricings, adding `pricing_idx`, `pricing`, `seat_type` and the first `service`."""
    return unnest_indexed_path(messages, PRICING_PATH).withColumns(
        {
            "seat_type": seat_type("pricing.pricingid"),
            "service": first_service(F.col("pricing")),
        }
    )


def explode_annotated_pricings(
    messages: DataFrame,
    prefix: str = ROW_PREFIX,
    names: Sequence[str] = DEFAULT_ANNOTATION_NAMES,
) -> DataFrame:
    """Explode pricings, add matching annotations as `selected`, and drop rows that have none."""
    annotations = selected_annotations(F.col("pricing"), prefix, names)
    return compute_once(explode_pricings(messages), "*", selected=annotations).filter(
        F.array_size("selected") > 0
    )


def build_annotation_rows(
    messages: DataFrame,
    prefix: str = ROW_PREFIX,
    names: Sequence[str] = DEFAULT_ANNOTATION_NAMES,
) -> DataFrame:
    """Return the labels and values of each pricing's selected annotations as two array columns."""
    return explode_annotated_pricings(messages, prefix, names).select(
        *get_delivery_columns(messages),
        "pricing_idx",
        transaction_id(),
        "seat_type",
        annotation_labels("selected", prefix).alias("annotation_names"),
        annotation_values("selected").alias("annotation_values"),
    )


def build_itinerary_rows(messages: DataFrame) -> DataFrame:
    """Return one row per leg of each pricing's first service, with the request's equipment ID."""
    legs = unnest_indexed_path(explode_pricings(messages), _ITINERARY_PATH)
    request_leg = leg_at("segments", "seg_idx", "leg_idx")
    return promote_fields(legs, "leg", stored_names(ITINERARY_FIELDS)).select(
        *get_delivery_columns(messages),
        "pricing_idx",
        "seg_idx",
        "leg_idx",
        transaction_id(),
        "seat_type",
        *ITINERARY_FIELDS,
        request_leg["aircraftequipmentid"].alias("aircraftEquipmentId"),
    )


def build_tax_rows(messages: DataFrame) -> DataFrame:
    """Return one row per tax across all services, with its five fields and numeric amount."""
    taxes = unnest_indexed_path(messages, TAX_PATH)
    return promote_fields(taxes, "tax", stored_names(TAX_FIELDS)).select(
        *get_delivery_columns(messages),
        *(level.index for level in TAX_PATH),
        seat_type("pricing.pricingid").alias("seat_type"),
        F.col("display_currency").alias("displayCurrency"),
        *TAX_FIELDS,
        amount("price").alias("tax_amount"),
    )
