"""Expressions for response pricings: prices, annotations and catalog hits.

A pricing's terms come from its first service, but its annotations come from all services.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatseat.functions.arrays import (
    ColumnOrName,
    flatten_nested,
    first_element,
    flat_map,
    make_struct,
)
from flatseat.functions.scalars import (
    amount,
    annotation_label,
    has_prefix_or_name,
    lenient_int,
)
from flatseat.functions.seats import seat_type

# Each catalog table used to price a service adds three annotations, named PREFIX_CODE.
ID_PREFIX = "__rule_lookup_id"
ROW_PREFIX = "__rule_lookup_row"
VERSION_PREFIX = "__rule_lookup_ver"

# Annotations included in the flat table in addition to the row annotations.
DEFAULT_ANNOTATION_NAMES = ("BE 7Day", "rfisc")


def first_service(pricing: Column) -> Column:
    """Return the first service, which defines the pricing's terms, or null if there is none."""
    return first_element(pricing["optionalservices"])


def base_price(pricing: Column) -> Column:
    """Return a pricing's price in the base currency, or null if it has no valid price."""
    return amount(first_service(pricing)["price"])


def quoted_prices() -> Column:
    """Return (seat_type, price) for each pricing with a valid price, including duplicates."""
    quotes = F.transform(
        "pricings",
        lambda p: make_struct(seat_type=seat_type(p["pricingid"]), price=base_price(p)),
    )
    return F.filter(quotes, lambda quote: quote["price"].isNotNull())


def prices_for_seat_type(quotes: ColumnOrName, type_code: Column) -> Column:
    """Return the prices for one seat type from `quoted_prices`."""
    return F.filter(quotes, lambda quote: quote["seat_type"] == type_code)["price"]


def selected_annotations(
    pricing: Column,
    prefix: str = ROW_PREFIX,
    names: Sequence[str] = DEFAULT_ANNOTATION_NAMES,
) -> Column:
    """Return a pricing's annotations whose name starts with `prefix` or is in `names`, in order."""
    annotations = flatten_nested(pricing["optionalservices"], "annotations")
    return F.filter(annotations, lambda a: has_prefix_or_name(a["name"], prefix, names))


def row_annotations(pricing: Column) -> Column:
    """Return the annotations that reference the catalog rows used for a pricing."""
    return selected_annotations(pricing, names=())


def annotation_labels(annotations: ColumnOrName, prefix: str = ROW_PREFIX) -> Column:
    """Map each annotation to its table code, or to its name if it does not have the prefix."""
    return F.transform(
        annotations, lambda annotation: annotation_label(annotation["name"], prefix)
    )


def annotation_values(annotations: ColumnOrName) -> Column:
    """Flatten all annotation values into one array, which may differ in length from the labels."""
    return flatten_nested(annotations, "values")


def row_numbers(annotations: ColumnOrName) -> Column:
    """Parse each annotation's first value as an integer or null, aligned with the labels."""
    return F.transform(annotations, lambda a: lenient_int(first_element(a["values"])))


def catalog_hits(pricing: Column) -> Column:
    """Return the distinct (table_code, row_no) pairs referenced by a pricing's row annotations."""

    def extract_hits(annotation: Column) -> Column:
        code = annotation_label(annotation["name"], ROW_PREFIX)
        return F.transform(
            annotation["values"],
            lambda value: make_struct(
                table_code=code, row_no=lenient_int(value).cast("bigint")
            ),
        )

    hits = flat_map(row_annotations(pricing), extract_hits)
    return F.array_distinct(F.filter(hits, lambda hit: hit["row_no"].isNotNull()))


def hit_labels(hits: ColumnOrName) -> Column:
    """Format each hit as CODE:ROW, sorted by code and then by row number."""
    return F.transform(
        F.sort_array(hits),
        lambda hit: F.concat_ws(":", hit["table_code"], hit["row_no"]),
    )


def hit_set_label(hits: ColumnOrName) -> Column:
    """Return a string that identifies a set of hits, such as `C3Q:9,C3Q:10,G4G:88`."""
    return F.array_join(hit_labels(hits), ",")
