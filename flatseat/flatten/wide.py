"""Build wide tables by exploding digests to passenger, leg and offer rows with pivoted columns.

Each table extends the previous one:

    build_request_rows   passenger x code x leg, with a column per attribute key
    build_summary_rows   rows with a non-null key and priced seats, plus two columns per seat type
    build_offer_rows     x pricing with a selected annotation, plus its terms and annotation arrays

Pivots are implemented as lookups in each message's arrays, so they need no groupBy or join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.flatten.digest import get_passthrough_columns, digest
from flatseat.flatten.domains import discover_layout
from flatseat.flatten.layout import OTHER_ATTRIBUTES, OTHER_SEATS, Layout
from flatseat.flatten.options import DEFAULT_OPTIONS, FlattenOptions
from flatseat.flatten.request import (
    LEG_COLUMNS,
    ROW_KEY,
    SALE_COLUMNS,
    SEGMENT_COLUMNS,
    with_leg_fields,
    with_segment_fields,
)
from flatseat.functions.arrays import (
    ColumnOrName,
    array_length,
    bind,
    or_empty,
    string_array,
)
from flatseat.functions.request import reference_applies, filter_references_by_key
from flatseat.functions.seats import tally_counts
from flatseat.operators.columns import (
    pluck_field,
    promote_fields,
    select_drop,
    spread_array,
)
from flatseat.operators.unnest import unnest, unnest_fields, unnest_indexed
from flatseat.schema import ITINERARY_FIELDS, SERVICE_FIELDS, stored_names

_SERVICE_PREFIX = "optionalServices_"
SERVICE_COLUMNS = tuple(_SERVICE_PREFIX + name for name in (*SERVICE_FIELDS, "taxes"))
PRICING_COLUMNS = ("pricing_idx", "resp_pricing_pricingId", *SERVICE_COLUMNS)
ANNOTATION_COLUMNS = ("annotation_names", "annotation_values")
ROW_VECTOR_COLUMNS = ("table_names", "table_rows")

OFFER_KEY = (*ROW_KEY, "pricing_idx")
# Columns that identify a flattened row's offer, source envelope and price.
OFFER_CORE_COLUMNS = (
    *OFFER_KEY,
    "envelope_id",
    "resp_pricing_pricingId",
    "optionalServices_price",
)


def flatten_messages(
    messages: DataFrame,
    layout: Layout | None = None,
    options: FlattenOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Flatten messages into the wide offer table without deduplicating transactions.

    If no layout is given, an initial pass discovers all attribute keys and seat types.
    """
    layout = layout or discover_layout(
        digest(messages.drop("pricings"), options), options
    )
    return build_offer_rows(digest(messages, options), layout, options)


def build_request_rows(
    digests: DataFrame, layout: Layout, options: FlattenOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per distinct passenger, code and leg with an applicable attribute."""
    df = _explode_digests(digests, layout, options, every_code=True)
    columns = [
        *get_passthrough_columns(digests),
        *_get_request_columns(layout, options),
    ]
    return layout.labelled(select_drop(df, columns))


def build_summary_rows(
    digests: DataFrame, layout: Layout, options: FlattenOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return attributes and seat counts for the request rows that have both."""
    df = _explode_digests_with_seats(digests, layout, options, every_code=True)
    columns = [
        *get_passthrough_columns(digests),
        *_get_summary_columns(layout, options),
    ]
    return layout.labelled(select_drop(df, columns))


def build_offer_rows(
    digests: DataFrame, layout: Layout, options: FlattenOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one wide offer row per passenger, leg and pricing with a selected annotation."""
    if not options.keep_empty:
        annotated = F.filter(
            "offers", lambda offer: array_length(offer["annotation_names"]) > 0
        )
        digests = digests.withColumn("offers", annotated)
    df = _explode_digests_with_seats(
        digests, layout, options, every_code=options.ptcs == "all"
    )
    df = with_service_terms(unnest_fields(df, "offers", options.keep_empty))
    columns = [
        *_get_summary_columns(layout, options),
        *PRICING_COLUMNS,
        *ANNOTATION_COLUMNS,
    ]
    if options.itinerary:
        df = df.withColumn("itinerary", _get_leg_value("itinerary"))
        df = promote_fields(df, "itinerary", stored_names(ITINERARY_FIELDS))
        columns += ITINERARY_FIELDS
    if options.row_vectors:
        columns += ROW_VECTOR_COLUMNS
    return layout.labelled(
        select_drop(df, [*get_passthrough_columns(digests), *columns])
    )


def with_service_terms(df: DataFrame) -> DataFrame:
    """Add the `SERVICE_COLUMNS` from the `service` struct column."""
    service_fields = stored_names([*SERVICE_FIELDS, "taxes"])
    df = promote_fields(df, "service", service_fields, _SERVICE_PREFIX)
    return pluck_field(df, f"{_SERVICE_PREFIX}taxes", "displayprice")


def seat_counts(tally: ColumnOrName, layout: Layout) -> Column:
    """Convert a `seat_tally` to an array of counts in the order of the layout's seat columns."""
    return tally_counts(tally, string_array(layout.seat_types))


def get_row_tally(tally_col: str, options: FlattenOptions) -> Column:
    """Return the message-level or leg-level tally for a row, depending on `seat_scope`."""
    return (
        F.col(tally_col)
        if options.seat_scope == "message"
        else _get_leg_value(tally_col)
    )


def _get_leg_value(nested_array_col: str) -> Column:
    return F.get(F.get(nested_array_col, "seg_idx"), "seg_seatMaps_idx")


def _explode_digests(
    digests: DataFrame, layout: Layout, options: FlattenOptions, every_code: bool
) -> DataFrame:
    def applies_to_row(reference: Column) -> Column:
        return reference_applies(
            reference, F.col("passengerId"), F.col("seg_idx"), options.match
        )

    outer = options.keep_empty
    refs_by_key = F.transform(
        string_array(layout.attribute_keys),
        lambda key: filter_references_by_key("references", key),
    )
    df = unnest_fields(digests.withColumn("by_key", refs_by_key), "travellers", outer)
    df = unnest_indexed(df, "segments", "seg_idx", "segment", outer)

    # Attributes depend only on passenger and segment, so compute them before exploding codes and legs.
    if not outer:
        df = df.filter(F.exists("references", applies_to_row))
    values = F.transform(
        "by_key", lambda refs: or_empty(F.filter(refs, applies_to_row)["value"])
    )
    df = spread_array(
        df.withColumn("values", values), "values", layout.attribute_columns
    )
    if layout.keep_others:
        applicable_refs = F.filter("references", applies_to_row)
        df = df.withColumn(OTHER_ATTRIBUTES, _other_attributes(applicable_refs, layout))

    codes = F.array_distinct("codes") if every_code else F.slice("codes", 1, 1)
    df = unnest(df, codes, "ptcs", outer)
    df = unnest_indexed(df, "segment.seatmaps", "seg_seatMaps_idx", "leg", outer)
    return with_segment_fields(with_leg_fields(df) if options.leg_fields else df)


def _explode_digests_with_seats(
    digests: DataFrame, layout: Layout, options: FlattenOptions, every_code: bool
) -> DataFrame:
    def with_seat_counts(df: DataFrame) -> DataFrame:
        tally = get_row_tally("tally", options)
        if not options.keep_empty:
            df = df.filter(array_length(tally) > 0)
        if layout.keep_others:
            df = df.withColumn(OTHER_SEATS, _other_seats(tally, layout))
        return df.withColumn("counts", seat_counts(tally, layout))

    if options.seat_scope == "message":
        df = _explode_digests(with_seat_counts(digests), layout, options, every_code)
    else:
        df = with_seat_counts(_explode_digests(digests, layout, options, every_code))
    if not options.keep_empty:
        df = df.filter(F.isnotnull("transactionId") & F.isnotnull("passengerId"))
    return spread_array(df, "counts", layout.seat_columns)


def _other_attributes(references: Column, layout: Layout) -> Column:
    def group_values_by_key(refs: Column) -> Column:
        keys = F.array_distinct(refs["key"])
        return F.map_from_arrays(
            keys,
            F.transform(keys, lambda key: filter_references_by_key(refs, key)["value"]),
        )

    known_keys = string_array(layout.attribute_keys)
    unlisted = F.filter(
        references,
        lambda r: r["value"].isNotNull() & _is_unlisted(r["key"], known_keys),
    )
    return bind(or_empty(unlisted), group_values_by_key)


def _other_seats(tally: Column, layout: Layout) -> Column:
    known_types = string_array(layout.seat_types)
    unlisted = or_empty(
        F.filter(tally, lambda entry: _is_unlisted(entry["seat_type"], known_types))
    )
    entries = F.transform(
        unlisted, lambda e: F.struct(e["seat_type"], e.dropFields("seat_type"))
    )
    return F.map_from_entries(entries)


def _is_unlisted(name: Column, known_names: Column) -> Column:
    return name.isNotNull() & ~F.array_contains(known_names, name)


def _get_request_columns(layout: Layout, options: FlattenOptions) -> list[str]:
    leg_columns = LEG_COLUMNS if options.leg_fields else ()
    attribute_columns = (
        layout.attribute_columns + [OTHER_ATTRIBUTES] * layout.keep_others
    )
    return [
        *ROW_KEY,
        *SALE_COLUMNS,
        "ptcs",
        *SEGMENT_COLUMNS,
        *leg_columns,
        *attribute_columns,
    ]


def _get_summary_columns(layout: Layout, options: FlattenOptions) -> list[str]:
    seat_columns = layout.seat_columns + [OTHER_SEATS] * layout.keep_others
    return [*_get_request_columns(layout, options), *seat_columns]
