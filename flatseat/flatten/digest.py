"""Build message digests: one compact row per message with the fields the wide table needs.

Seat maps and annotations make up most of a message but reduce to a few counts and labels. Reducing
them first does the work once per message rather than once per passenger and leg, and means only
digests are shuffled when deduplicating deliveries.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatseat.flatten.deliveries import get_delivery_columns
from flatseat.flatten.options import DEFAULT_OPTIONS, FlattenOptions
from flatseat.flatten.request import SALE_COLUMNS
from flatseat.functions.arrays import bind, or_empty, make_struct
from flatseat.functions.pricings import (
    annotation_labels,
    annotation_values,
    first_service,
    row_annotations,
    row_numbers,
    selected_annotations,
)
from flatseat.functions.request import attribute_references, extract_header, travellers
from flatseat.functions.seats import leg_seats, message_seats, seat_tally, seat_type
from flatseat.operators.columns import compute_once
from flatseat.schema import (
    ANNOTATIONS,
    HEADER,
    LEG_FLIGHTS,
    SEAT_MARKS,
    SEGMENT_FIELDS,
    SERVICE_FIELDS,
    SERVICES,
    stored_name,
    stored_type,
    wire_schema,
)
from flatseat.sources.payloads import parse_into

# Stored field paths read by each table, from narrowest to widest.
REQUEST_PATHS = (
    *HEADER,
    "passengers",
    *(f"segments.{stored_name(name)}" for name in SEGMENT_FIELDS),
    *LEG_FLIGHTS,
    "service_matches",
)
SUMMARY_PATHS = (*REQUEST_PATHS, *SEAT_MARKS)
TERM_PATHS = (
    "pricings.pricingid",
    *(f"{SERVICES}.{stored_name(name)}" for name in SERVICE_FIELDS),
    f"{SERVICES}.taxes.displayprice",
)
OFFER_PATHS = (*SUMMARY_PATHS, *TERM_PATHS, *ANNOTATIONS)

REQUEST_JSON = wire_schema(*REQUEST_PATHS)

_DIGEST_COLUMNS = (
    "transactionId",
    *SALE_COLUMNS,
    "segments",
    "travellers",
    "references",
    "tally",
    "offers",
)


def digest(messages: DataFrame, options: FlattenOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Reduce each message to a digest, omitting response fields that were not read.

    In addition to the delivery columns, the header and `segments`, a digest contains:
        travellers: distinct passengers with their passenger type codes.
        references: attributes, one entry per reference.
        tally: seat counts by type; with `seat_scope="leg"`, one array per segment and leg.
        offers: the seat type, first service and annotation arrays of each pricing.
    """
    digest_columns = _build_digest_columns(F.col, messages.columns, options)
    return compute_once(messages, *get_delivery_columns(messages), **digest_columns)


def digest_envelopes(
    envelopes: DataFrame,
    options: FlattenOptions = DEFAULT_OPTIONS,
    schema: StructType | None = None,
    keep_all: bool = False,
) -> DataFrame:
    """Parse each valid message body and compute its `digest` in one step; see `parse_into`."""
    schema = schema or build_offer_json_schema(options)
    field_names = stored_type(schema).names
    return parse_into(
        envelopes,
        schema,
        lambda m: _build_digest_columns(m.getField, field_names, options),
        keep_all,
    )


def build_offer_json_schema(options: FlattenOptions = DEFAULT_OPTIONS) -> StructType:
    """Prune the declared JSON schema to the fields the wide offer table needs for `options`."""
    optional_paths = {
        "segments.seatmaps": options.leg_fields,
        f"{SERVICES}.segments": options.itinerary,
    }
    return wire_schema(
        *OFFER_PATHS, *(path for path, enabled in optional_paths.items() if enabled)
    )


def get_passthrough_columns(digests: DataFrame) -> list[str]:
    """Return the names of the digest columns that are not derived from the message payload."""
    return [name for name in digests.columns if name not in _DIGEST_COLUMNS]


def _build_digest_columns(
    get_field: Callable[[str], Column],
    field_names: Collection[str],
    options: FlattenOptions,
) -> dict[str, Column]:
    columns = extract_header(get_field) | {
        "segments": get_field("segments"),
        "travellers": travellers(get_field("passengers")),
        "references": attribute_references(get_field("service_matches")),
    }
    if "response_segments" in field_names:
        columns["tally"] = _build_seat_tally(get_field("response_segments"), options)
    if "pricings" in field_names:
        columns["offers"] = F.transform(
            get_field("pricings"), lambda p, idx: _build_offer(p, idx, options)
        )
    return columns


def _build_seat_tally(segments: Column, options: FlattenOptions) -> Column:
    if options.seat_scope == "message":
        return seat_tally(message_seats(segments))
    return F.transform(
        segments["seatmaps"],
        lambda legs: F.transform(legs, lambda leg: seat_tally(leg_seats(leg))),
    )


def _build_offer(
    pricing: Column, pricing_idx: Column, options: FlattenOptions
) -> Column:
    optional_fields = {}
    if options.itinerary:
        optional_fields["itinerary"] = first_service(pricing)["segments"]["legs"]
    if options.row_vectors:
        optional_fields["table_names"] = annotation_labels(row_annotations(pricing))
        optional_fields["table_rows"] = row_numbers(row_annotations(pricing))

    def build_offer_struct(annotations: Column) -> Column:
        return make_struct(
            pricing_idx=pricing_idx,
            resp_pricing_pricingId=seat_type(pricing["pricingid"]),
            service=first_service(pricing).dropFields("annotations", "segments"),
            annotation_names=annotation_labels(annotations, options.annotation_prefix),
            annotation_values=annotation_values(annotations),
            **optional_fields,
        )

    annotations = selected_annotations(
        pricing, options.annotation_prefix, options.annotation_names
    )
    return bind(or_empty(annotations), build_offer_struct)
