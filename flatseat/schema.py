"""Wire and storage schemas for seat-offer messages.

The wire format is JSON with dotted, mixed-case keys. Stored messages use normalized lower-case
names, and every transform in the library operates on the stored form.

Spark cannot prune nested fields that are accessed through lambdas or parsed from JSON, so readers
take the dotted paths a job needs and prune the schema explicitly.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Top-level JSON key -> stored column.
STORED_COLUMNS = {
    "request.transactionId": "transaction_id",
    "request.criteria.accountCodes": "account_codes",
    "request.criteria.displayCurrency": "display_currency",
    "request.criteria.merchandisingPos": "merchandising_pos",
    "request.criteria.salesCity": "sales_city",
    "request.criteria.passengers": "passengers",
    "request.criteria.segments": "segments",
    "request.criteria.optionalServiceMatches": "service_matches",
    "response.segments": "response_segments",
    "response.pricings": "pricings",
}

# JSON keys of the scalar fields of request segments, request legs, services, taxes and service
# itinerary legs. Flat tables preserve this casing in their column names.
SEGMENT_FIELDS = (
    "arrivalTime",
    "bookingCode",
    "cabin",
    "departureTime",
    "destinationAirport",
    "fareBasisCode",
    "flight",
    "originAirport",
    "ticketDesignator",
)
LEG_FIELDS = (
    "aircraftEquipmentId",
    "cabin",
    "departureTime",
    "destinationAirport",
    "exitAvailableSeatCount",
    "flight",
    "originAirport",
    "regularAvailableSeatCount",
)
SERVICE_FIELDS = (
    "attributeGroup",
    "carrier",
    "commercialName",
    "concurrence",
    "displayPrice",
    "displayTotal",
    "industryOrCarrier",
    "mustCheckAvailability",
    "price",
    "reasonForIssuance",
    "refundReissuable",
    "salePrice",
    "subcode",
    "subcodeApplication",
)
TAX_FIELDS = ("code", "country", "displayPrice", "price", "salePrice")
ITINERARY_FIELDS = ("distance", "duration", "aircraft", "aircraftFamily")

# Groups of stored paths that jobs often read together.
HEADER = (
    "transaction_id",
    "account_codes",
    "display_currency",
    "merchandising_pos",
    "sales_city",
)
SEATS = "response_segments.seatmaps.seatrows.seats"
SERVICES = "pricings.optionalservices"
LEG_FLIGHTS = ("segments.seatmaps.flight",)
DEPARTURES = (
    *LEG_FLIGHTS,
    "segments.seatmaps.departuretime",
    "segments.seatmaps.cabin",
)
PASSENGER_LEGS = ("transaction_id", "passengers", *LEG_FLIGHTS)
SCOPES = ("service_matches.references",)
SEAT_MARKS = (f"{SEATS}.features", f"{SEATS}.pricingreferences")
PRICES = ("pricings.pricingid", f"{SERVICES}.price")
ANNOTATIONS = (f"{SERVICES}.annotations",)

# Leaf fields not listed here default to StringType.
_LEAF_TYPES = {
    "exitAvailableSeatCount": LongType(),
    "regularAvailableSeatCount": LongType(),
    "value.numberValue": DoubleType(),
    "isJourney": BooleanType(),
    "mustCheckAvailability": BooleanType(),
    "distance": LongType(),
    "duration": LongType(),
}


def _struct_array_type(*leaf_fields: str, **array_fields: ArrayType) -> ArrayType:
    field_types = {
        name: _LEAF_TYPES.get(name, StringType()) for name in leaf_fields
    } | array_fields
    return ArrayType(
        StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    )


_STRING_ARRAY_TYPE = ArrayType(StringType())
_FEATURES_TYPE = _struct_array_type("description")
_SEAT_ROWS_TYPE = _struct_array_type(
    "id",
    features=_FEATURES_TYPE,
    seats=_struct_array_type(
        "seatId",
        features=_FEATURES_TYPE,
        pricingReferences=_struct_array_type("pricingId"),
    ),
)
_ARRAY_COLUMN_TYPES = {
    "account_codes": _STRING_ARRAY_TYPE,
    "passengers": _struct_array_type("id", ptcs=_STRING_ARRAY_TYPE),
    "segments": _struct_array_type(
        *SEGMENT_FIELDS, seatMaps=_struct_array_type(*LEG_FIELDS)
    ),
    "service_matches": _struct_array_type(
        "key",
        "value.numberValue",
        "value.stringValue",
        references=_struct_array_type(
            "isJourney", "paxReference", "tripSegmentReference"
        ),
    ),
    "response_segments": _struct_array_type(
        seatMaps=_struct_array_type(seatRows=_SEAT_ROWS_TYPE)
    ),
    "pricings": _struct_array_type(
        "pricingId",
        optionalServices=_struct_array_type(
            *SERVICE_FIELDS,
            taxes=_struct_array_type(*TAX_FIELDS),
            annotations=_struct_array_type("name", values=_STRING_ARRAY_TYPE),
            segments=_struct_array_type(legs=_struct_array_type(*ITINERARY_FIELDS)),
        ),
    ),
}
_WIRE_MESSAGE_SCHEMA = StructType(
    [
        StructField(key, _ARRAY_COLUMN_TYPES.get(column, StringType()))
        for key, column in STORED_COLUMNS.items()
    ]
)


def stored_name(key: str) -> str:
    """Return the stored field name for a JSON key."""
    return STORED_COLUMNS.get(key, key.lower().replace(".", "_"))


def stored_names(keys: Iterable[str]) -> dict[str, str]:
    """Map each JSON key to its stored field name."""
    return {key: stored_name(key) for key in keys}


def stored_type(wire_type: DataType) -> DataType:
    """Return the type with stored field names; casting to it renames a parsed message's fields."""
    if isinstance(wire_type, ArrayType):
        return ArrayType(stored_type(wire_type.elementType))
    if isinstance(wire_type, StructType):
        return StructType(
            [
                StructField(stored_name(f.name), stored_type(f.dataType))
                for f in wire_type
            ]
        )
    return wire_type


def wire_schema(*paths: str) -> StructType:
    """Return the declared JSON schema, pruned to the given stored paths if any are provided."""
    return _prune_schema(
        _WIRE_MESSAGE_SCHEMA, [path.split(".") for path in paths] or [[]]
    )


def message_schema(*paths: str) -> StructType:
    """Return the stored message schema, pruned to the given paths if any are provided."""
    return stored_type(wire_schema(*paths))


def _prune_schema(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, paths))
    fields = (
        {stored_name(f.name): f for f in data_type}
        if isinstance(data_type, StructType)
        else {}
    )
    requested_names = {path[0] for path in paths}
    if unknown_names := requested_names - fields.keys():
        raise ValueError(
            f"messages have no field {sorted(unknown_names)}; expected {list(fields)}"
        )
    return StructType(
        [
            StructField(
                field.name,
                _prune_schema(field.dataType, [p[1:] for p in paths if p[0] == name]),
            )
            for name, field in fields.items()
            if name in requested_names
        ]
    )
