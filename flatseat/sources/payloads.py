"""Parse envelope bodies into typed messages.

A body is *readable* if it is valid UTF-8 containing exactly one complete JSON object. `from_json`
is more permissive: it stops after the first value and ignores trailing content. Each payload is
therefore wrapped in a *frame*, as the first of two array elements. The second, a sentinel, is reached
only if the object has no trailing content. This validates the payload as part of the normal parse.
"""

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from flatseat.functions.arrays import (
    ColumnOrName,
    array_length,
    bind,
    first_element,
    make_struct,
)
from flatseat.operators.columns import compute_once, promote_fields, select_drop
from flatseat.schema import message_schema, stored_type, wire_schema
from flatseat.sources.tables import capture_order

# Randomized per process so that a sender cannot spoof the sentinel in a body.
_SENTINEL_FIELD = f"end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Match a well-formed JSON string, and everything up to the next string value (skipping keys).
_UNESCAPED_PATTERN = r'[^"\\\x00-\x1F]*+'
_STRING_PATTERN = rf'"{_UNESCAPED_PATTERN}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED_PATTERN})*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]*+{_STRING_PATTERN}\s*+:)*+[^"]*+){_STRING_PATTERN}'
)


def payload_decode(
    df: DataFrame, body_col: str = "body", output_col: str = "payload"
) -> DataFrame:
    """Add a column with the body decoded as a string, or null where it is not valid UTF-8."""
    return df.withColumn(output_col, _decode_utf8(body_col))


def json_outline(json_col: ColumnOrName) -> Column:
    """Replace every JSON string value with an empty string, without changing the payload's validity.

    Values in the resulting *outline* still reveal their JSON type when parsed as strings, because
    only actual strings are empty.
    """
    return F.regexp_replace(json_col, _NEXT_STRING_VALUE_PATTERN, '$1""')


def top_level_values(json_col: ColumnOrName) -> Column:
    """Return a map from each top-level key to the outline of its value, or null if unreadable.

    Duplicate keys produce one entry per value.
    """
    return _parse_json_object(
        json_outline(json_col), MapType(StringType(), StringType())
    )


def json_parse_declared(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    corrupt_col: str = "corrupt_record",
    output_schema: StructType | None = None,
) -> DataFrame:
    """Replace a JSON string column with the fields of `schema`, named as in `output_schema` if given.

    Missing fields are null and undeclared fields are ignored. An unreadable payload produces null in
    every field and is preserved in `corrupt_col`.
    """
    output_schema = output_schema or schema
    parsed_df = compute_once(
        df, "*", **{_SENTINEL_FIELD: parse_object(json_col, schema, output_schema)}
    )
    corrupt = F.when(F.isnull(_SENTINEL_FIELD), F.col(json_col))
    flat_df = promote_fields(
        parsed_df.withColumn(corrupt_col, corrupt).drop(json_col),
        _SENTINEL_FIELD,
        output_schema.names,
    )
    return select_drop(
        flat_df, keep=[*df.drop(json_col).columns, *output_schema.names, corrupt_col]
    )


def parse_object(
    json_col: ColumnOrName, schema: StructType, output_schema: StructType
) -> Column:
    """Parse a JSON object into a struct with the field names of `output_schema`, or null if unreadable.

    The struct has a trailing sentinel field, which callers should ignore.
    """
    return _parse_json_object(json_col, schema).cast(
        _with_sentinel_field(output_schema)
    )


def parse_envelopes(envelopes: DataFrame, schema: StructType) -> DataFrame:
    """Add `readable` and the stored message columns for a wire schema, preserving all rows."""
    stored_schema = stored_type(schema)
    parsed_df = compute_once(
        envelopes,
        "*",
        _message=parse_object(_decode_utf8("body"), schema, stored_schema),
    )
    flagged_df = parsed_df.withColumn("readable", F.isnotnull("_message"))
    return promote_fields(flagged_df, "_message", stored_schema.names).drop("_message")


def body_bytes() -> Column:
    """Return the size of an envelope's body in bytes, or 0 if it is null."""
    return F.coalesce(F.length("body"), F.lit(0)).cast("bigint")


def parse_into(
    envelopes: DataFrame,
    schema: StructType,
    project: Callable[[Column], Mapping[str, Column]],
    keep_all: bool = False,
) -> DataFrame:
    """Return the ID, timestamp, `capture_order` and `project(message)` columns of each readable body.

    Parsing and projection form one expression, so the full message is never materialized as a row.
    With `keep_all`, every envelope is kept with its `body`; unreadable ones get null projected columns.
    """
    messages = F.array_compact(
        F.array(parse_object(_decode_utf8("body"), schema, stored_type(schema)))
    )
    projected = F.transform(messages, lambda message: make_struct(**project(message)))
    metadata_cols = dict.fromkeys(
        ["envelope_id", "enqueued_at", *capture_order(envelopes)]
    )
    if keep_all:
        return envelopes.select(*metadata_cols, "body", F.inline_outer(projected))
    return envelopes.select(*metadata_cols, F.inline(projected))


def readable_messages(envelopes: DataFrame, *paths: str) -> DataFrame:
    """Return the stored message of each readable body, parsing only the given field paths."""
    names = message_schema(*paths).names
    return parse_into(
        envelopes, wire_schema(*paths), lambda m: {name: m[name] for name in names}
    )


def _decode_utf8(body_col: str) -> Column:
    return F.try_validate_utf8(F.col(body_col).cast("string"))


def _parse_json_object(json_col: ColumnOrName, schema: StructType | MapType) -> Column:
    # A type mismatch also marks the frame as corrupt, but only nulls the affected field. Reparse the
    # few flagged payloads for syntax only, so that whether a body is readable does not depend on the
    # fields a job selects.
    has_valid_syntax = bind(
        _parse_with_sentinel(json_col, StructType()), _is_well_formed
    )
    return bind(
        _parse_with_sentinel(json_col, schema),
        lambda frame: F.when(
            _is_well_formed(frame) | has_valid_syntax, first_element(frame["values"])
        ),
    )


def _parse_with_sentinel(
    json_col: ColumnOrName, schema: StructType | MapType
) -> Column:
    element_type = (
        _with_sentinel_field(schema) if isinstance(schema, StructType) else schema
    )
    frame_schema = (
        StructType().add("values", ArrayType(element_type)).add("error", StringType())
    )
    framed_json = F.concat(
        F.lit('{"values":['), json_col, F.lit(f',{{"{_SENTINEL_FIELD}":""}}]}}')
    )
    return F.from_json(framed_json, frame_schema, _STRICT_JSON_OPTIONS)


def _is_well_formed(frame: Column) -> Column:
    values = frame["values"]
    return (
        frame["error"].isNull()
        & (array_length(values) == 2)
        & first_element(values).isNotNull()
        & F.get(values, 1)[_SENTINEL_FIELD].isNotNull()
    )


def _with_sentinel_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_SENTINEL_FIELD, StringType())])
