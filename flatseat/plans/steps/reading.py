"""Steps that parse capture files into typed messages and write flattened rows to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.digest import OFFER_PATHS
from flatseat.flatten.wide import flatten_messages
from flatseat.operators.columns import extract_field, quoted, sanitize_names
from flatseat.operators.filters import filter_null
from flatseat.operators.unnest import unnest_indexed
from flatseat.schema import HEADER, STORED_COLUMNS, wire_schema
from flatseat.sources.avro import read_captures
from flatseat.sources.inference import json_parse_inferred
from flatseat.sources.parquet import parquet_sink
from flatseat.sources.payloads import body_bytes, json_parse_declared, payload_decode
from flatseat.sources.replay import create_capture_tree
from flatseat.sources.tables import read_envelopes, read_messages
from flatseat.sources.workspace import new_work_dir


def scanned_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory tree of Avro files, replacing each body with its length and SHA-256 digest."""
    envelopes = read_captures(spark, create_capture_tree(spark, data_dir))
    body_metadata = {"body_bytes": body_bytes(), "body_sha256": F.sha2("body", 256)}
    return envelopes.withColumns(body_metadata).drop("body")


def decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each captured record's body to a string, or null if it is missing or invalid UTF-8."""
    return payload_decode(read_envelopes(spark, data_dir)).select(
        "envelope_id", "payload"
    )


def declared_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payloads with the declared schema, keeping malformed ones in `corrupt_record`."""
    parsed = json_parse_declared(
        decoded_payloads(spark, data_dir), "payload", wire_schema()
    )
    return parsed.withColumnsRenamed(STORED_COLUMNS)


def inferred_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payloads with a single schema inferred from all of them, including undeclared fields."""
    return json_parse_inferred(decoded_payloads(spark, data_dir), "payload", dot="_")


def dashed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields of each parseable payload, replacing dots in their names with dashes."""
    payloads = filter_null(decoded_payloads(spark, data_dir), "payload")
    parsed = json_parse_declared(payloads, "payload", wire_schema(*HEADER))
    valid_headers = filter_null(parsed, "corrupt_record", keep_null=True)
    return sanitize_names(valid_headers.drop("corrupt_record"))


def sent_attribute_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each attribute's key, number value and string value from JSON with dotted keys."""
    schema = wire_schema("service_matches")
    parsed = json_parse_declared(decoded_payloads(spark, data_dir), "payload", schema)
    return (
        unnest_indexed(parsed, quoted(schema.names[0]), "attribute_idx", "attribute")
        .transform(extract_field, "attribute", "key", "attribute_key")
        .transform(extract_field, "attribute", "value.numberValue", "number_value")
        .transform(extract_field, "attribute", "value.stringValue", "string_value")
        .select(
            "envelope_id",
            "attribute_idx",
            "attribute_key",
            "number_value",
            "string_value",
        )
    )


def written_archive_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide offer rows of every archived message to Parquet and read them back."""
    offers = flatten_messages(
        read_messages(spark, data_dir, *OFFER_PATHS).drop("received_at")
    )
    return parquet_sink(offers, new_work_dir(spark, "archive-offers"))
