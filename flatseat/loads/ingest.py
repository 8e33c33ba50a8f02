"""Convert Avro capture files to Parquet, either parsed into messages or compacted unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flatseat.functions.arrays import array_length
from flatseat.functions.scalars import first_matching_label
from flatseat.operators.aggregates import dedupe_by_key
from flatseat.operators.columns import quoted, sanitize_names
from flatseat.schema import message_schema, wire_schema
from flatseat.sources.avro import read_captures
from flatseat.sources.parquet import parquet_sink
from flatseat.sources.payloads import body_bytes, json_parse_declared, payload_decode
from flatseat.sources.replay import create_capture_tree
from flatseat.sources.workspace import new_work_dir

_TRANSACTION_ID = quoted("request-transactionId")


def ingest(envelopes: DataFrame, output: str) -> DataFrame:
    """Write each distinct envelope to `output=messages` or `output=quarantine` under `output`.

    Messages are nested rows with dots in top-level names replaced by dashes. The rest are
    quarantined with their original bytes and a `status`: 'empty', 'not_text', 'malformed' or
    'no_id'. Both outputs are partitions of one write, so bodies are parsed once and each envelope
    lands in exactly one. Deduplication runs after parsing, so only rejected bodies are shuffled.
    Returns both outputs read back as one DataFrame.
    """
    decoded = payload_decode(envelopes)
    parsed = sanitize_names(
        json_parse_declared(
            decoded.withColumn("is_text", F.isnotnull("payload")),
            "payload",
            wire_schema(),
        )
    )
    status = first_matching_label(
        empty=body_bytes() == 0,
        not_text=~F.col("is_text"),
        malformed=F.isnotnull("corrupt_record"),
        no_id=F.isnull(_TRANSACTION_ID),
        ok=F.lit(True),
    )
    is_rejected = F.col("status") != "ok"
    routed = parsed.withColumns(
        {"status": status, "body_bytes": body_bytes()}
    ).withColumns(
        {
            "body": F.when(is_rejected, F.col("body")),
            "output": F.when(is_rejected, "quarantine").otherwise("messages"),
        }
    )
    records = routed.drop("is_text", "corrupt_record")
    deduped = dedupe_by_key(records, ["envelope_id", "enqueued_at"], ["envelope_id"])
    return parquet_sink(deduped, output, partition_by=["output"])


def read_ingested(spark: SparkSession, output: str, *paths: str) -> DataFrame:
    """Read the `capture_file`, `status` and stored message of every record ingested to `output`.

    The read schema is pruned to the nested fields under the given paths.
    """
    wire_fields = [
        StructField(f.name.replace(".", "-"), f.dataType) for f in wire_schema(*paths)
    ]
    metadata_schema = StructType.fromDDL(
        "envelope_id bigint, capture_file string, status string"
    )
    df = spark.read.schema(StructType([*metadata_schema, *wire_fields])).parquet(output)
    renamed_cols = (
        F.col(quoted(wire_field.name))
        .cast(stored_field.dataType)
        .alias(stored_field.name)
        for wire_field, stored_field in zip(wire_fields, message_schema(*paths))
    )
    return df.select(*metadata_schema.names, *renamed_cols)


def read_ingested_messages(spark: SparkSession, output: str, *paths: str) -> DataFrame:
    """Return valid messages from `read_ingested`, with `envelope_id` renamed to `message_id`."""
    messages = read_ingested(spark, output, *paths).filter(F.col("status") == "ok")
    return messages.drop("capture_file", "status").withColumnRenamed(
        "envelope_id", "message_id"
    )


def compact(envelopes: DataFrame, output: str) -> DataFrame:
    """Write envelopes unchanged to one table partitioned by enqueue date.

    Rebalancing coalesces small partitions and splits large ones, so files are evenly sized.
    """
    rebalanced = envelopes.withColumn("day", F.to_date("enqueued_at")).hint(
        "rebalance", "day"
    )
    return parquet_sink(rebalanced, output, partition_by=["day"])


def ingest_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest envelopes from Avro files and report each one's status and a content summary."""
    envelopes = read_captures(spark, create_capture_tree(spark, data_dir))
    array_cols = {
        "passengers": "request-criteria-passengers",
        "segments": "request-criteria-segments",
        "attributes": "request-criteria-optionalServiceMatches",
        "pricings": "response-pricings",
    }
    is_readable = F.col("status").isin("ok", "no_id")
    return ingest(envelopes, new_work_dir(spark, "ingested")).select(
        "envelope_id",
        "status",
        "body_bytes",
        F.col(_TRANSACTION_ID).alias("transactionId"),
        F.col(quoted("request-criteria-salesCity")).alias("salesCity"),
        *(
            F.when(is_readable, array_length(quoted(column))).alias(name)
            for name, column in array_cols.items()
        ),
    )


def compact_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a directory tree of Avro files by day and report statistics per source file."""
    envelopes = read_captures(spark, create_capture_tree(spark, data_dir))
    return (
        compact(envelopes, new_work_dir(spark, "compacted"))
        .groupBy("capture_file")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("envelope_id").alias("envelopes"),
            F.count_if(F.isnull("body")).alias("null_bodies"),
            F.sum(body_bytes()).alias("body_bytes"),
            F.min("enqueued_at").alias("first_enqueued"),
            F.max("enqueued_at").alias("last_enqueued"),
            F.count_distinct("day").alias("days"),
        )
    )
