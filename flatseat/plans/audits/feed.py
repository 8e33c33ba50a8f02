"""Audits of the raw feed: payload schemas, redeliveries and late arrivals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatseat.functions.arrays import bind
from flatseat.functions.request import transaction_id
from flatseat.functions.scalars import first_matching_label
from flatseat.functions.times import epoch_micros, to_microseconds
from flatseat.operators.filters import filter_null
from flatseat.operators.ordered import running_max_before
from flatseat.schema import STORED_COLUMNS, wire_schema
from flatseat.sources.inference import NUMBER_KINDS, field_profile, kind_of
from flatseat.sources.payloads import parse_envelopes, payload_decode, top_level_values
from flatseat.sources.tables import read_envelopes


def payload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every payload field with its inferred type and the number of bodies that populate it.

    Use the result to define an explicit schema. Paths join keys with '/', and dots in the top-level
    key are replaced with dashes.
    """
    payloads = payload_decode(read_envelopes(spark, data_dir))
    profile = field_profile(payloads, "payload", "envelope_id", dot="-")
    return profile.withColumnRenamed("row_count", "bodies")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-level payload fields and their JSON types per day, flagging undeclared fields."""
    payloads = payload_decode(read_envelopes(spark, data_dir))
    fields = F.map_entries(top_level_values("payload"))
    field_types = F.transform(
        fields, lambda field: F.struct(field["key"], _json_type_name(field["value"]))
    )
    per_day = (
        payloads.select(
            "envelope_id",
            F.to_date("enqueued_at").alias("day"),
            F.array_distinct(field_types).alias("kinds"),
        )
        .dropDuplicates(["envelope_id"])
        .select("day", F.inline("kinds").alias("field_name", "json_kind"))
        .groupBy("day", "field_name", "json_kind")
        .agg(F.count("*").alias("bodies"))
    )
    return per_day.withColumns(
        {
            "declared": F.col("field_name").isin(*STORED_COLUMNS),
            "first_day": F.min("day").over(
                Window.partitionBy("field_name", "json_kind")
            ),
        }
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify redelivered transactions as 'captured_twice', 'resent' (same body) or 'changed'."""
    parsed = parse_envelopes(
        read_envelopes(spark, data_dir), wire_schema("transaction_id")
    )
    deliveries = filter_null(parsed, "transaction_id").select(
        transaction_id(),
        "envelope_id",
        "enqueued_at",
        F.unhex(F.sha2("body", 256)).alias("version"),
    )
    redelivered = (
        deliveries.groupBy("transactionId")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("envelope_id").alias("envelopes"),
            F.count_distinct("version").alias("versions"),
            F.min("enqueued_at").alias("first_enqueued"),
            F.max("enqueued_at").alias("last_enqueued"),
        )
        .filter(F.col("records") > 1)
    )
    cause = first_matching_label(
        changed=F.col("versions") > 1,
        resent=F.col("envelopes") > 1,
        captured_twice=F.lit(True),
    )
    return redelivered.withColumn("cause", cause)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving envelopes and the maximum delay for each publisher.

    An envelope's delay is how far its enqueue time lags the latest one captured before it. The
    maximum delay shows how long a daily load must wait for late data.
    """
    envelopes = read_envelopes(spark, data_dir).select(
        "envelope_id", "publisher", epoch_micros("enqueued_at").alias("enqueued")
    )
    delay = F.greatest(F.col("newest") - F.col("enqueued"), F.lit(0))
    return (
        running_max_before(envelopes, "envelope_id", "enqueued", "newest")
        .groupBy("publisher")
        .agg(
            F.count("*").alias("envelopes"),
            F.count_if(delay > 0).alias("late"),
            F.count_if(delay > to_microseconds(timedelta(hours=1))).alias(
                "late_over_hour"
            ),
            F.floor(F.max(delay) / to_microseconds(timedelta(seconds=1))).alias(
                "max_delay_seconds"
            ),
        )
    )


def _json_type_name(value: Column) -> Column:
    def to_json_type(inferred_type: Column) -> Column:
        json_type = first_matching_label(
            object=inferred_type == "struct", number=inferred_type.isin(*NUMBER_KINDS)
        )
        return F.coalesce(json_type, inferred_type)

    return bind(kind_of(value), to_json_type)
