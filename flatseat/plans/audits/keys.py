"""Audits of the row key: transaction, passenger, segment index and leg index.

There is one *leg row* per message, passenger entry, code and request leg. The row key omits the
code and the message, so it is not unique. These audits treat nulls in a key as equal.

Audits with a `read` parameter also run on ingested captures when passed `read_ingested_messages`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.request import ROW_KEY, build_keyed_leg_rows
from flatseat.functions.request import (
    filter_applicable_references,
    attribute_references,
    coded_passenger_ids,
    leg_positions,
    passenger_legs,
    transaction_id,
    travellers,
)
from flatseat.functions.scalars import total
from flatseat.functions.seats import (
    has_typed_seat_status,
    count_statuses,
    message_seats,
    typed_seats,
)
from flatseat.operators import quality
from flatseat.operators.aggregates import rollup
from flatseat.operators.columns import compute_once
from flatseat.operators.unnest import unnest, unnest_fields, unnest_indexed
from flatseat.schema import PASSENGER_LEGS, SEAT_MARKS
from flatseat.sources.tables import MessageReader, read_messages

# 2^15 registers per HyperLogLog sketch, for a standard error of about 0.6%.
_SKETCH_BITS = 15


def key_audit(
    spark: SparkSession, data_dir: str, read: MessageReader = read_messages
) -> DataFrame:
    """Check row key uniqueness in leg rows: alone, with the code, and with the code and message."""
    leg_rows = build_keyed_leg_rows(read(spark, data_dir, *PASSENGER_LEGS))
    candidate_keys = {
        "row_key": ROW_KEY,
        "with_code": (*ROW_KEY, "ptcs"),
        "with_code_and_message": (*ROW_KEY, "ptcs", "message_id"),
    }
    return quality.key_audit(leg_rows, candidate_keys).withColumnRenamed(
        "row_count", "leg_rows"
    )


def approx_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leg rows and estimate distinct row keys and transactions, per day and overall.

    Only fixed-size sketches are shuffled, which makes this a cheap duplicate check. The grand total
    row has a null day.
    """
    leg_rows = build_keyed_leg_rows(read_messages(spark, data_dir, *PASSENGER_LEGS))
    # xxhash64 skips nulls, so (null, 'P0') and ('P0', null) would collide without the null flag.
    key_hash = F.xxhash64(F.isnull("transactionId"), *ROW_KEY)
    per_day = leg_rows.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("leg_rows"),
        F.hll_sketch_agg(key_hash, _SKETCH_BITS).alias("row_keys"),
        F.hll_sketch_agg(
            F.when(F.isnotnull("transactionId"), F.xxhash64("transactionId")),
            _SKETCH_BITS,
        ).alias("transactions"),
    )
    return rollup(
        per_day,
        ["day"],
        leg_rows=total("leg_rows"),
        approx_row_keys=F.hll_sketch_estimate(F.hll_union_agg("row_keys")),
        approx_transactions=F.hll_sketch_estimate(F.hll_union_agg("transactions")),
    ).drop("level")


def duplicate_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate row keys, their causes, and how much grouping by them inflates seat counts.

    `summed_marks` is the inflated count after grouping, and `first_marks` is the correct count.
    """
    profiles = compute_once(
        read_messages(spark, data_dir, *PASSENGER_LEGS, *SEAT_MARKS),
        "message_id",
        transaction_id(),
        travellers=travellers(),
        legs=leg_positions(),
        marks=count_statuses(typed_seats(message_seats())).cast("bigint"),
    )
    pax_legs = unnest_fields(unnest_fields(profiles, "travellers"), "legs")
    return (
        unnest_indexed(pax_legs, "codes", "code_idx", "code")
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("leg_rows"),
            F.count_if(F.col("code_idx") == 0).alias("messages"),
            F.count_distinct("code").alias("codes"),
            F.sum("marks").alias("summed_marks"),
            F.min_by("marks", "message_id").alias("first_marks"),
        )
        .filter(F.col("leg_rows") > 1)
    )


def unpriced_seat_keys(
    spark: SparkSession, data_dir: str, read: MessageReader = read_messages
) -> DataFrame:
    """Find row keys whose response has available or occupied seats without pricing references."""
    unpriced_seats = F.filter(
        message_seats(), lambda seat: seat["pricingreferences"].isNull()
    )
    profiles = compute_once(
        read(spark, data_dir, *PASSENGER_LEGS, *SEAT_MARKS),
        transaction_id(),
        slots=passenger_legs(coded_passenger_ids()),
        marks=count_statuses(unpriced_seats),
    )
    return (
        unnest_fields(profiles.filter(F.col("marks") > 0), "slots")
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("messages"), F.sum("marks").alias("unpriced_marks"))
    )


def join_audit(
    spark: SparkSession, data_dir: str, read: MessageReader = read_messages
) -> DataFrame:
    """Report row loss and fan-out from joining request rows to seat summaries on the row key."""
    requests = compute_once(
        read(spark, data_dir, *PASSENGER_LEGS, "service_matches"),
        transaction_id(),
        travellers=travellers(),
        legs=leg_positions(),
        references=attribute_references(),
    )
    pax_legs = unnest_fields(unnest_fields(requests, "travellers"), "legs")
    applicable_refs = filter_applicable_references(
        "references", F.col("passengerId"), F.col("seg_idx")
    )
    request_rows = unnest(
        pax_legs.filter(F.array_size(applicable_refs) > 0),
        F.array_distinct("codes"),
        "ptcs",
    )

    responses = read(spark, data_dir, *PASSENGER_LEGS, *SEAT_MARKS)
    seat_summaries = responses.filter(has_typed_seat_status(message_seats())).select(
        transaction_id(), F.inline(passenger_legs(coded_passenger_ids()))
    )
    return quality.join_audit(request_rows, seat_summaries, ROW_KEY)
