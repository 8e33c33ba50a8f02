"""Deduplication and health monitoring for the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flatseat.functions.arrays import array_length
from flatseat.functions.request import transaction_id
from flatseat.functions.times import hour_start
from flatseat.operators.filters import filter_null
from flatseat.schema import wire_schema
from flatseat.sources.payloads import body_bytes, parse_envelopes
from flatseat.sources.replay import Replay, run_replays, out_of_order_wave
from flatseat.sources.store import TableStore
from flatseat.sources.streams import commit_envelopes
from flatseat.sources.tables import capture_order, read_envelopes
from flatseat.sources.workspace import new_work_dir
from flatseat.streaming.state import first_seen, summary_writer, read_summary

DISTINCT_MESSAGES = "messages"


def distinct_message_writer(
    envelopes: DataFrame, path: str, days_apart: int | None = None
) -> DataStreamWriter:
    """Return a writer that appends one envelope per distinct parseable body with a transaction ID.

    Duplicate captures and resends are byte-identical and are dropped. A repriced response has
    different bytes and is kept. Setting `days_apart` limits the deduplication window, so a resend
    that arrives more than that many days after the original may not be detected.
    """
    body_hash = F.sha2("body", 256).alias("body_sha256")
    day = F.to_date("enqueued_at").alias("day")

    def parse_messages(batch: DataFrame) -> DataFrame:
        parsed = parse_envelopes(batch, wire_schema("transaction_id"))
        return filter_null(parsed, "transaction_id").select(
            body_hash,
            transaction_id(),
            body_bytes().alias("body_bytes"),
            *batch.drop("split").columns,
            day,
        )

    def append_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        keys = batch.select(body_hash, day)
        order_by = capture_order(batch)
        with first_seen(
            store, DISTINCT_MESSAGES, parse_messages(batch), keys, order_by, days_apart
        ) as new_messages:
            store.commit({DISTINCT_MESSAGES: new_messages}, batch_id=batch_id)

    TableStore(envelopes.sparkSession, path).declare(
        {DISTINCT_MESSAGES: parse_messages(envelopes).schema}
    )
    return commit_envelopes(envelopes, path, append_batch)


def feed_health_writer(envelopes: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that counts malformed bodies and no-offer responses by hour and publisher."""
    parsed = parse_envelopes(
        envelopes, wire_schema("transaction_id", "pricings.pricingid")
    )
    is_readable = F.col("readable")
    has_transaction_id = F.isnotnull("transaction_id")
    counts = {
        "records": F.lit(1),
        "unreadable": ~is_readable,
        "no_id": is_readable & ~has_transaction_id,
        "no_offers": has_transaction_id & (array_length("pricings") == 0),
        "pricings": array_length("pricings"),
    }
    facts = parsed.select(
        F.to_date("enqueued_at").alias("day"),
        hour_start("enqueued_at").alias("window_start"),
        "publisher",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    merge_exprs = {name: F.sum(name) for name in counts}
    return summary_writer(
        facts, path, "day", ["window_start", "publisher"], merge_exprs
    )


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the envelopes as a stream and return the deduplicated messages."""
    replay = Replay.of_table(
        read_envelopes(spark, data_dir), out_of_order_wave("envelope_id")
    )
    path = new_work_dir(spark, "distinct-messages")
    run_replays(distinct_message_writer(replay.stream, path), replay)
    messages = TableStore(spark, path).read(DISTINCT_MESSAGES)
    return messages.select("body_sha256", "transactionId", "body_bytes", "envelope_id")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the envelopes into the hourly health table. Late rows update their event-time hour."""
    replay = Replay.of_table(
        read_envelopes(spark, data_dir), out_of_order_wave("envelope_id")
    )
    path = new_work_dir(spark, "feed-health")
    run_replays(feed_health_writer(replay.stream, path), replay)
    return read_summary(spark, path).drop("day")
