"""Streaming ingestion of capture files into the wide offer table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flatseat.flatten.digest import digest_envelopes
from flatseat.flatten.domains import profile_dynamic_columns
from flatseat.flatten.layout import OTHER_SEATS, Layout
from flatseat.flatten.options import DEFAULT_OPTIONS, FlattenOptions
from flatseat.flatten.wide import OFFER_CORE_COLUMNS, build_offer_rows
from flatseat.loads.offer_table import OFFERS, OfferTable
from flatseat.operators.slices import range_partition_messages
from flatseat.sources.replay import (
    SECOND_LOAD_START,
    Replay,
    run_replays,
    out_of_order_wave,
    split_at_cutoff,
)
from flatseat.sources.store import TableStore
from flatseat.sources.streams import commit_envelopes
from flatseat.sources.tables import read_envelopes
from flatseat.sources.workspace import cached, run_concurrently, new_work_dir
from flatseat.streaming.state import first_seen


def offer_writer(
    envelopes: DataFrame,
    path: str,
    layout: Layout = Layout(),
    options: FlattenOptions = DEFAULT_OPTIONS,
) -> DataStreamWriter:
    """Return a writer that appends wide offer rows for each distinct envelope.

    A repriced transaction gets additional rows. Attribute keys and seat types with no column in
    `layout` go to its two map columns, so new ones don't require a restart. Duplicate envelopes
    share the same day, so deduplication scans only that partition. The first micro-batch creates
    the table.
    """

    def append_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        keys = batch.select("envelope_id", F.to_date("enqueued_at").alias("day"))
        with first_seen(
            store, OFFERS, _digests(batch, options), keys, ["enqueued_at"]
        ) as new_digests:
            with cached(new_digests):
                offers = build_offer_rows(
                    range_partition_messages(new_digests, ["day", "envelope_id"]),
                    layout,
                    options,
                )
                store.commit({OFFERS: offers}, batch_id=batch_id)

    stored_schema = TableStore(envelopes.sparkSession, path).schema(OFFERS)
    if (
        stored_schema
        and Layout.of_table(stored_schema).plain_names != layout.plain_names
    ):
        raise ValueError(f"{path} was started with other attribute or seat columns")
    return commit_envelopes(envelopes, path, append_batch)


def stream_flatten_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the envelopes from Avro files into a wide offer table and return its rows.

    `seat_count` and `seats_available` refer to each row's own seat type.
    """
    offers = _stream_to_offer_table(read_envelopes(spark, data_dir))
    seat_stats = F.col(OTHER_SEATS)[F.col("resp_pricing_pricingId")]
    counts = (
        F.zeroifnull(seat_stats[name]).alias(name)
        for name in ("seat_count", "seats_available")
    )
    return offers.select(*OFFER_CORE_COLUMNS, *counts)


def offer_table_widening(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_LOAD_START
) -> DataFrame:
    """Build one offer table by batch loads and one by streaming, and profile their dynamic columns.

    Neither table is given the attribute keys or seat types in advance.
    """
    envelopes = read_envelopes(spark, data_dir)

    def run_batch_loads() -> DataFrame:
        table = OfferTable(TableStore(spark, new_work_dir(spark, "offer-table")))
        for batch in split_at_cutoff(envelopes, cutoff):
            table.append_new(batch)
        return table.rows()

    tables = run_concurrently(
        spark, [run_batch_loads, lambda: _stream_to_offer_table(envelopes)]
    )
    batch_profile, stream_profile = (
        profile_dynamic_columns(df).select(F.lit(name).alias("store"), "*")
        for name, df in zip(("load", "stream"), tables)
    )
    return batch_profile.union(stream_profile)


def _stream_to_offer_table(envelopes: DataFrame) -> DataFrame:
    replay = Replay.of_captures(envelopes, out_of_order_wave("capture_file"))
    path = new_work_dir(envelopes.sparkSession, "streamed-offers")
    run_replays(offer_writer(replay.stream, path), replay)
    store = TableStore(envelopes.sparkSession, path)
    if not store.has_table(OFFERS):
        return build_offer_rows(_digests(envelopes.limit(0), DEFAULT_OPTIONS), Layout())
    return store.read(OFFERS)


def _digests(envelopes: DataFrame, options: FlattenOptions) -> DataFrame:
    return digest_envelopes(envelopes, options).withColumn(
        "day", F.to_date("enqueued_at")
    )
