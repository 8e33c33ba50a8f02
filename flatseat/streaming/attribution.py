"""Streaming attribution of seat choices to the offers that shortly preceded them."""

import math
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flatseat.functions.pricings import prices_for_seat_type, quoted_prices
from flatseat.functions.request import transaction_id
from flatseat.functions.times import epoch_micros, to_microseconds
from flatseat.operators.filters import filter_null
from flatseat.operators.joins import salted_join, semi_join
from flatseat.schema import PRICES
from flatseat.sources.replay import Replay, run_replays, out_of_order_wave
from flatseat.sources.store import TableStore
from flatseat.sources.streams import commit_to_store
from flatseat.sources.tables import read_choices, read_messages
from flatseat.sources.workspace import cached, new_work_dir
from flatseat.streaming.state import expand_days, first_seen, count_rows_per_day

LINKS = "links"
QUOTES = "quotes"
CHOICES = "choices"

_JOIN_KEYS = ("transactionId", "slot")


def attribution_writer(
    messages: DataFrame,
    choices: DataFrame,
    path: str,
    within: timedelta = timedelta(minutes=30),
) -> DataStreamWriter:
    """Return a writer that joins each choice to its transaction's messages up to `within` earlier.

    Matches are appended to `links`. Both sides are stored once, partitioned by day. Event time is
    bucketed into slots of length `within`, and a micro-batch is joined only to stored rows with
    matching transactions and slots. Skewed transaction IDs are salted in proportion to row count.
    """
    quote_stream = filter_null(messages, "transaction_id").select(
        "message_id",
        transaction_id(),
        "received_at",
        quoted_prices().alias("quotes"),
        F.to_date("received_at").alias("day"),
    )
    choice_stream = filter_null(choices, "transaction_id").select(
        "choice_id",
        transaction_id(),
        "chosen_at",
        "seat_type",
        "paid",
        F.to_date("chosen_at").alias("day"),
    )
    store = TableStore(messages.sparkSession, path)
    store.declare({QUOTES: quote_stream.schema, CHOICES: choice_stream.schema})
    empty_pair = _assign_time_slots(
        store.read(QUOTES, []), store.read(CHOICES, []), within
    )
    store.declare({LINKS: _join_offers_to_choices([empty_pair]).schema})
    events = quote_stream.unionByName(choice_stream, allowMissingColumns=True)
    return commit_to_store(events, path, partial(_link_batch, within=within))


def stream_choice_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages and choices through the attribution writer and return the links table."""
    archive = read_messages(spark, data_dir, "transaction_id", *PRICES)
    messages = Replay.of_table(archive, out_of_order_wave("message_id"))
    choices = Replay.of_table(
        read_choices(spark, data_dir), out_of_order_wave("choice_id")
    )
    path = new_work_dir(spark, "attribution")
    run_replays(
        attribution_writer(messages.stream, choices.stream, path), messages, choices
    )
    return TableStore(spark, path).read(LINKS).drop("day")


def _link_batch(
    store: TableStore, batch: DataFrame, batch_id: int, within: timedelta
) -> None:
    offers = filter_null(batch, "message_id").select(store.schema(QUOTES).names)
    raw_choices = filter_null(batch, "choice_id").select(store.schema(CHOICES).names)
    keys = raw_choices.select("choice_id", "day")
    with cached(batch), first_seen(
        store, CHOICES, raw_choices, keys, ["chosen_at"]
    ) as choices:
        daily_counts = count_rows_per_day(batch)
        days = expand_days(daily_counts, math.ceil(within / timedelta(days=1)))
        stored_pair = store.read(QUOTES, days), store.read(CHOICES, days)
        new_offers, new_choices = _assign_time_slots(offers, choices, within)
        stored_offers, stored_choices = (
            semi_join(
                stored_df,
                other_side.select(*_JOIN_KEYS),
                at_most=2 * sum(daily_counts.values()),
            )
            for stored_df, other_side in zip(
                _assign_time_slots(*stored_pair, within), (new_choices, new_offers)
            )
        )
        links = _join_offers_to_choices(
            [
                (new_offers, new_choices.union(stored_choices)),
                (stored_offers, new_choices),
            ]
        )
        tables = {LINKS: links, QUOTES: offers, CHOICES: choices}
        rebalanced_tables = {
            name: df.hint("rebalance", "day") for name, df in tables.items()
        }
        store.commit(rebalanced_tables, batch_id=batch_id)


def _assign_time_slots(
    offers: DataFrame, choices: DataFrame, within: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Assign each offer its time slot and explode each choice into the two slots it can match."""

    def slot_start(timestamp_col: str) -> Column:
        micros = epoch_micros(timestamp_col)
        return micros - F.pmod(micros, F.lit(to_microseconds(within)))

    choices = choices.withColumn("earliest", F.col("chosen_at") - F.lit(within))
    candidate_slots = F.explode(
        F.array(slot_start("earliest"), slot_start("chosen_at"))
    )
    return offers.withColumn("slot", slot_start("received_at")), choices.withColumn(
        "slot", candidate_slots
    )


def _join_offers_to_choices(join_pairs: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return the links within each (offers, choices) pair, using a single join for all pairs."""

    def union_with_pair_index(dfs: tuple[DataFrame, ...]) -> DataFrame:
        indexed_dfs = (
            df.withColumn("meeting", F.lit(index)) for index, df in enumerate(dfs)
        )
        return reduce(DataFrame.union, indexed_dfs)

    offers, choices = map(union_with_pair_index, zip(*join_pairs))
    candidates = salted_join(offers.drop("day"), choices, [*_JOIN_KEYS, "meeting"])
    return candidates.filter(
        F.col("received_at").between(F.col("earliest"), F.col("chosen_at"))
    ).select(
        "choice_id",
        "message_id",
        "transactionId",
        "chosen_at",
        "received_at",
        "seat_type",
        "paid",
        F.array_min(prices_for_seat_type("quotes", F.col("seat_type"))).alias(
            "offered_price"
        ),
        "day",
    )
