"""Tests for streaming queries with late data, heavy duplication and restarts after failure."""

import hashlib
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flatseat.loads.offer_table import OFFERS
from flatseat.sources.replay import Replay, run_replays
from flatseat.sources.store import TableStore
from flatseat.sources.streams import run_available_now
from flatseat.sources.tables import read_envelopes
from flatseat.streaming.attribution import CHOICES, LINKS, QUOTES, attribution_writer
from flatseat.streaming.feed import (
    DISTINCT_MESSAGES,
    distinct_message_writer,
    feed_health_writer,
    stream_dedupe_messages,
)
from flatseat.streaming.offers import offer_writer
from flatseat.streaming.state import first_seen, read_summary
from tests.example import make_example_message
from tests.support import (
    archived,
    to_datetime,
    envelope,
    make_df,
    get_physical_plan,
    parse_json_object,
    collect_sorted_rows,
    stopping_at_publish,
)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def make_batched_replay(spark, table_name, *batches):
    """Build a replay that delivers each list of rows as a separate batch."""
    rows = [row for batch in batches for row in batch]
    batch_ids = [batch_id for batch_id, batch in enumerate(batches) for _ in batch]
    row_idx = F.monotonically_increasing_id().cast("int")
    return Replay.of_table(
        make_df(spark, table_name, rows).coalesce(1), F.get(F.lit(batch_ids), row_idx)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_distinct_messages_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected, digest_by_id = set(), {}
    for envelope_id, body in collect_sorted_rows(
        read_envelopes(spark, data_dir), "envelope_id", "body"
    ):
        transaction_id = (parse_json_object(body) or {}).get("request.transactionId")
        if transaction_id is not None:
            digest_by_id[envelope_id] = hashlib.sha256(body).hexdigest()
            expected.add((digest_by_id[envelope_id], transaction_id, len(body)))

    actual = collect_sorted_rows(stream_dedupe_messages(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(expected)
    assert all(
        digest_by_id[envelope_id] == digest for digest, _, _, envelope_id in actual
    )


@pytest.mark.parametrize("published", [False, True])
def test_offer_writer_is_idempotent_across_redelivery_and_restart(
    spark, path, published
):
    first = envelope(1, make_example_message())
    repriced = envelope(2, make_example_message(price="30"))
    very_late = envelope(3, make_example_message("T2"), "2020-01-01 00:00")
    replay = make_batched_replay(
        spark, "offer_envelopes", [first, first], [repriced, first], [very_late]
    )
    replay.land(0)
    with stopping_at_publish(published):
        run_available_now(offer_writer(replay.stream, path))
    run_replays(offer_writer(replay.stream, path), replay)
    offers = (
        TableStore(spark, path)
        .read(OFFERS)
        .groupBy("envelope_id", "resp_pricing_pricingId")
    )
    assert collect_sorted_rows(offers.count()) == [
        (n, name, 6) for n in (1, 2, 3) for name in ("MAW", "PPP")
    ]


def test_first_seen_partially_aggregates_duplicates_before_single_shuffle(spark, path):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "id % 2 key", "id", "current_date() day"
    )
    store = TableStore(spark, path)
    keys_df = duplicates_df.select("key", "day")
    with first_seen(
        store, "seen", duplicates_df.filter("key = 0"), keys_df, ["id"]
    ) as new_df:
        _, pre_shuffle_plan = get_physical_plan(new_df).split("- Exchange ")
        assert "partial_min_by" in pre_shuffle_plan
        store.commit({"seen": new_df})
    with first_seen(store, "seen", duplicates_df, keys_df, ["id"]) as new_df:
        assert collect_sorted_rows(new_df, "id") == [(1,)]


def test_deduplicates_only_within_days_apart_window(spark, path):
    def make_batch(envelope_id, day):
        return [envelope(envelope_id, make_example_message(), f"2025-03-{day} 10:00")]

    replay = make_batched_replay(
        spark,
        "offer_envelopes",
        make_batch(1, 20),
        make_batch(2, 15),
        make_batch(3, 26),
    )
    run_replays(distinct_message_writer(replay.stream, path, days_apart=5), replay)
    assert collect_sorted_rows(
        TableStore(spark, path).read(DISTINCT_MESSAGES), "envelope_id"
    ) == [(1,), (3,)]


@pytest.mark.parametrize("published", [False, True])
def test_summary_counts_replayed_batch_exactly_once(spark, tmp_path, published):
    early = envelope(1, make_example_message(), "2025-03-26 10:59")
    late = envelope(2, None, "2025-03-26 10:00")
    other_day = envelope(3, b"{}", "2025-03-30 02:30")
    replay = make_batched_replay(spark, "offer_envelopes", [early, other_day], [late])
    path = str(tmp_path / "health")
    replay.land(0)
    run_available_now(feed_health_writer(replay.stream, path))
    replay.land(1)
    with stopping_at_publish(published):
        run_available_now(feed_health_writer(replay.stream, path))
    run_available_now(feed_health_writer(replay.stream, path))
    assert collect_sorted_rows(read_summary(spark, path).drop("day", "publisher")) == [
        (datetime(2025, 3, 26, 10), 2, 1, 0, 0, 3),
        (datetime(2025, 3, 30, 2), 1, 0, 1, 0, 0),
    ]


def test_choice_is_attributed_to_messages_in_preceding_30_minutes(spark, path):
    timestamps = ["10 23:49:59.999999", "10 23:50", "11 00:20", "11 00:20:00.000001"]
    choice_rows = [
        {"choice_id": choice_id, "transaction_id": "T1", "seat_type": "MAW"}
        | {"chosen_at": to_datetime(f"2025-03-{timestamp}")}
        for choice_id, timestamp in enumerate(timestamps)
    ]
    offer = archived(7, make_example_message(), "2025-03-10 23:50")
    messages = make_batched_replay(spark, "offer_messages", [], [offer])
    choices = make_batched_replay(
        spark, "seat_choices", choice_rows[:2], [], choice_rows
    )
    run_replays(
        attribution_writer(messages.stream, choices.stream, path), messages, choices
    )
    store = TableStore(spark, path)
    links = collect_sorted_rows(
        store.read(LINKS), "choice_id", "message_id", "offered_price"
    )
    assert links == [(1, 7, Decimal("25.00")), (2, 7, Decimal("25.00"))]
    assert [store.read(table_name).count() for table_name in (QUOTES, CHOICES)] == [
        1,
        4,
    ]
