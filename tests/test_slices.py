"""Tests that each write task handles at most one slice of messages, regardless of daily volume."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from flatseat.loads.merge import read_current
from flatseat.loads.message_archive import MESSAGES, merge_envelopes, overwrite_archive
from flatseat.loads.offer_table import OFFERS, OfferTable
from flatseat.operators import joins, slices
from flatseat.sources.avro import avro_scan, read_captures, write_bodies, write_captures
from flatseat.sources.store import TableStore
from flatseat.sources.streams import run_available_now, read_capture_stream
from flatseat.streaming.offers import offer_writer
from tests.example import make_example_message
from tests.support import (
    archived,
    envelope,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

COUNT, SLICE = 40, 10


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(slices, "MESSAGES_PER_TASK", SLICE)


def make_single_day_envelopes(spark, first_id=0, copies=1):
    rows = [envelope(first_id + n, make_example_message(f"T{n}")) for n in range(COUNT)]
    return make_df(spark, "offer_envelopes", rows * copies).coalesce(1)


def shares(df, column: str) -> list[int]:
    """Count a column's distinct values per write task, identifying tasks by output file name."""
    task = F.regexp_extract(F.input_file_name(), r"part-\d+-[0-9a-f-]{36}", 0).alias(
        "task"
    )
    counts_df = df.select(task, column).groupBy("task").agg(F.count_distinct(column))
    return [count for _, count in counts_df.collect()]


def test_build_and_rebuild_write_in_slices(spark, tmp_path):
    table = OfferTable(TableStore(spark, str(tmp_path)))
    day = date(2025, 3, 26)
    table.build(make_single_day_envelopes(spark))
    assert shares(table.store.read(OFFERS), "transactionId") == [SLICE] * 4
    table.rebuild_days(make_single_day_envelopes(spark), day, day)
    assert (
        shares(table.store.read(OFFERS).filter("load_no = 2"), "transactionId")
        == [SLICE] * 4
    )


def test_write_bodies_uses_slices_and_keeps_files_complete_and_ordered(spark, tmp_path):
    expected = [(f"{n % 8}/2025/03/26/000000", n // 8, b"%d" % n) for n in range(COUNT)]
    rows = [envelope(n, body, file=file) for n, (file, _, body) in enumerate(expected)]
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "body files")
    write_bodies(
        make_df(spark, "offer_envelopes", rows[::-1]),
        str(tmp_path),
        F.col("capture_file"),
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    records = read_captures(spark, str(tmp_path))
    assert set(
        collect_sorted_rows(records, "capture_file", "record_no", "body")
    ) == set(expected)
    write_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup("body files")))
    assert tracker.getStageInfo(max(write_job.stageIds)).numTasks == 4


def test_captures_are_written_and_appended_in_slices(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    table = OfferTable(TableStore(spark, str(tmp_path / "t")))
    write_captures(make_single_day_envelopes(spark), landing_dir)
    assert shares(avro_scan(spark, landing_dir), "envelope_id") == [SLICE] * 4
    table.append_new(read_captures(spark, landing_dir))
    assert shares(table.store.read(OFFERS), "transactionId") == [SLICE] * 4


def test_upsert_writes_newer_offers_in_slices(spark, tmp_path):
    table = OfferTable(TableStore(spark, str(tmp_path)))
    for first_id in (0, COUNT):
        table.upsert(make_single_day_envelopes(spark, first_id))
    assert shares(table.store.read(OFFERS), "transactionId") == [SLICE] * 8
    current = collect_sorted_rows(
        table.rows().select("transactionId", "envelope_id").distinct()
    )
    assert set(current) == {(f"T{n}", COUNT + n) for n in range(COUNT)}


@pytest.mark.parametrize("broadcast_rows", [0, COUNT])
def test_loads_deduplicate_deliveries_without_sorting_digests(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    table = OfferTable(TableStore(spark, str(tmp_path)))
    day = date(2025, 3, 26)

    def check_plan_and_commit(tables, **kwargs):
        sort_aggregates = re.findall(
            r"SortAggregate.*", get_physical_plan(tables[OFFERS])
        )
        assert sort_aggregates and not any(
            "travellers" in node for node in sort_aggregates
        )
        TableStore.commit(table.store, tables, **kwargs)

    def assert_source_envelopes(first_id):
        row_counts = collect_sorted_rows(
            table.rows().groupBy("transactionId", "envelope_id").count()
        )
        assert sorted(row_counts) == sorted(
            (f"T{n}", first_id + n, 12) for n in range(COUNT)
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(table.store, "commit", check_plan_and_commit)
    envelopes = (
        make_single_day_envelopes(spark, copies=2)
        .union(make_single_day_envelopes(spark, COUNT))
        .union(make_single_day_envelopes(spark, COUNT))
    )
    table.append_new(envelopes)
    assert_source_envelopes(0)
    table.upsert(envelopes)
    assert_source_envelopes(COUNT)
    table.rebuild_days(envelopes, day, day)
    assert_source_envelopes(COUNT)
    table.build(envelopes)
    assert_source_envelopes(0)


def test_micro_batch_is_written_in_slices(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    path = str(tmp_path / "table")
    write_captures(make_single_day_envelopes(spark, copies=2), landing_dir)
    run_available_now(offer_writer(read_capture_stream(spark, landing_dir), path))
    assert shares(TableStore(spark, path).read(OFFERS), "envelope_id") == [SLICE] * 4


@pytest.mark.parametrize("broadcast_rows", [0, COUNT])
def test_archive_is_deduplicated_and_written_in_slices(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    store = TableStore(spark, str(tmp_path))
    latest = {(f"T{n}", n or None) for n in range(COUNT)}
    archive = [
        archived(message_id, make_example_message(key)) for key, message_id in latest
    ] * 2
    archive += [
        archived(7, make_example_message(key), "2025-03-01 10:00") for key, _ in latest
    ]
    overwrite_archive(store, make_df(spark, "offer_messages", archive))
    assert shares(store.read(MESSAGES), "transaction_id") == [SLICE] * 4
    assert sorted(
        collect_sorted_rows(store.read(MESSAGES), "transaction_id", "message_id")
    ) == sorted(latest)

    merge_envelopes(store, make_single_day_envelopes(spark, copies=2))
    assert shares(store.read(MESSAGES), "transaction_id") == [SLICE] * 8
    current = collect_sorted_rows(
        read_current(store, MESSAGES), "transaction_id", "envelope_id"
    )
    assert sorted(current) == sorted((f"T{n}", n) for n in range(COUNT))
