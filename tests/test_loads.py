"""Tests for the data that loads persist, including after reruns and interruptions."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from flatseat.flatten.digest import REQUEST_JSON, digest_envelopes
from flatseat.loads.attribute_table import append_requests, read_requests
from flatseat.loads.body_captures import QUARANTINE, load_bodies, record_outcomes
from flatseat.loads.ingest import compact, ingest
from flatseat.loads.merge import (
    SUPERSEDED,
    compact_store,
    compare_versions,
    read_current,
)
from flatseat.loads.message_archive import MESSAGES, merge_envelopes, overwrite_archive
from flatseat.loads.normalize import write_normalized
from flatseat.loads.offer_table import (
    LEDGER,
    OFFERS,
    OfferTable,
    backfill_days,
    load_new_captures,
)
from flatseat.operators.columns import NameClashError
from flatseat.schema import STORED_COLUMNS
from flatseat.sources.avro import read_captures, write_bodies, write_captures
from flatseat.sources.store import TableStore
from flatseat.sources.tables import read_envelopes
from tests.example import attribute, make_example_message
from tests.support import (
    archived,
    assert_same_table,
    envelope,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    stopping_at_publish,
)

ATTRIBUTES = "request.criteria.optionalServiceMatches"


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def deliveries(spark):
    """Return an envelope factory for (id, transaction, price, March day); no price means no offer."""

    def make_envelopes_df(*records):
        rows = []
        for envelope_id, transaction_id, price, day in records:
            message = make_example_message(transaction_id, price)
            if price is None:
                message["response.pricings"] = []
            rows.append(envelope(envelope_id, message, f"2025-03-{day} 10:00"))
        return make_df(spark, "offer_envelopes", rows)

    return make_envelopes_df


def read_stored_prices(spark, table):
    """Return (transaction, price, load, row count) for the seat type whose price the tests vary."""
    offers_df = (
        OfferTable(TableStore(spark, table))
        .rows()
        .filter("resp_pricing_pricingId = 'MAW'")
    )
    return collect_sorted_rows(
        offers_df.groupBy("transactionId", "optionalServices_price", "load_no").count()
    )


def list_partition_files(spark, table, day):
    return sorted(
        TableStore(spark, table).read(OFFERS, [date(2025, 3, day)]).inputFiles()
    )


def test_ingest_routes_each_envelope_to_exactly_one_output(spark, awkward_dir, table):
    envelopes_df = read_envelopes(spark, awkward_dir)
    ingest(envelopes_df, table)
    messages_df = spark.read.parquet(f"{table}/output=messages")
    quarantine_df = spark.read.parquet(f"{table}/output=quarantine")
    assert {key.replace(".", "-") for key in STORED_COLUMNS} <= set(messages_df.columns)
    written_ids = collect_sorted_rows(messages_df.union(quarantine_df), "envelope_id")
    assert written_ids == collect_sorted_rows(envelopes_df.distinct(), "envelope_id")
    reasons = {row.status for row in quarantine_df.collect()}
    assert reasons == {"empty", "not_text", "malformed", "no_id"}
    source_rows = set(collect_sorted_rows(envelopes_df, "envelope_id", "body"))
    assert set(collect_sorted_rows(quarantine_df, "envelope_id", "body")) <= source_rows


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, awkward_dir, table
):
    envelopes_df = read_envelopes(spark, awkward_dir)
    compacted_df = compact(envelopes_df, table)
    assert_same_table(compacted_df.drop("day").toArrow(), envelopes_df.toArrow())
    assert [
        len(list(day_dir.glob("*.parquet"))) for day_dir in Path(table).glob("day=*")
    ] == [1] * 6


def test_normalized_tables_are_flat_and_each_row_has_one_parent(
    spark, awkward_dir, table
):
    normalized_tables = write_normalized(spark, awkward_dir, table)
    parent_tables = {
        "legs": "segments",
        "services": "pricings",
        "taxes": "services",
        "annotations": "services",
    }
    keys = {
        name: collect_sorted_rows(
            df, "message_id", *(c for c in df.columns if c.endswith("_idx"))
        )
        for name, df in normalized_tables.items()
    }
    assert len(normalized_tables) == 10
    for name, df in normalized_tables.items():
        assert all(isinstance(field.dataType, AtomicType) for field in df.schema)
        assert len(set(keys[name])) == len(keys[name]) > 0
        parent_keys = keys[parent_tables.get(name, "messages")]
        assert {key[: len(parent_keys[0])] for key in keys[name]} <= set(parent_keys)
    assert {"seat_row_id", "seatid", "features"} <= set(
        normalized_tables["seats"].columns
    )


@pytest.mark.parametrize("published", [False, True])
def test_incremental_load_recovers_from_interruption(
    spark, deliveries, table, tmp_path, published
):
    landing_dir = str(tmp_path / "landing")
    write_captures(
        deliveries((1, "A", "10", 26), (2, "B", None, 26)), f"{landing_dir}/first"
    )
    load_new_captures(spark, landing_dir, table)

    second_batch_df = deliveries(
        (3, "A", "11", 27), (4, "B", "20", 27), (5, "C", "30", 27)
    )
    write_captures(second_batch_df, f"{landing_dir}/second")
    with stopping_at_publish(published):
        load_new_captures(spark, landing_dir, table)
    assert len(read_stored_prices(spark, table)) == 1 + published

    # Corrupt the files that were already loaded to verify that they are not read again.
    for file in Path(landing_dir, "first").rglob("part-*"):
        file.write_bytes(b"spoiled")
    for _ in range(2):
        load_new_captures(spark, landing_dir, table)
    assert read_stored_prices(spark, table) == [("A", "10", 1, 6), ("C", "30", 2, 6)]


def test_upsert_inserts_updates_and_deletes(spark, deliveries, table):
    offers = OfferTable(TableStore(spark, table))
    offers.upsert(
        deliveries(
            (1, "repriced", "10", 26), (2, "withdrawn", "20", 26), (3, "kept", "30", 27)
        )
    )
    initial_prices = read_stored_prices(spark, table)
    untouched_files = list_partition_files(spark, table, 27)
    superseded_files = list_partition_files(spark, table, 26)

    second_batch_df = deliveries(
        (4, "repriced", "11", 28),
        (5, "withdrawn", None, 28),
        (6, "kept", "1", 25),
        (7, "new", "40", 28),
    )
    with stopping_at_publish(published=False):
        offers.upsert(second_batch_df)
    assert read_stored_prices(spark, table) == initial_prices

    expected = [("kept", "30", 1, 6), ("new", "40", 2, 6), ("repriced", "11", 2, 6)]
    offers.upsert(second_batch_df)
    assert read_stored_prices(spark, table) == expected
    assert list_partition_files(spark, table, 26) == superseded_files

    offers.upsert(second_batch_df.union(deliveries((8, "withdrawn", "21", 27))))
    assert read_stored_prices(spark, table) == expected

    compact_store(offers.store)
    assert read_stored_prices(spark, table) == expected
    assert (
        list_partition_files(spark, table, 26),
        list_partition_files(spark, table, 27),
    ) == ([], untouched_files)
    assert not offers.store.partitions(SUPERSEDED)


def test_small_load_filters_ledger_before_shuffle(spark, deliveries, table):
    offers = OfferTable(TableStore(spark, table))
    offers.upsert(deliveries((1, "A", "10", 26)))
    key_col = "transactionId"
    version_col = "envelope_id"
    incoming_df = spark.createDataFrame([("A", 2)], [key_col, version_col])
    compared_df = compare_versions(
        offers.store, LEDGER, incoming_df, key_col, F.col(version_col)
    )
    first_stage = (
        get_physical_plan(compared_df).split("FileScan")[0].split("- Exchange ")[-1]
    )
    assert "BroadcastHashJoin" in first_stage and "LeftSemi" in first_stage
    assert collect_sorted_rows(compared_df, "action") == [("updated",)]


def test_large_load_filters_ledger_before_shuffle(spark, deliveries, table):
    offers = OfferTable(TableStore(spark, table))
    offers.upsert(deliveries((1, "7", "10", 26), (2, "other", "10", 26)))
    key_col = "transactionId"
    version_col = "envelope_id"
    incoming_df = (
        spark.range(150_000)
        .select(F.col("id").cast("string"), "id")
        .toDF(key_col, version_col)
    )
    compared_df = compare_versions(
        offers.store, LEDGER, incoming_df, key_col, F.col(version_col)
    )
    first_stage = (
        get_physical_plan(compared_df).split("FileScan")[0].split("- Exchange ")[-1]
    )
    assert "BroadcastHashJoin" in first_stage and "LeftSemi" in first_stage
    assert collect_sorted_rows(compared_df.groupBy("action").count()) == [
        ("inserted", 149_999),
        ("updated", 1),
    ]


def test_backfill_preserves_upserted_records(spark, deliveries, table):
    offers = OfferTable(TableStore(spark, table))
    days = (date(2025, 3, 27), date(2025, 3, 28))
    initial_df = deliveries((1, "A", "10", 27))
    repriced_df = deliveries((2, "A", "11", 28))
    offers.append_new(initial_df)
    offers.upsert(repriced_df)
    with pytest.raises(LookupError, match="1 recorded envelope"):
        offers.rebuild_days(initial_df, *days)
    offers.rebuild_days(initial_df, days[0], days[0])
    assert read_stored_prices(spark, table) == [("A", "11", 2, 6)]
    offers.rebuild_days(
        initial_df.union(repriced_df).union(deliveries((3, "missed", "5", 27))), *days
    )
    assert read_stored_prices(spark, table) == [
        ("A", "11", 4, 6),
        ("missed", "5", 4, 6),
    ]


def write_capture_files(spark, root, path: str, bodies) -> None:
    envelopes_df = make_df(
        spark, "offer_envelopes", [envelope(*entry) for entry in enumerate(bodies)]
    )
    write_bodies(envelopes_df, str(root), F.lit(path))


def test_body_only_captures_are_ordered_by_file_path(spark, table, tmp_path):
    offers = OfferTable(TableStore(spark, table))
    landing_dir = tmp_path / "landing"
    for day, prices in ((27, ["10"]), (28, ["11", "12"]), (26, ["9"])):
        bodies = [
            make_example_message(f"T{n}", price) for price in prices for n in range(40)
        ]
        write_capture_files(spark, landing_dir, f"0/2025/03/{day}/120000.avro", bodies)
        offers.upsert(read_captures(spark, f"{landing_dir}/0/2025/03/{day}"))
    assert [price for _, price, _, _ in read_stored_prices(spark, table)] == ["12"] * 40
    assert collect_sorted_rows(offers.rows().select("day").distinct()) == [
        (date(2025, 3, 28),)
    ]

    write_capture_files(
        spark, landing_dir, "0/2025/13/01/120000", [make_example_message("T0", "1")]
    )
    with pytest.raises(Exception, match="order is unknown"):
        offers.upsert(read_captures(spark, str(landing_dir)))


def test_duplicate_corrupt_bodies_are_all_quarantined(spark, table, tmp_path):
    # These bodies are intentionally corrupt.
    corrupt_bodies = [None, b"\xff", b"no answer"] * 5
    landing_dir = str(tmp_path / "landing")
    write_capture_files(
        spark,
        landing_dir,
        "0/2025/03/27/120000",
        [*corrupt_bodies, *[make_example_message()] * 2],
    )
    ingested_df = ingest(read_captures(spark, landing_dir), str(tmp_path / "ingested"))
    assert collect_sorted_rows(ingested_df.groupBy("output").count()) == [
        ("messages", 2),
        ("quarantine", 15),
    ]

    write_capture_files(
        spark, landing_dir, "0/2025/02/30/120000", [make_example_message(price="1")]
    )
    for _ in range(2):
        load_bodies(spark, landing_dir, table)
    store = TableStore(spark, table)
    quarantined = collect_sorted_rows(
        store.read(QUARANTINE, [date(2025, 3, 27)]), "record_no", "body"
    )
    assert quarantined == list(enumerate(corrupt_bodies))
    outcomes = collect_sorted_rows(
        record_outcomes(store), "status", "record_no", "flat_rows", "price_sum"
    )
    assert (outcomes[0], outcomes[-1]) == (
        ("current", 16, 12, 390),
        ("superseded", 15, 0, 0),
    )
    assert [status for status, *_ in outcomes[1:-1]] == ["quarantined"] * 16


def test_backfill_overwrites_or_clears_only_target_partitions(spark, deliveries, table):
    named_annotations_only = make_example_message("named")
    del named_annotations_only["response.pricings"][0]
    envelopes_df = deliveries(
        (1, "A", "10", 26), (2, "B", "20", 27), (3, "A", "11", 27)
    ).union(
        make_df(
            spark,
            "offer_envelopes",
            [envelope(4, named_annotations_only, "2025-03-28 23:59:59.999999")],
        )
    )
    OfferTable(TableStore(spark, table)).build(envelopes_df)
    untouched_files = list_partition_files(spark, table, 26)
    assert list_partition_files(spark, table, 28)

    backfill_days(
        envelopes_df, table, date(2025, 3, 27), date(2025, 3, 28), annotation_names=[]
    )
    assert read_stored_prices(spark, table) == [("A", "10", 1, 6), ("B", "20", 2, 6)]
    assert list_partition_files(spark, table, 26) == untouched_files
    assert not list_partition_files(spark, table, 28)


def test_merge_stores_complete_messages_and_is_idempotent(spark, table):
    noon = "2025-03-26 12:00"
    next_day = "2025-03-27 12:00"
    tied = make_example_message("tied", "10")
    older = make_example_message("older", "10")
    updated = make_example_message("older", "11")
    inserted = make_example_message("new", "11")
    archive_rows = [archived(1, tied, noon), archived(2, older, noon)]
    incoming_rows = [
        envelope(1, make_example_message("tied", "11"), noon),
        envelope(2, updated, next_day),
        envelope(3, inserted, noon),
    ]
    expected_messages = [tied, updated, inserted]
    expected_archive_df = make_df(
        spark, "offer_messages", [archived(0, message) for message in expected_messages]
    )

    store = TableStore(spark, table)
    overwrite_archive(store, make_df(spark, "offer_messages", archive_rows))
    for expected_actions in (["inserted", "updated", "stale"], ["stale"] * 3):
        actions_df = merge_envelopes(
            store, make_df(spark, "offer_envelopes", incoming_rows)
        )
        assert collect_sorted_rows(actions_df) == list(
            zip(["new", "older", "tied"], expected_actions)
        )
        stored_df = read_current(store, MESSAGES).select(*STORED_COLUMNS.values())
        expected_df = expected_archive_df.select(*STORED_COLUMNS.values())
        assert stored_df.schema == expected_df.schema
        assert_same_table(stored_df.toArrow(), expected_df.toArrow())


def test_attribute_schema_evolves_and_rejects_name_collisions(spark, table):
    def load_attributes(*keys):
        message = make_example_message() | {
            ATTRIBUTES: [attribute(key, "v") for key in keys]
        }
        envelopes_df = make_df(spark, "offer_envelopes", [envelope(1, message)])
        append_requests(table, digest_envelopes(envelopes_df, schema=REQUEST_JSON))

    load_attributes("tier")
    initial_files = read_requests(spark, table).inputFiles()
    load_attributes("é.x y")
    for colliding_keys in (["Tier"], ["zone", "Zone"]):
        with pytest.raises(NameClashError, match="differ only in case"):
            load_attributes(*colliding_keys)

    combined_df = read_requests(spark, table)
    assert set(initial_files) < set(combined_df.inputFiles())
    attributes_df = combined_df.select(
        "load_no", "osm_tier", F.col("`osm_é.x y`")
    ).distinct()
    assert collect_sorted_rows(attributes_df) == [(1, ["v"], None), (2, None, ["v"])]


def test_load_without_files_creates_readable_empty_table(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    load_new_captures(spark, str(landing_dir), table)
    assert read_stored_prices(spark, table) == []
