"""Test that every code path preserves undeclared attribute keys and seat types in its output."""

import pytest

from flatseat.flatten.domains import profile_dynamic_columns
from flatseat.flatten.layout import Layout
from flatseat.loads.offer_table import OFFERS, OfferTable
from flatseat.plans.steps.groupings import attribute_lists, seat_counts_by_leg
from flatseat.plans.steps.reading import written_archive_offers
from flatseat.plans.tables import offers
from flatseat.sources.store import TableStore
from flatseat.sources.tables import read_envelopes
from flatseat.streaming.offers import offer_table_widening
from tests.example import attribute, make_example_message, seat, make_seat_map
from tests.support import archived, envelope, collect_sorted_rows, write_tables


def message(transaction_id: str, key: str, seat_type: str) -> dict:
    seat_map = make_seat_map(
        "1", seat("A", ["SEAT_AVAILABLE", "SEAT_OCCUPIED"], [f"101{seat_type}"])
    )
    return make_example_message(transaction_id) | {
        "request.criteria.optionalServiceMatches": [
            attribute(key, "a"),
            attribute(key, "b"),
        ],
        "response.segments": [{"seatMaps": [seat_map]}],
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write messages whose attribute keys and seat types differ only by case."""
    messages = [
        message("T1", "wi.fi é", "ZZQ"),
        message("T2", "WI.FI é", "zzq"),
        message("T1", "Wi.fi é", "Zzq"),
    ]
    timestamps = ["2025-03-26 10:00", "2025-03-30 10:00", "2025-03-31 10:00"]
    return write_tables(
        tmp_path_factory.mktemp("names"),
        offer_messages=[archived(*entry) for entry in enumerate(messages[:2])],
        offer_envelopes=list(map(envelope, range(3), messages, timestamps)),
    )


@pytest.mark.parametrize(
    "job",
    [
        offers.flatten_offers,
        offers.flatten_offers_by_leg,
        offers.flatten_offers_lossless,
        written_archive_offers,
    ],
)
def test_wide_tables_include_all_dynamic_columns(spark, data_dir, job):
    names = [
        name
        for _, name in collect_sorted_rows(
            profile_dynamic_columns(job(spark, data_dir)), "kind", "name"
        )
    ]
    assert names == ["WI.FI é", "wi.fi é", "ZZQ", "zzq"]


def test_pivots_include_all_dynamic_columns(spark, data_dir):
    attributes_df = attribute_lists(spark, data_dir).select(
        "message_id", "`WI.FI é`", "`wi.fi é_2`"
    )
    assert collect_sorted_rows(attributes_df.distinct()) == [
        (0, [], ["a", "b"]),
        (1, ["a", "b"], []),
    ]
    counts_df = seat_counts_by_leg(spark, data_dir)
    assert counts_df.columns[3:] == [
        "ZZQ_count",
        "ZZQ_available",
        "zzq_count_2",
        "zzq_available_2",
    ]
    assert collect_sorted_rows(counts_df) == [
        (0, 0, 0, 2, 1, 0, 0),
        (1, 0, 0, 0, 0, 2, 1),
    ]


def test_upsert_adds_columns_without_rewriting_existing_files(
    spark, data_dir, tmp_path
):
    table = OfferTable(TableStore(spark, str(tmp_path)))
    envelopes = read_envelopes(spark, data_dir)
    table.upsert(envelopes.filter("envelope_id = 0"))
    initial_files = table.store.read(OFFERS).inputFiles()
    table.upsert(envelopes.filter("envelope_id = 1"))
    offers_df = OfferTable(TableStore(spark, str(tmp_path))).rows()
    assert set(initial_files) < set(offers_df.inputFiles())
    assert Layout.of_table(offers_df.schema).seat_types == ["ZZQ", "zzq"]
    actual_df = offers_df.select(
        "transactionId", "`osm_wi.fi é`", "`osm_WI.FI é_2`", "zzq_count_2"
    )
    assert collect_sorted_rows(actual_df.distinct()) == [
        ("T1", ["a", "b"], [], 0),
        ("T2", [], ["a", "b"], 2),
    ]


def test_batch_and_streaming_tables_include_all_dynamic_columns(spark, data_dir):
    assert collect_sorted_rows(offer_table_widening(spark, data_dir)) == [
        *(("load", "attribute", key, 12, 24, None) for key in ("WI.FI é", "wi.fi é")),
        *(("load", "seat_type", name, 12, 24, 12) for name in ("ZZQ", "zzq")),
        *(
            ("stream", "attribute", key, 12, 24, None)
            for key in ("WI.FI é", "Wi.fi é", "wi.fi é")
        ),
        *(("stream", "seat_type", name, 12, 24, 12) for name in ("ZZQ", "Zzq", "zzq")),
    ]


def test_diff_matches_columns_by_name_ignoring_collision_suffixes(spark, data_dir):
    changed_columns = ["ZZQ_available", "ZZQ_count", "Zzq_available", "Zzq_count"]
    changed_columns += ["osm_Wi.fi é", "osm_wi.fi é"]
    diff_df = offers.offer_table_diff(spark, data_dir)
    assert (
        collect_sorted_rows(diff_df, "transactionId", "changed_columns")
        == [("T1", changed_columns)] * 12
    )
