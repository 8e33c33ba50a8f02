"""Tests for the physical plan properties that determine how jobs scale."""

import re
from unittest import mock

import pytest

from flatseat.flatten.digest import OFFER_PATHS
from flatseat.flatten.layout import Layout
from flatseat.flatten.wide import flatten_messages
from flatseat.jobs import discover_jobs
from flatseat.loads import ingest
from flatseat.plans.tables.offers import flatten_envelopes
from flatseat.sources.tables import read_messages, read_envelopes
from tests.support import get_physical_plan

JOBS = discover_jobs()

PER_MESSAGE_JOBS = [
    "ancillary_offers",
    "annotation_audit",
    "annotation_vector_pairs",
    "annotation_vectors",
    "attribute_reference_audit",
    "catalog_row_vectors",
    "leg_summary",
    "message_loss_reasons",
    "offer_field_audit",
    "offer_itinerary",
    "offer_tax_lines",
    "pricing_offers",
    "pricing_reference_audit",
    "request_header",
    "request_passengers",
    "request_segments",
    "scoped_attributes",
    "seat_availability",
    "seat_availability_by_leg",
    "seat_count_reconciliation",
    "seat_inventory",
    "segment_leg_differences",
]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("name", PER_MESSAGE_JOBS)
def test_per_message_jobs_scan_once_without_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert (plan.count("offer_messages.parquet"), count_shuffles(plan)) == (1, 0)


def test_flatten_messages_does_not_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        flatten_messages(read_messages(spark, sample_dir, *OFFER_PATHS))
    )
    assert count_shuffles(plan) == 0
    assert plan.count("SEAT_OCCUPIED") == 1


def test_flatten_envelopes_parses_once_and_shuffles_only_preaggregated_digests(
    spark, sample_dir
):
    plan = get_physical_plan(
        flatten_envelopes(read_envelopes(spark, sample_dir), Layout())
    )
    post_shuffle, pre_shuffle = plan.split("- Exchange ")
    assert "Join" not in plan
    assert "partial_min_by" in pre_shuffle
    assert (
        pre_shuffle.count("StructField(response.pricings")
        == pre_shuffle.count("SEAT_OCCUPIED")
        == 1
    )
    assert "seatrows" not in post_shuffle and "body" not in post_shuffle


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("request_header", "segments"),
        ("offer_tax_lines", "annotations"),
        ("annotation_vectors", "taxes"),
        ("seat_availability", "seatid"),
        ("choice_sets", "annotations"),
        ("pricing_offers", "annotations"),
        ("pricing_offers", "value_stringvalue"),
        ("pricing_offers", "departuretime"),
        ("late_arrival_audit", "body"),
    ],
)
def test_scans_prune_unused_fields(spark, sample_dir, name, unread):
    schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(JOBS[name](spark, sample_dir))
    )
    assert schemas and not any(unread in schema for schema in schemas)


def test_ingest_parses_and_drops_valid_raw_bodies_before_single_shuffle(
    spark, sample_dir
):
    with mock.patch.object(ingest, "parquet_sink", lambda df, *_, **__: df):
        ingested_df = ingest.ingest(read_envelopes(spark, sample_dir), "never written")
    post_shuffle, pre_shuffle = get_physical_plan(ingested_df).split("- Exchange ")
    assert "from_json" in pre_shuffle and "from_json" not in post_shuffle
    assert re.search(
        r"CASE WHEN NOT \(status#\d+ = ok\) THEN body#\d+ END", pre_shuffle
    )
