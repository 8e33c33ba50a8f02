"""Test that sketches and samples stay within their stated error bounds."""

import math
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from flatseat.operators.filters import sample_by_key
from flatseat.plans.audits.keys import approx_key_audit
from flatseat.plans.reports.prices import approx_price_quantiles
from flatseat.plans.tables.explore import transaction_sample
from flatseat.sources.tables import read_messages
from tests.support import (
    assert_same_table,
    elements,
    collect_sorted_rows,
    run_sql,
    table_rows,
)


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_distinct_key_counts_are_within_five_percent(spark, data_dir):
    keys_by_day = defaultdict(list)
    columns = ["received_at", "transaction_id", "passengers", "segments"]
    for message in table_rows(data_dir, "offer_messages", columns):
        for passenger in elements(message, "passengers"):
            for seg_idx, segment in enumerate(elements(message, "segments")):
                for leg_idx, _ in enumerate(elements(segment, "seatmaps")):
                    key = (
                        message["transaction_id"],
                        passenger.get("id"),
                        seg_idx,
                        leg_idx,
                    )
                    for day in (message["received_at"].date(), None):
                        keys_by_day[day] += [key] * len(elements(passenger, "ptcs"))

    audit = collect_sorted_rows(approx_key_audit(spark, data_dir))
    assert {row[0] for row in audit} == set(keys_by_day)
    for day, leg_row_count, key_count, transaction_count in audit:
        keys = keys_by_day[day]
        assert leg_row_count == len(keys)
        assert key_count == pytest.approx(len(set(keys)), rel=0.05)
        assert transaction_count == pytest.approx(
            len({key[0] for key in keys} - {None}), rel=0.05
        )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    totals_sql = """
        SELECT p.pricingid, display_currency, p.optionalservices[1].displaytotal
        FROM (SELECT display_currency, unnest(pricings) AS p FROM offer_messages)
    """
    for pricing_id, currency, text in zip(
        *run_sql(data_dir, totals_sql).to_pydict().values()
    ):
        if pricing_id is not None and re.fullmatch(
            r"-?[0-9]{1,9}(\.[0-9]{1,2})?", text or ""
        ):
            groups[pricing_id[3:6], currency].append(Decimal(text))

    estimates = defaultdict(list)
    for *group, percentile, size, estimate in collect_sorted_rows(
        approx_price_quantiles(spark, data_dir)
    ):
        amounts = sorted(groups[tuple(group)])
        ranks = [
            rank for rank, amount in enumerate(amounts, start=1) if amount == estimate
        ]
        assert size == len(amounts)
        assert (
            min(abs(rank - size * percentile / 100) for rank in ranks)
            <= 0.01 * size + 1
        )
        estimates[tuple(group)].append(estimate)
    assert estimates.keys() == groups.keys()
    assert all(
        len(values) == 5 and values == sorted(values) for values in estimates.values()
    )


def test_samples_ten_percent_of_transactions_with_all_their_messages(
    spark, data_dir, tmp_path
):
    output = str(tmp_path / "sample")
    sample_rows = transaction_sample(spark, data_dir, output=output).collect()
    sampled_ids = {row.transactionId for row in sample_rows}
    messages = read_messages(spark, data_dir)
    transaction_count = len(
        set(collect_sorted_rows(messages, "transaction_id")) - {(None,)}
    )
    assert None not in sampled_ids
    assert (
        abs(len(sampled_ids) - transaction_count / 10)
        <= 1.2 * math.sqrt(transaction_count) + 1
    )

    actual_df = spark.read.parquet(output)
    assert actual_df.schema == messages.schema
    expected_df = messages.filter(messages.transaction_id.isin(sampled_ids))
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_key_sampling_is_independent_of_other_rows(spark):
    keys = spark.range(2000).selectExpr("id", "concat('T', id) AS key")
    expected = collect_sorted_rows(sample_by_key(keys, "key", 0.1).filter("id < 500"))
    assert (
        collect_sorted_rows(sample_by_key(keys.limit(500).repartition(3), "key", 0.1))
        == expected
    )
    assert [sample_by_key(keys, "key", fraction).count() for fraction in (0, 1)] == [
        0,
        2000,
    ]
