"""Tests for model optimality conditions and performance on held-out data."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatseat.flatten.request import ROW_KEY
from flatseat.jobs import get_equivalent_sql
from flatseat.models import SCORING_START
from flatseat.models.price import (
    catalog_row_effects,
    offer_price_model,
    predict_prices,
    price_examples,
    row_effects,
)
from flatseat.models.purchase import seat_purchase_model
from flatseat.models.seat_choice import TERMS, fit_logit, seat_choice_logit
from flatseat.plans.reports.choices import choice_sets
from flatseat.sources.tables import read_messages, read_seat_types
from tests.support import collect_sorted_rows, run_sql, table_rows, write_tables

START = datetime.combine(SCORING_START, datetime.min.time())


def get_scoring_transactions(data_dir):
    messages = sorted(
        table_rows(data_dir, "offer_messages"), key=lambda m: -m["message_id"]
    )
    first_seen = {
        message["transaction_id"]: message["received_at"] for message in messages
    }
    return {
        key
        for key, received in first_seen.items()
        if key is not None and received >= START
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_logit_gradient_is_zero_at_fitted_coefficients(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fitted = {
        term: rest
        for term, *rest in collect_sorted_rows(seat_choice_logit(spark, data_dir))
    }
    beta = np.array([fitted[term][0] for term in TERMS])
    placements = {
        t["seat_type"]: t["placement"] for t in table_rows(data_dir, "seat_types")
    }
    decisions = defaultdict(list)
    for option in run_sql(data_dir, get_equivalent_sql(choice_sets)).to_pylist():
        decisions[tuple(option[column] for column in ROW_KEY)].append(option)

    def extract_features(option):
        availability = option["seats_available"] / option["seat_count"]
        return [
            1,
            float(option["price"]) / 10,
            availability,
            placements[option["seat_type"]] == "middle",
        ]

    gradient = -beta
    for options in decisions.values():
        features = np.array([extract_features(option) for option in options])
        chosen = np.array([option["chosen"] for option in options])
        weights = np.exp(features @ beta)
        gradient += (chosen - weights / (1 + weights.sum())) @ features
    assert np.abs(gradient).max() < 1e-6
    assert {count for _, count in fitted.values()} == {len(decisions)}


def test_fit_logit_handles_extreme_features_and_perfect_separation(spark):
    rows = [([(x, False), (0.0, True)],) for x in (1.0, 5.0, 1e8)]
    schema = "menu array<struct<x: double, chosen: boolean>>"
    fit = fit_logit(spark.createDataFrame(rows, schema), ["x"])
    beta = fit.coefficients["x"]
    assert -beta == pytest.approx(sum(x / (1 + np.exp(-beta * x)) for x in (1, 5)))


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.6), ("sf0.1", 0.75)])
def test_purchase_model_meets_minimum_holdout_auc(spark, data_root, scale, least_auc):
    scores = seat_purchase_model(spark, str(data_root / scale)).toArrow()
    bought, probabilities = (
        scores[name].to_numpy() for name in ("bought", "probability")
    )
    margins = np.subtract.outer(probabilities[bought], probabilities[~bought])
    assert (np.sign(margins).mean() + 1) / 2 >= least_auc
    if len(bought) >= 800:
        assert probabilities.mean() == pytest.approx(bought.mean(), abs=0.06)


def test_scores_all_holdout_transactions_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    holdout_ids = get_scoring_transactions(awkward_dir)
    choices = table_rows(awkward_dir, "seat_choices")
    purchase_ids = {
        choice["transaction_id"]
        for choice in choices
        if choice["seat_type"] is not None
    }
    scores = collect_sorted_rows(seat_purchase_model(spark, awkward_dir))
    assert [row[:2] for row in scores] == [
        (key, key in purchase_ids) for key in sorted(holdout_ids)
    ]
    assert all(0 <= probability <= 1 for _, _, probability in scores)

    unlabeled_holdout_dir = write_tables(
        tmp_path,
        offer_messages=table_rows(awkward_dir, "offer_messages"),
        seat_choices=[
            choice for choice in choices if choice["transaction_id"] not in holdout_ids
        ],
    )
    assert collect_sorted_rows(seat_purchase_model(spark, unlabeled_holdout_dir)) == [
        (key, False, p) for key, _, p in scores
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_model_outperforms_seat_type_baseline_on_holdout(spark, data_root, scale):
    data_dir = str(data_root / scale)
    examples_df = price_examples(
        read_messages(spark, data_dir), read_seat_types(spark, data_dir)
    )
    train_df = examples_df.filter(F.to_date("received_at") < SCORING_START)
    mean_prices = dict(collect_sorted_rows(train_df.groupBy("seat_type").avg("price")))
    predictions = offer_price_model(spark, data_dir).collect()
    baseline_error = sum(
        abs(row.price - mean_prices[row.seat_type]) for row in predictions
    )
    assert sum(abs(row.residual) for row in predictions) <= baseline_error / 2
    for row in predictions:
        assert row.residual == pytest.approx(float(row.price) - row.predicted_price)


def make_pricings_df(spark, *rows):
    """Build a pricings DataFrame from (seat type, table AAA row, table BBB row, price) tuples."""
    records = [
        (seat_type, [("AAA", a), ("BBB", b)], price) for seat_type, a, b, price in rows
    ]
    schema = "seat_type string, hits array<struct<table_code: string, row_no: long>>, price long"
    return spark.createDataFrame(records, schema)


@pytest.fixture(scope="module")
def additive_prices(spark):
    """Return pricings where row 2 costs 5 more than row 1 in table AAA and 20 more in table BBB."""
    return make_pricings_df(
        spark, *[("FZW", 1, 1, 30), ("FZW", 2, 1, 35), ("FZW", 1, 2, 50)] * 200
    )


def test_predictions_are_additive_and_finite_for_unseen_rules(spark, additive_prices):
    unseen_df = make_pricings_df(
        spark, ("FZW", 2, 2, 0), ("FZW", 2, 2, 1), ("XTM", 9, 9, 2)
    )
    predictions = dict(
        collect_sorted_rows(
            predict_prices(additive_prices, unseen_df), "price", "predicted_price"
        )
    )
    assert predictions[0] == predictions[1] == pytest.approx(55, abs=0.5)
    assert 30 <= predictions[2] <= 55


def test_row_effects_are_centered_on_hit_weighted_table_mean(additive_prices):
    assert collect_sorted_rows(row_effects(additive_prices)) == [
        ("AAA", 1, 400, pytest.approx(-5 / 3, abs=0.1)),
        ("AAA", 2, 200, pytest.approx(10 / 3, abs=0.1)),
        ("BBB", 1, 400, pytest.approx(-20 / 3, abs=0.1)),
        ("BBB", 2, 200, pytest.approx(40 / 3, abs=0.1)),
    ]


def test_row_effects_cover_all_rule_rows_used_in_seat_prices(spark, awkward_dir):
    messages_df = read_messages(spark, awkward_dir)
    examples_df = price_examples(messages_df, read_seat_types(spark, awkward_dir))
    hit_counts = Counter(
        tuple(hit) for row in examples_df.collect() for hit in row.hits
    )
    effects = collect_sorted_rows(catalog_row_effects(spark, awkward_dir))
    assert {(code, row): count for code, row, count, _ in effects} == hit_counts
    assert np.isfinite([effect for *_, effect in effects]).all()
