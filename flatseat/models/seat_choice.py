"""A multinomial logit model of the choice among offered seat types.

Each decision has its own choice set, which MLlib's logistic regression does not support. Newton's
method converges in a few passes here, each of which is a single aggregation.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.functions.arrays import make_struct
from flatseat.operators.columns import compute_once
from flatseat.operators.unnest import unnest_zip
from flatseat.plans.reports.choices import read_decisions
from flatseat.sources.workspace import stage

TERMS = ("buy", "price", "available_share", "middle")

_PRICE_UNIT = 10
_MAX_PASSES = 200
# A final Newton step is applied after convergence, which roughly squares the remaining error.
_TOLERANCE = 1e-6
# Approximate relative floating-point error of a sum over many rows.
_ROUNDOFF_TOLERANCE = 1e-12


class LogitFit(NamedTuple):
    """Fitted coefficients by term, and the number of decisions used in the fit."""

    coefficients: dict[str, float]
    decisions: int


class _Evaluation(NamedTuple):
    objective: float
    gradient: np.ndarray
    newton_step: np.ndarray
    decisions: int

    def is_settled(self) -> bool:
        # An outlier price makes steps tiny far from the optimum, so check the gradient too.
        scaled_gradient = np.abs(self.gradient).max() / max(self.decisions, 1)
        return max(scaled_gradient, np.abs(self.newton_step).max()) < _TOLERANCE


def seat_choice_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of price, availability and middle placement on paid seat choice.

    `buy` is the utility of any paid seat over none, and `price` is per ten units of base currency.
    """

    def build_alternative(option: Column) -> Column:
        return make_struct(
            buy=F.lit(1.0),
            price=option["price"].cast("double") / _PRICE_UNIT,
            available_share=option["seats_available"] / option["seat_count"],
            middle=(option["placement"] == "middle").cast("double"),
            chosen=option["seat_type"].eqNullSafe(F.col("picked")),
        )

    bought = F.array_contains("options.seat_type", F.col("picked")).eqNullSafe(True)
    no_purchase = make_struct(**{term: F.lit(0.0) for term in TERMS}, chosen=~bought)
    choice_sets = read_decisions(spark, data_dir).select(
        F.array_append(F.transform("options", build_alternative), no_purchase).alias(
            "menu"
        )
    )
    fit = fit_logit(choice_sets, TERMS)
    rows = (
        make_struct(term=F.lit(t), coefficient=F.lit(c))
        for t, c in fit.coefficients.items()
    )
    return spark.tvf.inline(F.array(*rows)).withColumn(
        "decisions", F.lit(fit.decisions).cast("bigint")
    )


def fit_logit(
    choice_sets: DataFrame, terms: Sequence[str], ridge: float = 1.0
) -> LogitFit:
    """Maximise the log-likelihood minus an L2 penalty of `ridge * sum(coefficients**2) / 2`.

    Each row's `menu` holds the choice set of one decision, as an array of structs with a double for
    each term and a `chosen` flag that is true for exactly one alternative.
    """
    evaluate = _make_evaluator(stage(choice_sets, "menus"), terms, ridge)
    coefficients = np.zeros(len(terms))
    current = evaluate(coefficients)
    step = current.newton_step
    for _ in range(_MAX_PASSES):
        if current.is_settled():
            return LogitFit(
                dict(zip(terms, (coefficients + step).tolist())), current.decisions
            )
        candidate = evaluate(coefficients + step)
        if candidate.objective >= current.objective - _ROUNDOFF_TOLERANCE * abs(
            current.objective
        ):
            coefficients = coefficients + step
            current = candidate
            step = candidate.newton_step
        else:
            step = step / 2
    raise RuntimeError(f"the logit fit did not settle in {_MAX_PASSES} passes")


def _make_evaluator(
    choice_sets: DataFrame, terms: Sequence[str], ridge: float
) -> Callable[[np.ndarray], _Evaluation]:
    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    utilities = F.transform(
        "menu",
        lambda a: sum(a[term] * F.col("beta")[i] for i, term in enumerate(terms)),
    )
    # Log-sum-exp trick: subtract the maximum utility to avoid overflow.
    max_utility = F.array_max("utilities")
    log_sum_exp = max_utility + F.log(
        array_sum(F.transform("utilities", lambda u: F.exp(u - max_utility)))
    )
    probabilities = F.transform(
        "utilities", lambda utility: F.exp(utility - F.col("log_total"))
    )
    expected = F.array(
        *(
            array_sum(F.zip_with("shares", f"menu.{term}", lambda p, x: p * x))
            for term in terms
        )
    )

    probability = F.col("share")
    chosen = F.col("alternative.chosen").cast("double")
    features = [F.col(f"alternative.{term}") for term in terms]
    centred = [feature - F.col("expected")[i] for i, feature in enumerate(features)]
    sums = F.array(
        F.sum(chosen),
        F.sum(chosen * (F.col("utility") - F.col("log_total"))),
        *(F.sum(chosen * a) for a in centred),
        *(F.sum(probability * a * b) for a in centred for b in centred),
    )

    def evaluate(beta: np.ndarray) -> _Evaluation:
        scored = (
            choice_sets.withColumn("beta", F.lit(beta.tolist()))
            .withColumn("utilities", utilities)
            .transform(compute_once, "*", log_total=log_sum_exp)
            .withColumn("shares", probabilities)
            .withColumn("expected", expected)
        )
        array_cols = {"alternative": "menu", "utility": "utilities", "share": "shares"}
        totals = np.array(
            [x or 0.0 for x in unnest_zip(scored, array_cols).agg(sums).first()[0]]
        )
        (decision_count, log_likelihood), raw_gradient, neg_hessian = np.split(
            totals, [2, 2 + len(terms)]
        )
        neg_hessian = neg_hessian.reshape(len(terms), -1) + ridge * np.eye(len(terms))
        objective = log_likelihood - ridge * beta @ beta / 2
        gradient = raw_gradient - ridge * beta
        step = np.linalg.solve(neg_hessian, gradient)
        return _Evaluation(objective, gradient, step, round(decision_count))

    return evaluate
