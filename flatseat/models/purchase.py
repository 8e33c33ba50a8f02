"""Predict whether a transaction leads to a seat purchase, using only its offer message."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import keep_first_delivery
from flatseat.flatten.seats import leg_tallies
from flatseat.functions.arrays import (
    array_length,
    flatten_nested,
    or_empty,
    make_struct,
)
from flatseat.functions.pricings import prices_for_seat_type, quoted_prices
from flatseat.functions.request import leg_count, passenger_ids, transaction_id
from flatseat.functions.times import start_of_day
from flatseat.models import SCORE_DIGITS, SCORING_START
from flatseat.operators.columns import compute_once
from flatseat.operators.joins import shuffle_join
from flatseat.schema import LEG_FLIGHTS, PRICES, SEAT_MARKS
from flatseat.sources.tables import read_choices, read_messages
from flatseat.sources.workspace import stage

FEATURE_PATHS = (
    "transaction_id",
    "passengers.id",
    *LEG_FLIGHTS,
    "service_matches.key",
    "service_matches.value_stringvalue",
    *SEAT_MARKS,
    *PRICES,
)

_NUMERIC_FEATURES = (
    "has_options",
    "party",
    "legs",
    "options",
    "lowest_price",
    "mean_price",
    "mean_free",
)
_NUM_HASH_FEATURES = 256
_RIDGE_PENALTY = 0.005


def seat_purchase_model(
    spark: SparkSession, data_dir: str, scoring_start: date = SCORING_START
) -> DataFrame:
    """Train on transactions before `scoring_start` and predict purchase probability for the rest."""
    messages = read_messages(spark, data_dir, *FEATURE_PATHS)
    examples = stage(
        purchase_examples(messages, read_choices(spark, data_dir)), "purchases"
    )
    is_train = F.col("received_at") < start_of_day(scoring_start)
    scored = score_purchases(examples.filter(is_train), examples.filter(~is_train))
    return scored.select("transactionId", "bought", "probability")


def purchase_examples(
    messages: DataFrame, choices: DataFrame, attribute_keys: Sequence[str] = ("tier",)
) -> DataFrame:
    """Build numeric features, `traits` and a `bought` label for each transaction's first message."""

    def build_option(seats: Column) -> Column:
        price = F.array_min(prices_for_seat_type("quotes", seats["seat_type"])).cast(
            "double"
        )
        return make_struct(
            price=price, free=seats["seats_available"] / seats["seat_count"]
        )

    def array_mean(values: str) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return F.try_divide(total, array_length(values))

    def clipped_log(value: Column) -> Column:
        return F.log(F.greatest(value, F.lit(1)))

    attributes = F.filter(
        "service_matches", lambda attribute: attribute["key"].isin(*attribute_keys)
    )
    options = F.transform(flatten_nested(leg_tallies(), "tally"), build_option)
    digests = compute_once(
        messages.withColumn("quotes", quoted_prices()),
        "message_id",
        "received_at",
        transaction_id(),
        traits=F.transform(
            or_empty(attributes),
            lambda a: F.concat_ws("=", a["key"], a["value_stringvalue"]),
        ),
        party=clipped_log(array_length(passenger_ids())),
        legs=clipped_log(leg_count()),
        on_sale=F.filter(options, lambda o: o["price"].isNotNull() & (o["free"] > 0)),
    )
    features = digests.withColumns(
        {
            "has_options": array_length("on_sale") > 0,
            "options": clipped_log(array_length("on_sale")),
            "lowest_price": clipped_log(F.array_min("on_sale.price")),
            "mean_price": clipped_log(array_mean("on_sale.price")),
            "mean_free": F.zeroifnull(array_mean("on_sale.free")),
        }
    )
    purchases = (
        choices.dropna(subset=["transaction_id", "seat_type"])
        .select(transaction_id(), F.lit(True).alias("bought"))
        .distinct()
    )
    earliest = keep_first_delivery(features.drop("on_sale"), "message_id")
    return shuffle_join(earliest, purchases, ["transactionId"], "left").fillna(
        False, ["bought"]
    )


def score_purchases(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on `purchase_examples` rows and add `probability` to `scoring_df`."""
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("bought")
    ).first()
    if positive_count in (0, train_count):
        # With fewer than two classes, fall back to the Laplace-smoothed purchase rate.
        return scoring_df.withColumn(
            "probability", F.lit((positive_count + 1) / (train_count + 2))
        )

    hasher = HashingTF(
        inputCol="traits",
        outputCol="hashed",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "hashed"], outputCol="features"
    )

    def with_features(examples: DataFrame) -> DataFrame:
        return assembler.transform(hasher.transform(examples))

    labelled = with_features(train_df).withColumn(
        "label", F.col("bought").cast("double")
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY, probabilityCol="chances").fit(
        labelled
    )
    probability = F.round(vector_to_array("chances")[1], SCORE_DIGITS).alias(
        "probability"
    )
    return model.transform(with_features(scoring_df)).select(
        *scoring_df.columns, probability
    )
