"""Ridge regression estimating the price effect of each catalog rule row.

The model is additive, with one coefficient for the seat type, one for each catalog table consulted
and one for each row hit. A row not seen in training therefore falls back to its table's baseline.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import keep_first_delivery
from flatseat.functions.arrays import array_length, make_struct
from flatseat.functions.pricings import catalog_hits, hit_labels, base_price
from flatseat.functions.request import transaction_id
from flatseat.functions.seats import seat_type
from flatseat.functions.times import start_of_day
from flatseat.models import SCORE_DIGITS, SCORING_START
from flatseat.operators.joins import join_lookup
from flatseat.schema import ANNOTATIONS, PRICES
from flatseat.sources.tables import read_messages, read_seat_types
from flatseat.sources.workspace import stage

# Shrinks each coefficient towards 0 with roughly the weight of this many training examples.
_RIDGE_PSEUDOCOUNT = 1.0
# The largest vector size MLlib can index, so the vocabulary is never truncated.
_MAX_VOCAB_SIZE = 2**31 - 1


def offer_price_model(
    spark: SparkSession, data_dir: str, scoring_start: date = SCORING_START
) -> DataFrame:
    """Train on pricings before `scoring_start` and return predictions and residuals for the rest."""
    examples = _staged_examples(spark, data_dir)
    is_train = F.col("received_at") < start_of_day(scoring_start)
    return predict_prices(examples.filter(is_train), examples.filter(~is_train)).select(
        "message_id",
        "pricing_idx",
        "seat_type",
        "price",
        "predicted_price",
        (F.col("price") - F.col("predicted_price")).alias("residual"),
    )


def catalog_row_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule row's effect on the seat price, relative to its table's average."""
    return row_effects(_staged_examples(spark, data_dir))


def price_examples(messages: DataFrame, seat_types: DataFrame) -> DataFrame:
    """Extract the seat pricings with a price and `hits` from each transaction's first message."""

    def build_example(pricing: Column, index: Column) -> Column:
        return make_struct(
            pricing_idx=index,
            seat_type=seat_type(pricing["pricingid"]),
            price=base_price(pricing),
            hits=catalog_hits(pricing),
        )

    digests = messages.select(
        "message_id",
        "received_at",
        transaction_id(),
        F.transform("pricings", build_example).alias("rows"),
    )
    pricings = (
        keep_first_delivery(digests, "message_id")
        .select("message_id", "received_at", F.inline("rows"))
        .filter(F.isnotnull("price") & (array_length("hits") > 0))
    )
    return join_lookup(pricings, seat_types.select("seat_type"), ["seat_type"])


def predict_prices(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit a ridge regression on `price_examples` rows and add `predicted_price` to `scoring_df`."""
    train_count = train_df.count()
    if train_count == 0:
        return scoring_df.withColumn("predicted_price", F.lit(0.0))
    terms = F.concat(
        F.array(F.concat(F.lit("seat "), "seat_type")),
        F.transform("hits", lambda hit: F.concat(F.lit("table "), hit["table_code"])),
        hit_labels("hits"),
    )
    stages = [
        CountVectorizer(
            inputCol="terms",
            outputCol="features",
            binary=True,
            vocabSize=_MAX_VOCAB_SIZE,
        ),
        LinearRegression(
            labelCol="price",
            predictionCol="predicted_price",
            regParam=_RIDGE_PSEUDOCOUNT / train_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=500,
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df.withColumn("terms", terms))
    predicted = F.round("predicted_price", SCORE_DIGITS).alias("predicted_price")
    return model.transform(scoring_df.withColumn("terms", terms)).select(
        *scoring_df.columns, predicted
    )


def row_effects(examples: DataFrame) -> DataFrame:
    """Return the `pricings` count and `price_effect` of each rule row in `price_examples` output."""
    rule_counts = examples.select(F.explode("hits").alias("hit")).groupBy("hit").count()
    # Score one synthetic pricing per rule row: within a table, only the row coefficients differ.
    synthetic_df = rule_counts.withColumns(
        {"seat_type": F.lit(""), "hits": F.array("hit")}
    )
    table_window = Window.partitionBy("hit.table_code")
    price = F.col("predicted_price")
    pricing_count = F.col("count")
    table_avg = F.sum(price * pricing_count).over(table_window) / F.sum(
        pricing_count
    ).over(table_window)
    return predict_prices(examples, synthetic_df).select(
        "hit.*",
        pricing_count.alias("pricings"),
        F.round(price - table_avg, 2).alias("price_effect"),
    )


def _staged_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_messages(spark, data_dir, "transaction_id", *PRICES, *ANNOTATIONS)
    return stage(price_examples(messages, read_seat_types(spark, data_dir)), "prices")
