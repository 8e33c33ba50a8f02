"""Reports for debugging the pricing catalog, based on the rule hits recorded on each pricing.

All messages are included, even those with a duplicate or null transaction id.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.pricings import explode_pricings
from flatseat.functions.arrays import array_length, flat_map
from flatseat.functions.pricings import catalog_hits, hit_set_label, base_price
from flatseat.functions.scalars import first_matching_label
from flatseat.operators.columns import compute_once
from flatseat.operators.joins import join_lookup
from flatseat.operators.unnest import unnest_fields
from flatseat.schema import ANNOTATIONS, PRICES
from flatseat.sources.tables import read_catalog, read_messages
from flatseat.sources.workspace import stage

_RULE_KEY = ["table_code", "row_no"]


def catalog_row_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rule rows as used, unused or unlisted, and count their total and out-of-date hits."""
    catalog = read_catalog(spark, data_dir).drop("rule_text")
    hits = _explode_hits(read_messages(spark, data_dir, "transaction_id", *ANNOTATIONS))
    received_date = F.to_date("received_at")
    is_out_of_date = (received_date < F.col("valid_from")) | (
        received_date > F.col("valid_to")
    )
    usage = (
        join_lookup(hits, catalog, _RULE_KEY, "left")
        .groupBy(*_RULE_KEY)
        .agg(
            F.count("*").alias("pricings"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.count_if(is_out_of_date).alias("out_of_date"),
            F.min("received_at").alias("first_hit"),
            F.max("received_at").alias("last_hit"),
        )
    )
    status = first_matching_label(
        unlisted=F.isnull("listed"), unused=F.isnull("pricings"), used=F.lit(True)
    )
    count_cols = ["pricings", "transactions", "out_of_date"]
    return (
        usage.join(catalog.withColumn("listed", F.lit(True)), _RULE_KEY, "full")
        .select(
            *_RULE_KEY, status.alias("status"), *count_cols, "first_hit", "last_hit"
        )
        .fillna(0, count_cols)
    )


def catalog_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of seat type and rule rows that produced more than one price."""
    pricing = F.col("pricing")
    quotes = compute_once(
        explode_pricings(read_messages(spark, data_dir, *PRICES, *ANNOTATIONS)),
        "seat_type",
        hit_set=F.nullif(hit_set_label(catalog_hits(pricing)), F.lit("")),
        price=base_price(pricing),
    )
    price_counts = quotes.dropna().groupBy("seat_type", "hit_set", "price").count()
    return (
        price_counts.groupBy("seat_type", "hit_set")
        .agg(
            F.sum("count").alias("pricings"),
            F.count("*").alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min_by("price", F.struct(-F.col("count"), "price")).alias("usual_price"),
            (F.sum("count") - F.max("count")).alias("deviating"),
        )
        .filter(F.col("prices") > 1)
    )


def catalog_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return the rule rows that account for at least `min_share` of all hits.

    Rule rows have low cardinality and each task shuffles one partial count per rule row, so exact
    counting costs no more than a sketch would. `approx_pricings` is therefore exact.
    """
    hits = _explode_hits(read_messages(spark, data_dir, *ANNOTATIONS))
    counts = stage(
        hits.groupBy(*_RULE_KEY).agg(F.count("*").alias("approx_pricings")),
        "hit-counts",
    )
    threshold = Fraction(str(min_share))
    return counts.withColumn(
        "total_hits", counts.agg(F.sum("approx_pricings")).scalar()
    ).filter(
        F.col("approx_pricings") * threshold.denominator
        >= F.col("total_hits") * threshold.numerator
    )


def catalog_frequent_sets(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, min_pricings: int = 20
) -> DataFrame:
    """Find frequent itemsets, of any size, of rule rows that fire together in one pricing.

    Support is relative to the pricings with at least one hit. FP-growth finds the itemsets exactly,
    without enumerating the subsets of each pricing's hits.
    """
    pricings = read_messages(spark, data_dir, *ANNOTATIONS).select(
        F.explode(F.transform("pricings", lambda pricing: catalog_hits(pricing))).alias(
            "items"
        )
    )
    baskets = stage(pricings.filter(array_length("items") > 0), "baskets")
    basket_count = baskets.count()
    min_count = max(math.ceil(Fraction(str(min_share)) * basket_count), min_pricings)
    # FP-growth rounds min_support * basket_count up; subtract 0.5 to absorb floating-point error.
    min_support = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter(F.col("freq") >= min_count).select(
        hit_set_label("items").alias("hit_set"),
        array_length("items").alias("set_size"),
        F.col("freq").alias("pricings"),
        (F.col("freq") / basket_count).alias("support"),
    )


def _explode_hits(messages: DataFrame) -> DataFrame:
    """Explode messages to one row per pricing and hit, adding `table_code` and `row_no`."""
    hits = flat_map("pricings", lambda pricing: catalog_hits(pricing))
    return unnest_fields(messages, hits).drop("pricings")
