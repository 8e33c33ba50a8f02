"""Reports on the request and response volume of the offer service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.functions.arrays import array_length
from flatseat.functions.request import leg_count
from flatseat.functions.scalars import total
from flatseat.operators.aggregates import rollup
from flatseat.schema import LEG_FLIGHTS
from flatseat.sources.tables import read_messages

_GROUPING_COLUMNS = ("salesCity", "merchandisingPos", "day")


def offer_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, transactions and offers by sales city, point of sale and day, with subtotals.

    `level` is the number of grouping columns, which distinguishes a subtotal from a null in the data.
    """
    paths = (
        "transaction_id",
        "sales_city",
        "merchandising_pos",
        "passengers.id",
        *LEG_FLIGHTS,
    )
    pricing_count = array_length("pricings").cast("bigint")
    volumes = read_messages(spark, data_dir, *paths, "pricings.pricingid").select(
        F.col("sales_city").alias("salesCity"),
        F.col("merchandising_pos").alias("merchandisingPos"),
        F.to_date("received_at").alias("day"),
        "transaction_id",
        (pricing_count * array_length("passengers") * leg_count()).alias("offers"),
        (pricing_count == 0).alias("unanswered"),
    )
    return rollup(
        volumes,
        _GROUPING_COLUMNS,
        messages=F.count("unanswered"),
        transactions=F.count_distinct("transaction_id"),
        offers=total("offers"),
        unanswered=F.count_if("unanswered"),
    )
