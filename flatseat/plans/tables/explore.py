"""Deterministic previews and samples of a large archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.pricings import explode_pricings
from flatseat.functions.arrays import array_length
from flatseat.functions.request import transaction_id
from flatseat.operators.filters import sample_by_key
from flatseat.operators.ordered import preview_rows
from flatseat.schema import SERVICES
from flatseat.sources.parquet import parquet_sink
from flatseat.sources.tables import read_messages
from flatseat.sources.workspace import new_work_dir


def newest_pricings(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the latest `n` pricings in the archive, in a deterministic order."""
    paths = ("transaction_id", "pricings.pricingid", f"{SERVICES}.displaytotal")
    pricings = explode_pricings(read_messages(spark, data_dir, *paths)).select(
        "message_id",
        "pricing_idx",
        "received_at",
        transaction_id(),
        F.col("pricing.pricingid").alias("pricingId"),
        F.col("service.displaytotal").alias("displayTotal"),
    )
    order_by = [F.desc("received_at"), F.desc("message_id"), "pricing_idx"]
    return preview_rows(pricings, pricings.columns, n, order_by)


def transaction_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, output: str | None = None
) -> DataFrame:
    """Write all messages for a deterministic sample of transactions and return a summary of each.

    The written sample keeps the archive's schema, so any job can run on it.
    """
    sample = sample_by_key(read_messages(spark, data_dir), "transaction_id", fraction)
    written_sample = parquet_sink(sample, output or new_work_dir(spark, "sample"))
    return written_sample.select(
        "message_id",
        transaction_id(),
        "received_at",
        array_length("pricings").alias("pricings"),
    )
