"""A wide request table with schema evolution: each new attribute key in a load adds a column."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import keep_first_delivery
from flatseat.flatten.digest import REQUEST_JSON, digest_envelopes
from flatseat.flatten.domains import discover_layout
from flatseat.flatten.layout import ATTRIBUTE_PREFIX
from flatseat.flatten.options import FlattenOptions
from flatseat.flatten.wide import build_request_rows
from flatseat.functions.arrays import string_array
from flatseat.operators.columns import quoted
from flatseat.operators.unnest import unnest_zip
from flatseat.sources.replay import SECOND_LOAD_START, split_at_cutoff
from flatseat.sources.store import TableStore
from flatseat.sources.tables import read_envelopes
from flatseat.sources.workspace import stage, new_work_dir

REQUESTS = "requests"


def append_requests(path: str, digests: DataFrame) -> None:
    """Append one load, inferring its attribute columns from its own digests.

    Earlier loads are not rewritten. If two keys differ only in case, within the load or against the
    table, `NameClashError` is raised before anything is written. The digests are read twice.
    """
    store = TableStore(digests.sparkSession, path, partition_by="load_no")
    requests = build_request_rows(
        digests, discover_layout(digests, FlattenOptions(number_clashes=False))
    )
    store.commit({REQUESTS: requests.withColumn("load_no", F.lit(store.version + 1))})


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read all loads, merging schemas. An attribute list is null only if its load lacks the key."""
    return TableStore(spark, path).read(REQUESTS)


def attribute_table_evolution(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_LOAD_START
) -> DataFrame:
    """Write each transaction's first request across two loads and report column completeness."""
    digests = digest_envelopes(read_envelopes(spark, data_dir), schema=REQUEST_JSON)
    path = new_work_dir(spark, "request-table")
    for batch in split_at_cutoff(
        stage(keep_first_delivery(digests, "envelope_id"), "digests"), cutoff
    ):
        append_requests(path, batch)

    requests = read_requests(spark, path)
    attribute_cols = [
        name for name in requests.columns if name.startswith(ATTRIBUTE_PREFIX)
    ]
    lengths = F.array(*(F.array_size(quoted(name)) for name in attribute_cols)).cast(
        "array<int>"
    )
    length = F.col("length")
    return (
        unnest_zip(
            requests, {"column_name": string_array(attribute_cols), "length": lengths}
        )
        .groupBy("load_no", "column_name")
        .agg(
            F.count_if(length > 0).alias("rows_filled"),
            F.count_if(length == 0).alias("rows_empty"),
            F.count_if(length.isNull()).alias("rows_null"),
        )
    )
