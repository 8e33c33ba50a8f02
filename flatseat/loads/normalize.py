"""Normalize nested messages into related flat tables, for tools that cannot read nested data.

Rows are keyed by `message_id` and their array indexes; dropping the last index (for seats, all of
them) gives the parent row's key. Short arrays without a table of their own are serialized as JSON.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from flatseat.flatten.pricings import (
    ANNOTATION_PATH,
    PRICING_PATH,
    SERVICE_PATH,
    TAX_PATH,
)
from flatseat.flatten.request import ATTRIBUTE_PATH, CODE_PATH, LEG_PATH, SEGMENT_PATH
from flatseat.flatten.seats import SEAT_PATH
from flatseat.operators.unnest import Level, unnest_indexed_path
from flatseat.schema import (
    ANNOTATIONS,
    HEADER,
    SEGMENT_FIELDS,
    SERVICE_FIELDS,
    SERVICES,
    stored_name,
)
from flatseat.sources.parquet import parquet_sink
from flatseat.sources.tables import read_messages
from flatseat.sources.workspace import run_concurrently, new_work_dir

# Table name -> (array levels to unnest, stored paths of the element's fields).
_TABLES = {
    "passengers": (CODE_PATH[:1], ["passengers"]),
    "segments": (
        SEGMENT_PATH,
        [f"segments.{stored_name(name)}" for name in SEGMENT_FIELDS],
    ),
    "legs": (LEG_PATH, ["segments.seatmaps"]),
    "attributes": (ATTRIBUTE_PATH, ["service_matches"]),
    "seats": (SEAT_PATH, ["response_segments"]),
    "pricings": (PRICING_PATH, ["pricings.pricingid"]),
    "services": (
        SERVICE_PATH,
        [f"{SERVICES}.{stored_name(name)}" for name in SERVICE_FIELDS],
    ),
    "taxes": (TAX_PATH, [f"{SERVICES}.taxes"]),
    "annotations": (ANNOTATION_PATH, ANNOTATIONS),
}


def normalized_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the ten tables. Each scans only its own fields, so the archive is read once overall."""
    headers = read_messages(spark, data_dir, *HEADER)
    tables = {
        "messages": headers.select(
            _day(), *(_flatten_field(field) for field in headers.schema)
        )
    }
    for name, (levels, paths) in _TABLES.items():
        tables[name] = _build_element_table(
            read_messages(spark, data_dir, *paths), levels
        )
    return tables


def write_normalized(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write each table to `output_dir/<table name>` and return the tables read back."""
    tables = normalized_tables(spark, data_dir)
    write_tasks = (
        partial(parquet_sink, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten flat tables and count their rows and messages by day."""
    tables = write_normalized(spark, data_dir, new_work_dir(spark, "normalized"))
    key_dfs = (
        df.select(F.lit(name).alias("table_name"), "day", "message_id")
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("message_id").alias("messages"),
        )
    )


def _build_element_table(messages: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Unnest to one row per innermost element, including the fields read at every level."""
    unnested = unnest_indexed_path(messages, levels)
    unnested_arrays = {level.array for level in levels}
    fields = [
        _flatten_field(
            field,
            f"{level.alias}.",
            prefix="" if level is levels[-1] else f"{level.alias}_",
        )
        for level in levels
        for field in unnested.schema[level.alias].dataType
        if field.name not in unnested_arrays
    ]
    return unnested.select(
        _day(), "message_id", *(level.index for level in levels), *fields
    )


def _flatten_field(
    field: StructField, parent_path: str = "", prefix: str = ""
) -> Column:
    value = F.col(parent_path + field.name)
    is_array = isinstance(field.dataType, ArrayType)
    return (F.to_json(value) if is_array else value).alias(prefix + field.name)


def _day() -> Column:
    return F.to_date("received_at").alias("day")
