"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from flatseat.schema import stored_name
from flatseat.sources import store
from flatseat.sources.tables import CHOICE_KEY, archive_schema

TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "offer_messages": to_arrow_schema(archive_schema()),
    "offer_envelopes": pa.schema(
        {
            "envelope_id": pa.int64(),
            "enqueued_at": TIMESTAMP_TYPE,
            "publisher": pa.string(),
            "capture_file": pa.string(),
            "body": pa.binary(),
        }
    ),
    "seat_choices": pa.schema(
        {
            "choice_id": pa.int64(),
            "chosen_at": TIMESTAMP_TYPE,
            "transaction_id": pa.string(),
            "passenger_id": pa.string(),
            "segment_no": pa.int32(),
            "leg_no": pa.int32(),
            "seat_no": pa.string(),
            "seat_type": pa.string(),
            "paid": pa.decimal128(12, 2),
        }
    ),
    "seat_types": pa.schema(
        dict.fromkeys(["seat_type", "cabin_zone", "placement"], pa.string())
    ),
    "catalog_rows": pa.schema(
        {
            "table_code": pa.string(),
            "row_no": pa.int64(),
            "rule_text": pa.string(),
            "valid_from": pa.date32(),
            "valid_to": pa.date32(),
        }
    ),
}


def envelope(
    envelope_id, body, at="2025-03-26 10:00", publisher="desk", file=None
) -> dict:
    """Build an `offer_envelopes` row. `body` is a message dict or raw bytes."""
    enqueued_at = to_datetime(at)
    return {
        "envelope_id": envelope_id,
        "enqueued_at": enqueued_at,
        "publisher": publisher,
        "capture_file": file or f"0/{enqueued_at:%Y/%m/%d}/000000.avro",
        "body": json.dumps(body).encode() if isinstance(body, dict) else body,
    }


def archived(message_id, message, at="2025-03-10 10:00") -> dict:
    """Build an `offer_messages` archive row from a message with wire-format field names."""

    def rename_fields(value):
        if isinstance(value, dict):
            return {
                stored_name(key): rename_fields(child) for key, child in value.items()
            }
        return (
            [rename_fields(child) for child in value]
            if isinstance(value, list)
            else value
        )

    return {
        "message_id": message_id,
        "received_at": to_datetime(at),
        **rename_fields(message),
    }


def choice(
    choice_id, seat_type, paid=None, key=("T1", "P0", 0, 0), at="2025-03-10 10:05"
) -> dict:
    """Build a `seat_choices` row. `key` identifies the transaction, passenger, segment and leg."""
    row = {
        "choice_id": choice_id,
        "seat_type": seat_type,
        "paid": paid,
        "seat_no": "8A",
    }
    return row | {"chosen_at": to_datetime(at), **dict(zip(CHOICE_KEY, key))}


def to_datetime(value) -> datetime:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_df(spark, table: str, rows: list[dict]) -> DataFrame:
    schema = from_arrow_schema(SCHEMAS[table], prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]), schema)


def write_tables(data_dir: Path, files_per_table: int = 3, **tables: list[dict]) -> str:
    """Write each table as multiple Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files_per_table if rows else 1):
            table = pa.Table.from_pylist(rows[part::files_per_table], schema)
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def table_rows(
    data_dir: str, table: str, columns: list[str] | None = None
) -> list[dict]:
    return pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=columns
    ).to_pylist()


def parse_json_object(body: bytes | None) -> dict | None:
    """Parse `body` with Python's JSON parser, returning None unless it is a valid JSON object."""
    try:
        value = json.loads((body or b"").decode())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def elements(parent: dict, field: str) -> list:
    """Return a list field for brute-force checks, mapping null to [] and null elements to {}."""
    return [{} if element is None else element for element in parent.get(field) or []]


@contextmanager
def setting(spark, key: str, value):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def stopping_at_publish(published: bool):
    """Inject and expect a failure just before a manifest is published, or after if `published`."""
    original_publish = store.publish_text

    def failing_publish(*args):
        if published:
            original_publish(*args)
        raise OSError("stopped by the test")

    with mock.patch.object(store, "publish_text", failing_publish):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows), key=lambda row: [(v is None, v) for v in row]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(map(_normalize_value, t.to_pylist())) for t in (actual, expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows such as {extra[:2]}, "
        f"{len(missing)} missing such as {missing[:2]}"
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    # The offset moves short decimal fractions away from rounding boundaries.
    return round(value + 1.234e-9, 7) if isinstance(value, float) else value
