"""Helpers for running Arrow functions over DataFrames in batches of bounded size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import flatseat
from flatseat.functions.arrays import make_struct
from flatseat.llm.arrays import lengths_to_offsets, run_offsets
from flatseat.operators.columns import quoted
from flatseat.sources.files import resolve_hadoop_path, write_bytes
from flatseat.sources.workspace import new_work_dir

Batches = Iterator[pa.RecordBatch]

# Row limit for broadcasting a table with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

# A batch sent to Python is copied several times off-heap, where Spark neither tracks nor spills
# it. At Spark's default of 64 MB, the copies exceed an executor's memory overhead.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20

_contexts_with_library = weakref.WeakSet()


def as_id_column(name: str) -> Column:
    """Return the column with this literal name, cast to bigint."""
    return F.col(quoted(name)).cast("bigint")


def as_text_column(name: str) -> Column:
    """Return the column with this literal name as valid UTF-8, with nulls as empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(quoted(name)).cast("string")), F.lit(""))


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Mark a staged numeric table for broadcast if it has at most `MAX_BROADCAST_ROWS` rows.

    Larger tables get a sort-merge join hint, so adaptive execution can split skewed partitions.
    """
    row_count = df.count() if row_count is None else row_count
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")


def in_sample(hash_col: Column, sample_size: int, total: int) -> Column:
    """Check whether a 64-bit hash may be among the `sample_size` lowest of `total`, with a margin.

    Applying this filter before a sorted limit stops each task from emitting `sample_size` candidates.
    """
    return hash_col / 2.0**64 + 0.5 <= (2 * sample_size + 100) / max(total, 1)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session for this library and apply `func` with `mapInArrow`."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing columns with the same names.

    The struct passes through a single-row generator, which stops Spark from re-evaluating it for
    each field or for a downstream filter.
    """
    temp_col = f"struct_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def with_computed_columns(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns that `func` computes from `inputs`, one output row per input row.

    Only the inputs are sent to Python. Existing columns with the same names are replaced.
    """
    prepare_session(df.sparkSession)

    def apply_to_structs(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in func(map(pa.RecordBatch.from_struct_array, structs)):
            yield batch.to_struct_array()

    return with_struct_fields(
        df,
        F.arrow_udf(apply_to_structs, StructType.fromDDL(schema))(
            make_struct(**inputs)
        ),
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split or merge batches at row boundaries into chunks with about `target_bytes` of `column`.

    A chunk is also flushed at a row count threshold, so that near-empty rows do not accumulate.
    """
    row_threshold = max(10_000, target_bytes // 64)
    pending, bytes_seen = [], 0
    for batch in batches:
        offsets = bytes_seen + lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy()
        )
        chunk_idx = offsets // target_bytes
        bytes_seen = offsets[-1]
        for start, end in pairwise(run_offsets(chunk_idx[:-1])):
            pending.append(batch.slice(start, end - start))
            if (
                chunk_idx[end] > chunk_idx[start]
                or sum(map(len, pending)) >= row_threshold
            ):
                yield _drain_batches(pending)
    if pending:
        yield _drain_batches(pending)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by `key` so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_groups(
    df: DataFrame, key: str, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by a non-null integer key.

    Intended for many small groups, where the overhead of one Python call per group would dominate.
    """
    grouped = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        grouped, lambda batches: func(rebatch_by_key(batches, key)), schema
    )


def prepare_session(spark: SparkSession) -> None:
    """Prepare a session for this library's Arrow functions, keeping any configured batch size."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    _distribute_library(spark)


def _drain_batches(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate and clear `pending`, so its batches are freed before the result is processed."""
    combined = pending[0] if len(pending) == 1 else pa.concat_batches(pending)
    pending.clear()
    return combined


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so they need not have it installed."""
    context = spark.sparkContext
    package_dir = Path(flatseat.__file__).parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    zip_path = f"{new_work_dir(spark, 'library')}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    filesystem, path = resolve_hadoop_path(spark, zip_path)
    context.addPyFile(filesystem.makeQualified(path).toString())
    _contexts_with_library.add(context)
