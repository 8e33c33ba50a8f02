"""Streaming file sources and an exactly-once micro-batch sink.

A stream's checkpoint is stored under its output path, so the checkpoint and the data are always
moved, restored and reset together.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flatseat.sources.avro import AVRO_FORMAT, assign_envelope_ids, with_file_metadata
from flatseat.sources.store import TableStore
from flatseat.sources.tables import ENVELOPE_SCHEMA
from flatseat.sources.workspace import Scratch

ApplyBatch = Callable[[TableStore, DataFrame, int], None]

# By default Spark skips files a week older than the newest one, which drops late-arriving captures.
UNLIMITED_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream files recursively from a folder, reading each file once.

    Spark tracks each file name until the file is `max_file_age` older than the newest one, and
    ignores files that are already that old on arrival.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": max_file_age}
    if max_files_per_batch is not None:
        options["maxFilesPerTrigger"] = max_files_per_batch
    return spark.readStream.load(folder, file_format, schema, **options)


def read_capture_stream(spark: SparkSession, folder: str, **limits) -> DataFrame:
    """Read Avro capture files as a stream of records, passing `limits` to `read_file_stream`."""
    return with_file_metadata(
        read_file_stream(spark, folder, AVRO_FORMAT, ENVELOPE_SCHEMA, **limits)
    )


def commit_to_store(
    df: DataFrame, path: str, apply_batch: ApplyBatch
) -> DataStreamWriter:
    """Return a writer that calls `apply_batch(store, batch_df, batch_id)` for each micro-batch.

    The callback must commit with that batch ID. A batch replayed after a restart is skipped if its
    commit was already published.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, path)
        if not store.has_batch(batch_id):
            apply_batch(store, batch_df, batch_id)

    writer = df.writeStream.option("checkpointLocation", f"{path}/_progress")
    return writer.foreachBatch(apply_once)


def commit_envelopes(
    records: DataFrame, path: str, apply_batch: ApplyBatch
) -> DataStreamWriter:
    """Wrap `commit_to_store` for captured records, first assigning envelope IDs if they are missing."""

    def apply_with_ids(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession, "captures") as scratch:
            apply_batch(store, assign_envelope_ids(batch_df, scratch), batch_id)

    return commit_to_store(records, path, apply_with_ids)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
