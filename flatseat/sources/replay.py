"""Replay a stored table as files that arrive incrementally.

Used to run batch loads and streams over historical data, for example to backfill a table or test a
change. Every row is delivered unchanged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flatseat.functions.times import start_of_day
from flatseat.sources.avro import DATED_PATH_PATTERN, write_bodies, write_captures
from flatseat.sources.files import exists, make_folder, rename
from flatseat.sources.streams import (
    run_available_now,
    read_capture_stream,
    read_file_stream,
)
from flatseat.sources.tables import read_envelopes
from flatseat.sources.workspace import new_work_dir

WAVES = 3

# Default start date of the second load for jobs that replay a capture as two loads.
SECOND_LOAD_START = date(2025, 3, 29)

# A file name that is not path-safe is hex-encoded with this prefix and used in place of the shard.
_ESCAPE_PREFIX = "hex-"
_NULL_TIME_PATH = "0000/00/00/000000"


class Replay:
    """Files staged in numbered groups (waves), and a `stream` that reads them from the landing folder."""

    def __init__(self, folder: str, stream: DataFrame) -> None:
        self._folder = folder
        self.stream = stream

    @classmethod
    def of_captures(cls, envelopes: DataFrame, wave: Column) -> "Replay":
        """Create a replay of envelopes as Avro capture files."""
        spark = envelopes.sparkSession
        folder = _create_folder(spark)
        write_captures(
            envelopes.withColumn("wave", wave), f"{folder}/waiting", ["wave"]
        )
        return cls(folder, read_capture_stream(spark, f"{folder}/landed"))

    @classmethod
    def of_bodies(cls, envelopes: DataFrame, wave: Column) -> "Replay":
        """Create a replay of body-only Avro files at their `capture_file` paths, one wave per file."""
        spark = envelopes.sparkSession
        name = F.col("capture_file")
        time_path = F.coalesce(
            F.regexp_substr(name, F.lit(f"(?<=/){DATED_PATH_PATTERN}")),
            F.lit(_NULL_TIME_PATH),
        )
        escaped_path = F.format_string(f"{_ESCAPE_PREFIX}%s/%s", F.hex(name), time_path)
        safe_path = F.when(
            name.rlike(f"^[A-Za-z0-9]+/{DATED_PATH_PATTERN}"), name
        ).otherwise(escaped_path)
        folder = _create_folder(spark)
        write_bodies(
            envelopes,
            f"{folder}/waiting",
            F.format_string("wave=%d/%s", wave, safe_path),
        )
        return cls(folder, read_capture_stream(spark, f"{folder}/landed"))

    @classmethod
    def of_table(cls, df: DataFrame, wave: Column) -> "Replay":
        """Create a replay of any DataFrame as Parquet files."""
        spark = df.sparkSession
        folder = _create_folder(spark)
        df.withColumn("wave", wave).write.parquet(
            f"{folder}/waiting", partitionBy="wave"
        )
        return cls(
            folder, read_file_stream(spark, f"{folder}/landed", "parquet", df.schema)
        )

    @property
    def landing(self) -> str:
        """The landing folder that the stream reads from."""
        return f"{self._folder}/landed"

    def land(self, wave: int) -> None:
        """Move a wave's staged files, if any, to the landing folder."""
        spark = self.stream.sparkSession
        staging_path = f"{self._folder}/waiting/wave={wave}"
        if exists(spark, staging_path):
            rename(spark, staging_path, f"{self.landing}/wave={wave}")


def original_name(capture_file: Column) -> Column:
    """Recover the original file name from a path written by `Replay.of_bodies`."""
    escaped = F.regexp_extract(capture_file, f"^{_ESCAPE_PREFIX}([0-9A-F]*)/", 1)
    unescaped = F.when(
        capture_file.startswith(_ESCAPE_PREFIX), F.unhex(escaped).cast("string")
    )
    return unescaped.otherwise(capture_file)


def load_number(timestamp: Column, cutoff: date) -> Column:
    """Return 1 for timestamps before the cutoff date, otherwise 2."""
    return F.when(timestamp < start_of_day(cutoff), 1).otherwise(2)


def split_at_cutoff(envelopes: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split envelopes into those enqueued before the cutoff date and those on or after it."""
    is_before_cutoff = F.col("enqueued_at") < start_of_day(cutoff)
    return envelopes.filter(is_before_cutoff), envelopes.filter(~is_before_cutoff)


def out_of_order_wave(column: str) -> Column:
    """Assign waves by hash instead of event time, so that a replay has many late-arriving rows."""
    return F.pmod(F.xxhash64(column), F.lit(WAVES))


def run_replays(writer: DataStreamWriter, *replays: Replay) -> None:
    """Run a stream one wave at a time, stopping after each and resuming from its checkpoint."""
    for wave in range(WAVES):
        for replay in replays:
            replay.land(wave)
        run_available_now(writer)


def create_capture_tree(spark: SparkSession, data_dir: str) -> str:
    """Write the envelope table as a directory tree of Avro capture files and return its root."""
    root = new_work_dir(spark, "captures")
    write_captures(read_envelopes(spark, data_dir), root)
    return root


def _create_folder(spark: SparkSession) -> str:
    folder = new_work_dir(spark, "replay")
    make_folder(spark, f"{folder}/landed")
    return folder
