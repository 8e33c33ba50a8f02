"""Read and write Avro capture files, stored in date folders with an optional `.avro` extension.

A record is either a full envelope or only a body. Body-only records get their file name and
timestamp from file metadata, and their ID from their position in the file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatseat.functions.arrays import ColumnOrName
from flatseat.functions.times import to_utc_ntz
from flatseat.operators.joins import broadcast_if_small
from flatseat.operators.slices import range_partition_messages
from flatseat.sources.files import find_paths, rename_all
from flatseat.sources.tables import ENVELOPE_SCHEMA
from flatseat.sources.workspace import Scratch

# The short name "avro" needs an extra package, while the class itself ships with Spark.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# A capture file's path ends with shard/yyyy/MM/dd/HHmmss.
DATED_PATH_PATTERN = r"(\d{4})/(\d\d)/(\d\d)/(\d\d)(\d\d)(\d\d)(?:\.avro)?\z"
_DATE_FOLDERS = ("year", "month", "day")

_MIXED_RECORDS_ERROR = (
    "records with and without an envelope_id have no common order; load them separately"
)


def avro_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read an Avro file, glob or directory tree, regardless of file extension.

    If `schema` is omitted, the embedded schema is used. Otherwise, column names are matched
    case-insensitively and columns missing from a file are null.
    """
    return spark.read.load(path, AVRO_FORMAT, schema, recursiveFileLookup=True)


def read_captures(
    spark: SparkSession, path: str, scratch: Scratch | None = None
) -> DataFrame:
    """Read capture files as envelopes, staging body-only records in `scratch`."""
    records = with_file_metadata(avro_scan(spark, path, ENVELOPE_SCHEMA))
    return assign_envelope_ids(records, scratch or Scratch(spark, "captures"))


def captured_at(path: ColumnOrName) -> Column:
    """Parse the timestamp at the end of a capture file path, or return null if missing or invalid."""
    suffix = F.regexp_extract(path, DATED_PATH_PATTERN, 0)
    return F.regexp_replace(suffix, DATED_PATH_PATTERN, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )


def with_file_metadata(records: DataFrame) -> DataFrame:
    """Fill null `capture_file` and `enqueued_at` values from file metadata, in batch or streaming.

    The timestamp is parsed from a dated path. For any other path, the file modification time is used.
    """
    path = F.col("_metadata.file_path")
    dated_path = F.regexp_substr(path, F.lit(f"(?<=/)[^/]+/{DATED_PATH_PATTERN}"))
    modified_at = to_utc_ntz("_metadata.file_modification_time")
    timestamp = F.when(dated_path.isNull(), modified_at).otherwise(captured_at(path))
    return records.withColumns(
        {
            "enqueued_at": F.coalesce("enqueued_at", timestamp),
            "capture_file": F.coalesce("capture_file", dated_path, path),
            "split": F.col("_metadata.file_block_start"),
        }
    )


def assign_envelope_ids(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Convert a batch of records from `with_file_metadata` into envelopes.

    Records without an `envelope_id` get a zero-based `record_no` within their file, and an ID hashed
    from the file name and record number. Identical bodies therefore get distinct IDs, and rereading
    a file produces the same IDs.
    """
    is_missing_id = F.isnull("envelope_id")
    if not any(row[0] for row in records.select(is_missing_id).take(1)):
        validated_id = F.coalesce("envelope_id", F.raise_error(_MIXED_RECORDS_ERROR))
        return records.withColumn("envelope_id", validated_id).drop("split")

    # A large file is read in several splits. Number the rows within each task, then use per-split
    # counts to offset them to their position in the file. This avoids shuffling the bodies.
    row_id = F.when(is_missing_id, F.monotonically_increasing_id()).otherwise(
        F.raise_error(_MIXED_RECORDS_ERROR)
    )
    numbered_df = scratch.stage(records.withColumn("record_no", row_id))
    splits_df = numbered_df.groupBy("capture_file", "split").agg(
        F.count("*").alias("records"), F.max("record_no").alias("last")
    )
    running_count = F.sum("records").over(
        Window.partitionBy("capture_file").orderBy("split")
    )
    offsets_df = splits_df.select(
        "capture_file", "split", (running_count - 1 - F.col("last")).alias("shift")
    )
    return (
        numbered_df.join(
            broadcast_if_small(scratch.stage(offsets_df)), ["capture_file", "split"]
        )
        .withColumn("record_no", F.col("record_no") + F.col("shift"))
        .withColumn("envelope_id", F.xxhash64("capture_file", "record_no"))
        .select(*numbered_df.drop("split").columns)
    )


def write_captures(
    envelopes: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> None:
    """Write envelopes to a new Avro directory, partitioned by capture date like the feed.

    Records from extensionless files are written to extensionless files. Columns in `partition_by`
    become top-level partitions. A large partition is written by several tasks, one file per task.
    """
    derived_cols = {
        name: F.regexp_extract("capture_file", DATED_PATH_PATTERN, group)
        for group, name in enumerate(_DATE_FOLDERS, start=1)
    }
    derived_cols["extension"] = F.when(
        F.col("capture_file").endswith(".avro"), "avro"
    ).otherwise("none")
    partition_cols = [*partition_by, *derived_cols]
    df = range_partition_messages(
        envelopes.withColumns(derived_cols),
        [*partition_cols, "capture_file", "envelope_id"],
    )
    df.write.save(root, AVRO_FORMAT, "errorifexists", partitionBy=partition_cols)

    def strip_extension(file: str) -> str:
        folder, name = file.rsplit("/", 1)
        return f"{folder}/{name.removesuffix('.avro').replace('.', '-')}"

    spark = envelopes.sparkSession
    files = find_paths(
        spark, f"{root}/{'*/' * (len(partition_cols) - 1)}extension=none/*.avro"
    )
    rename_all(spark, {file: strip_extension(file) for file in files})


def write_bodies(envelopes: DataFrame, root: str, path: Column) -> None:
    """Write one body-only Avro file per relative `path`, with records in capture order."""
    spark = envelopes.sparkSession
    with Scratch(spark, "bodies") as scratch:
        columns = F.hex(path).alias("file"), "envelope_id", F.col("body").alias("Body")
        partitioned_df = range_partition_messages(envelopes.select(*columns), ["file"])
        sorted_df = partitioned_df.sortWithinPartitions("file", "envelope_id").drop(
            "envelope_id"
        )
        sorted_df.write.save(
            scratch.folder, AVRO_FORMAT, partitionBy="file", maxRecordsPerFile=0
        )
        staged_files = find_paths(spark, f"{scratch.folder}/file=*/*.avro")
        paths = (
            bytes.fromhex(file.split("/")[-2].removeprefix("file="))
            for file in staged_files
        )
        rename_all(
            spark,
            {
                file: f"{root}/{path.decode()}"
                for file, path in zip(staged_files, paths)
            },
        )
