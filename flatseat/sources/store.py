"""Partitioned Parquet tables with atomic multi-table commits.

Each commit writes its rows to new folders, then publishes a versioned manifest listing the current
folders of every table. Until then readers see the previous manifest, so a failure at any point
leaves the previous snapshot intact. Files are never modified or deleted.

    PATH/manifests/00000002.json
    PATH/TABLE/write=00000002-5f3a9c1e/day=2025-03-27/part-....parquet
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatseat.operators.aggregates import distinct_values
from flatseat.operators.columns import check_names, select_drop
from flatseat.sources.files import (
    exists,
    find_paths,
    list_names,
    publish_text,
    read_text,
)
from flatseat.sources.workspace import run_concurrently

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class TableStore:
    """A snapshot of the tables under a path, loaded from the latest manifest at construction.

    Supports one writer at a time. A writer with a stale snapshot fails when it publishes.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str = "day"
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = self._newest_version()
        self._manifest = (
            json.loads(read_text(spark, self._manifest_file(self.version)))
            if self.version
            else {"partition_by": partition_by, "batch_id": -1, "tables": {}}
        )
        self.partition_by = self._manifest["partition_by"]

    @property
    def tables(self) -> list[str]:
        """The names of all tables."""
        return list(self._manifest["tables"])

    def has_table(self, table: str) -> bool:
        """Return whether the table has been committed, even if it is empty."""
        return table in self._manifest["tables"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch of the input stream has already been committed."""
        return batch_id <= self._manifest["batch_id"]

    def partitions(self, table: str, min_writes: int = 1) -> set[str]:
        """Return the partition values, as strings, with rows from at least `min_writes` commits."""
        write_counts = Counter(map(_parse_partition_value, self._folders(table)))
        return {value for value, count in write_counts.items() if count >= min_writes}

    def partitions_in(self, df: DataFrame) -> list:
        """Return the distinct partition values in `df`, one per folder it would be written to."""
        return [row[0] for row in distinct_values(df, [self.partition_by]).collect()]

    def schema(self, table: str) -> StructType:
        """Return the merged schema of all writes to a table, or an empty schema if it does not exist."""
        if not self.has_table(table):
            return StructType()
        return StructType.fromJson(self._manifest["tables"][table]["schema"])

    def read(self, table: str, partitions: Collection | None = None) -> DataFrame:
        """Read a table, optionally pruned to `partitions`. Columns missing from a write are null."""
        if not self.has_table(table):
            raise LookupError(f"{self.path} has no table {table!r}")
        folders = self._folders(table)
        if partitions is not None:
            partition_values = _format_partition_values(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        root = f"{self.path}/{table}"
        schema = self.schema(table)
        paths = [f"{root}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", root)
        return select_drop(reader.parquet(*paths), keep=schema.names)

    def unused_folders(self, table: str) -> list[str]:
        """List the folders orphaned by partition overwrites and failed commits.

        They are safe to delete once there are no active writers or readers of an earlier version.
        """
        active_folders = set(self._folders(table))
        pattern = f"{self.path}/{table}/write=*/{{{self.partition_by}=*,_temporary}}"
        paths = find_paths(self.spark, pattern)
        return [
            path
            for path in paths
            if "/".join(path.split("/")[-2:]) not in active_folders
        ]

    def declare(self, schemas: Mapping[str, StructType]) -> None:
        """Create empty tables so they can be read before the first write. Existing tables are unchanged."""
        entries = {
            table: {"schema": schema.toNullable().jsonValue(), "folders": []}
            for table, schema in schemas.items()
            if not self.has_table(table)
        }
        if entries:
            self._publish(entries)

    def commit(
        self,
        rows: Mapping[str, DataFrame],
        replacing: Collection = (),
        batch_id: int | None = None,
    ) -> None:
        """Atomically append rows to the given tables, overwriting their partitions in `replacing`."""
        schemas = {
            table: _merge_schemas(self.schema(table), df.schema)
            for table, df in rows.items()
        }
        write_tasks = [partial(self._write, table, df) for table, df in rows.items()]
        replaced_partitions = _format_partition_values(replacing)
        entries = {}
        for table, new_folders in zip(rows, run_concurrently(self.spark, write_tasks)):
            retained_folders = [
                f
                for f in self._folders(table)
                if _parse_partition_value(f) not in replaced_partitions
            ]
            entries[table] = {
                "schema": schemas[table].jsonValue(),
                "folders": retained_folders + new_folders,
            }
        self._publish(entries, batch_id)

    def _write(self, table: str, rows: DataFrame) -> list[str]:
        write_dir = f"write={self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/{table}/{write_dir}"
        rows.write.parquet(folder, partitionBy=self.partition_by)
        names = list_names(self.spark, folder)
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _publish(
        self, entries: Mapping[str, dict], batch_id: int | None = None
    ) -> None:
        manifest = self._manifest | {"tables": self._manifest["tables"] | entries}
        if batch_id is not None:
            manifest["batch_id"] = batch_id
        publish_text(
            self.spark, self._manifest_file(self.version + 1), json.dumps(manifest)
        )
        self.version, self._manifest = self.version + 1, manifest

    def _manifest_file(self, version: int) -> str:
        return f"{self.path}/manifests/{version:08d}.json"

    def _folders(self, table: str) -> list[str]:
        return (
            self._manifest["tables"][table]["folders"] if self.has_table(table) else []
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._manifest_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _format_partition_values(partitions: Collection) -> set[str]:
    return {_NULL_FOLDER if value in (None, "") else str(value) for value in partitions}


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Existing columns must keep their exact name and type."""
    merged = StructType([*stored, *(f for f in incoming if f.name not in stored.names)])
    for field in incoming:
        if field.simpleString() != (stored_field := merged[field.name].simpleString()):
            raise TypeError(f"{field.simpleString()} is stored as {stored_field}")
    check_names(merged.names)
    return merged.toNullable()
