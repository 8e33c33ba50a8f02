"""Merge-on-read tables with one current version per key; write cost scales with the change size.

A newer version is appended, and the one it replaces gets a tombstone in the small `superseded`
table. Readers filter out those rows until `compact_store` rewrites their partitions. Stored keys
are filtered to the incoming keys during the scan, so a load does not shuffle historical data.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.functions.scalars import first_matching_label
from flatseat.operators.aggregates import dedupe_by_key
from flatseat.operators.joins import broadcast_if_small, semi_join, anti_join
from flatseat.sources.store import TableStore

SUPERSEDED = "superseded"
# The commit that wrote a row. Together with the key, it identifies a version.
COMMIT_NO = "commit_no"


def with_commit_no(store: TableStore, df: DataFrame) -> DataFrame:
    """Tag rows with the store's next commit number."""
    return df.withColumn(COMMIT_NO, F.lit(store.version + 1))


def read_current(
    store: TableStore, table: str, partitions: Collection | None = None
) -> DataFrame:
    """Read a table, or the given partitions, excluding superseded versions."""
    df = store.read(table, partitions)
    if COMMIT_NO not in df.columns or not store.partitions(SUPERSEDED):
        return df
    return anti_join(df, store.read(SUPERSEDED, partitions).drop(store.partition_by))


def compare_versions(
    store: TableStore, table: str, incoming: DataFrame, key: str, version: Column
) -> DataFrame:
    """Add the merge `action` to each incoming row: 'inserted', 'updated' or 'stale'.

    `incoming` is read several times. It must have one narrow row per key, with the columns that
    `version` needs. The result also includes the stored version's commit number and partition.
    """
    num_incoming = incoming.count()
    stored = store.read(table).select(
        key, version.alias("held"), COMMIT_NO, store.partition_by
    )
    matched_versions = semi_join(stored, incoming.select(key), num_incoming)
    latest_stored = dedupe_by_key(matched_versions, [key], [COMMIT_NO], last=True)
    action = first_matching_label(
        inserted=F.isnull("held"), updated=version > F.col("held"), stale=F.lit(True)
    )
    joined = incoming.join(broadcast_if_small(latest_stored, num_incoming), key, "left")
    return joined.withColumn("action", action).drop("held")


def superseded(store: TableStore, actions: DataFrame, key: str) -> dict[str, DataFrame]:
    """Build the tombstones that must be committed with the updates found by `compare_versions`."""
    updated = actions.filter(F.col("action") == "updated")
    tombstones = updated.select(key, COMMIT_NO, store.partition_by)
    return {SUPERSEDED: tombstones.hint("rebalance", store.partition_by)}


def replace_partitions(
    store: TableStore, tables: Mapping[str, DataFrame], partitions: Collection
) -> None:
    """Overwrite partitions and clear their tombstones. Pass all of the store's versioned tables."""
    empty_tombstones = (
        {SUPERSEDED: store.read(SUPERSEDED, [])} if store.has_table(SUPERSEDED) else {}
    )
    store.commit({**tables, **empty_tombstones}, replacing=partitions)


def compact_store(store: TableStore) -> None:
    """Rewrite partitions that contain superseded rows or files from multiple commits."""
    tables = [table for table in store.tables if table != SUPERSEDED]
    fragmented = (store.partitions(table, min_writes=2) for table in tables)
    if dirty_partitions := store.partitions(SUPERSEDED).union(*fragmented):
        current = {
            table: read_current(store, table, dirty_partitions).hint(
                "rebalance", store.partition_by
            )
            for table in tables
        }
        replace_partitions(store, current, dirty_partitions)
