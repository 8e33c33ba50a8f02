"""Range-partition records into shards of nearly equal size using sampled splitters."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatseat.llm.arrays import lengths_to_offsets
from flatseat.llm.frames import Batches, with_computed_columns
from flatseat.sources.workspace import Scratch

_INT64_MIN = -(2**63)
# Target a range size of one third of the limit, estimated from this many samples per range.
_RANGES_PER_LIMIT = 3
_SAMPLES_PER_RANGE = 12


@dataclass(frozen=True)
class _RangeStats:
    """Row count, total size and min/max sort key, with one element per range."""

    rows: np.ndarray
    size: np.ndarray
    first: np.ndarray
    last: np.ndarray


def assign_shards(
    records: DataFrame,
    shards: int,
    *,
    key: Column,
    tie: Column,
    size: Column,
    tolerance: float = 0.01,
    max_range_size: int = 1 << 30,
    seed: int = 0,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (contiguous within each shard) columns in key order.

    Records are sorted by the integer `key` and integer tiebreaker `tie`. A sample weighted by
    `size` provides splitters for ranges much smaller than a shard. Exact range sizes are then
    computed, and oversized ranges are resampled and split. Consecutive ranges form a shard, so no
    task has to sort more than `max_range_size`, and the records are shuffled once.

    Shard size deviates from the mean by at most the largest range, which is bounded by `tolerance`
    times the mean or by the largest record. Records sharing a key stay together unless they exceed
    that bound; a hot key is split by `tie`. The data collected to the driver scales with the number
    of ranges, not the number of records.

    Null keys and tiebreakers sort first, and sizes that are null or below 1 count as 1. Records
    with the same key and tiebreaker get adjacent slots in one shard. Small inputs may leave some
    shards empty.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    sort_cols = {
        name: F.coalesce(value.cast("bigint"), F.lit(_INT64_MIN))
        for name, value in (("key", key), ("tie", tie))
    }
    weight = F.greatest(size.cast("bigint"), F.lit(1)).alias("size")
    with Scratch(records.sparkSession, "sharding") as scratch:
        keys_df = scratch.stage(
            records.select(*(v.alias(n) for n, v in sort_cols.items()), weight)
        )
        total_size, max_record_size = keys_df.agg(F.sum("size"), F.max("size")).first()
        limit = min(tolerance * (total_size or 1) / shards, max_range_size)
        splitters, stats = _find_ranges(
            keys_df, limit, max(limit, max_record_size or 0), seed
        )

    midpoints = lengths_to_offsets(stats.size)[:-1] + stats.size / 2
    shard_ids = np.minimum(midpoints * shards // (total_size or 1), shards - 1).astype(
        np.int32
    )
    row_offsets = lengths_to_offsets(stats.rows)[:-1]
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    # Pack the row-numbering inputs into `slot` so no temporary column can collide with the input.
    assigned_df = with_computed_columns(
        records,
        partial(_place, plan=_broadcast(records, splitters, shard_ids, first_slot)),
        "shard int, slot struct<first: bigint, key: bigint, tie: bigint>",
        **sort_cols,
    )
    window = Window.partitionBy("shard", "slot.first").orderBy("slot.key", "slot.tie")
    return assigned_df.withColumn(
        "slot", F.col("slot.first") + F.row_number().over(window) - 1
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard.

    Each shard is written by multiple tasks, and each file is sorted by slot.
    """
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _find_ranges(keys_df: DataFrame, limit: float, hot_key_limit: float, seed: int):
    """Split the key space until no splittable range exceeds its size limit."""
    splitters = np.empty((0, 2), np.int64)
    while True:
        stats = _compute_range_stats(keys_df, splitters)
        multi_key = stats.first[:, 0] != stats.last[:, 0]
        multi_tie = stats.first[:, 1] != stats.last[:, 1]
        oversized = np.where(
            multi_key, stats.size > limit, multi_tie & (stats.size > hot_key_limit)
        )
        if not oversized.any():
            return splitters, stats
        step = limit / _RANGES_PER_LIMIT
        quantiles = _sample_quantiles(
            keys_df, splitters, oversized, step, seed + len(splitters)
        )
        # Also split at the last key to guarantee progress regardless of the sample.
        new_splitters = np.concatenate([quantiles, stats.last[oversized]])
        new_splitters[multi_key[_find_range_index(splitters, new_splitters)], 1] = (
            _INT64_MIN
        )
        splitters = np.unique(np.concatenate([splitters, new_splitters]), axis=0)


def _compute_range_stats(keys_df: DataFrame, splitters: np.ndarray) -> _RangeStats:
    num_ranges = len(splitters) + 1
    sort_key = F.struct("key", "tie")
    table = (
        _with_range_value(keys_df, splitters, np.arange(num_ranges))
        .groupBy("value")
        .agg(F.count("*"), F.sum("size"), F.min(sort_key), F.max(sort_key))
        .toArrow()
        .flatten()
    )
    stats = np.zeros((num_ranges, 6), np.int64)
    stats[table["value"].to_numpy()] = np.column_stack(
        [c.to_numpy() for c in table.columns[1:]]
    )
    return _RangeStats(stats[:, 0], stats[:, 1], stats[:, 2:4], stats[:, 4:6])


def _sample_quantiles(
    keys_df: DataFrame,
    splitters: np.ndarray,
    range_mask: np.ndarray,
    step: float,
    seed: int,
) -> np.ndarray:
    """Return sort keys that split the selected ranges into parts of estimated size `step`."""
    sample_interval = step / _SAMPLES_PER_RANGE
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "tie"), 11) / 2**53
    )
    sampled_df = keys_df.filter(uniform_hash * sample_interval < F.col("size"))
    sample = (
        _with_range_value(sampled_df, splitters, range_mask.astype(np.int64))
        .filter(F.col("value") == 1)
        .groupBy("key", "tie")
        .agg(F.sum(F.greatest("size", F.lit(sample_interval))).alias("stands_for"))
        .toArrow()
        .sort_by([("key", "ascending"), ("tie", "ascending")])
    )
    quantile = np.cumsum(sample["stands_for"].to_numpy()) // step
    return _to_sort_keys(sample)[1:][np.diff(quantile, prepend=0)[:-1] > 0]


def _with_range_value(
    df: DataFrame, splitters: np.ndarray, values: np.ndarray
) -> DataFrame:
    lookup_fn = partial(_lookup_range_values, plan=_broadcast(df, splitters, values))
    return with_computed_columns(
        df, lookup_fn, "value bigint", key=F.col("key"), tie=F.col("tie")
    )


def _lookup_range_values(batches: Batches, plan: Broadcast) -> Batches:
    for batch in batches:
        splitters, values = plan.value
        yield pa.record_batch(
            {"value": values[_find_range_index(splitters, _to_sort_keys(batch))]}
        )


def _place(batches: Batches, plan: Broadcast) -> Batches:
    for batch in batches:
        splitters, shard_ids, first_slot = plan.value
        idx = _find_range_index(splitters, _to_sort_keys(batch))
        slot = pa.record_batch(
            {"first": first_slot[idx], "key": batch["key"], "tie": batch["tie"]}
        )
        yield pa.record_batch({"shard": shard_ids[idx], "slot": slot.to_struct_array()})


def _find_range_index(splitters: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    """Return the number of splitters less than or equal to each (key, tie) pair."""

    def to_sortable_bytes(pairs: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(pairs ^ _INT64_MIN, ">i8").view("S16").ravel()

    return np.searchsorted(
        to_sortable_bytes(splitters), to_sortable_bytes(sort_keys), side="right"
    )


def _to_sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows["key"].to_numpy(), rows["tie"].to_numpy()])


def _broadcast(df: DataFrame, *range_arrays: np.ndarray) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(range_arrays)
