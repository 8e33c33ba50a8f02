"""Equi-joins that handle key skew on the left side.

Null keys never match. The right side is expected to have few rows per key, as in a parent or
lookup table.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.operators.columns import quoted, select_drop

JoinType = Literal["inner", "left", "left_anti"]

# Keys with more left rows than this are salted. Each bucket replicates the key's right rows.
ROWS_PER_SALT_BUCKET = 10_000
# Caps the number of salted keys: the bucket size is at least the left row count divided by this.
MAX_SALTED_KEYS = 100_000
# Maximum row count for broadcasting a lookup table.
MAX_BROADCAST_ROWS = 100_000
# Maximum Bloom filter size in 64-bit words. Four keys per word gives a 0.5% false positive rate.
MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their right rows to each bucket.

    Hot keys are detected by a pre-aggregated pass over the left keys. A left row's salt is derived
    from its input partition ID. This distributes even exact duplicates and, unlike a random salt,
    is deterministic across task retries.
    """
    if how not in get_args(JoinType):
        raise ValueError(f"only {get_args(JoinType)} joins can be salted, not {how!r}")
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    key_counts = left.groupBy(key_hash).count()
    min_bucket_size = key_counts.agg(F.sum("count") / MAX_SALTED_KEYS).scalar()
    required_buckets = F.ceil(
        F.col("count") / F.greatest(min_bucket_size, F.lit(rows_per_slice))
    )
    hot_keys = key_counts.select(
        "_key_hash", required_buckets.cast("int").alias("_slices")
    ).filter("_slices > 1")
    num_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return with_bucket_counts.withColumn("_slice", salt).drop(
            "_key_hash", "_slices"
        )

    salted_left = add_salt(left, F.pmod(F.spark_partition_id(), num_buckets))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return shuffle_join(salted_left, replicated_right, [*keys, "_slice"], how).drop(
        "_slice"
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join two potentially large tables that both have few rows per key.

    Spark's size estimates ignore the fan-out of exploded arrays, so the hint prevents it from
    broadcasting a side whose size is underestimated.
    """
    return left.join(right.hint("merge"), list(keys), how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow lookup table, broadcasting it if it has few rows and salting otherwise."""
    if lookup.offset(max_broadcast_rows).isEmpty():
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def broadcast_if_small(
    table: DataFrame, at_most: int | None = None, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a narrow table for broadcast if its row count, or the bound `at_most`, fits `max_rows`.

    Larger tables get a sort-merge join hint, so adaptive execution can split skewed partitions.
    """
    row_count = table.count() if at_most is None else at_most
    return F.broadcast(table) if row_count <= max_rows else table.hint("merge")


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Prefilter `rows` with a Bloom filter built from `keys`, without shuffling `rows`.

    Each key sets a few bits in one word, and only the words are broadcast. The filter size is
    capped, so excess keys add false positives but never false negatives. Equal values of different
    types may hash differently, so filtering is skipped unless the key types match on both sides.
    """
    if not set(keys.dtypes) <= set(rows.dtypes):
        return rows
    hash_bits = F.xxhash64(*map(quoted, keys.columns))
    mask = F.lit(0)
    for _ in range(_BITS_PER_KEY):
        bit_index = hash_bits.bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
        hash_bits = F.shiftrightunsigned(hash_bits, 6)
    word_index = hash_bits % min(key_count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    has_all_bits = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), has_all_bits, "left_semi")


def semi_join(
    rows: DataFrame, keys: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Return the rows with a match in `keys`, joining on all columns of `keys`.

    Small key sets are broadcast to avoid shuffling `rows`. For larger ones, a Bloom filter drops
    most unmatched rows before the shuffle.
    """
    key_count = keys.count() if at_most is None else at_most
    candidates = (
        rows
        if key_count <= MAX_BROADCAST_ROWS
        else apply_bloom_filter(rows, keys, key_count)
    )
    matched = candidates.join(
        broadcast_if_small(keys, key_count), keys.columns, "left_semi"
    )
    return select_drop(matched, keep=rows.columns)


def hash_semi_join(rows: DataFrame, keys: DataFrame, at_most: int) -> DataFrame:
    """Filter like `semi_join`, using a hash join for rows that are too wide to sort.

    `keys` should be distinct, which keeps each task's hash table small.
    """
    if at_most <= MAX_BROADCAST_ROWS:
        return semi_join(rows, keys, at_most)
    candidates = apply_bloom_filter(rows, keys, at_most)
    matched = candidates.join(keys.hint("shuffle_hash"), keys.columns, "left_semi")
    return select_drop(matched, keep=rows.columns)


def anti_join(
    rows: DataFrame, keys: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Return the rows with no match in `keys`, the complement of `semi_join`."""
    unmatched = rows.join(broadcast_if_small(keys, at_most), keys.columns, "left_anti")
    return select_drop(unmatched, keep=rows.columns)


def join_composite_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on a composite key, whose columns appear once in the result."""
    return salted_join(left, right, keys)


def join_left_mapped(
    left: DataFrame,
    right: DataFrame,
    key_mapping: Mapping[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Left join `columns` from `right`, using a {left key: right key} mapping of join keys."""
    join_keys = (
        F.col(right_key).alias(left_key) for left_key, right_key in key_mapping.items()
    )
    renamed_right = right.select(*join_keys, *columns)
    joined = salted_join(left, renamed_right, list(key_mapping), "left")
    return select_drop(joined, keep=[*left.columns, *columns])


def join_parent(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Add the parent's columns to each child row, dropping orphaned rows."""
    return salted_join(child, parent, [key])
