"""Near-duplicate detection with MinHash: LSH, two-stage verification and connected components."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatseat.llm.arrays import (
    mix,
    lengths_to_offsets,
    is_run_start,
    random_uint64,
    segmented_reduce,
    to_lists,
)
from flatseat.llm.frames import (
    Batches,
    broadcast_if_small,
    chunks,
    as_id_column,
    map_batches,
    as_text_column,
)
from flatseat.llm.set_links import find_similar_components
from flatseat.llm.text import shingle_hashes, word_hashes
from flatseat.operators.columns import quoted
from flatseat.sources.workspace import Scratch, stage

_SET_KEY = ["n_shingles", "hash_sum", "mixed_sum"]


@dataclass(frozen=True)
class MinHash:
    """Similarity and recall settings for near-duplicate detection.

    `miss_rate` is the false negative rate for a pair exactly at the threshold, and applies
    separately to LSH banding and to signature verification. It determines the number of hashes.
    `block_members` limits how many documents one task compares and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_hashes: int = 5
    miss_rate: float = 1e-6
    block_members: int = 1000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that keeps false negatives within `miss_rate`."""
        mismatch_prob = 1 - self.threshold**self.band_hashes
        return (
            math.ceil(math.log(self.miss_rate) / math.log(mismatch_prob))
            if mismatch_prob
            else 1
        )

    @property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_hashes

    @property
    def min_agreement(self) -> int:
        """The number of signature positions that must match, derived from `miss_rate`."""
        n, p = self.hashes, _to_fraction(self.threshold)
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(
            1,
            sum(tail_prob <= self.miss_rate for tail_prob in accumulate(binomial_pmf)),
        )


def near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents that are directly or transitively linked by similar shingle sets.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept` for
    each row. Shingles are ASCII case-insensitive and are compared as 64-bit hashes.

    Documents with identical shingle sets are deduplicated first. Those that share an LSH band and
    match in enough signature positions form *candidate clusters*. Only their texts are read again,
    to verify each link against the full shingle sets. The similarity threshold is inclusive.

    Text shorter than a shingle yields one shingle, and long text is not truncated. Rows with no
    words or a null id are never linked and are always kept. Duplicate rows are each returned. Links
    are keyed by id, so different texts that share an id merge their clusters.
    """
    texts = docs.select(
        as_id_column(id_col).alias("id"), as_text_column(text_col).alias("text")
    )
    schema = "id bigint, n_shingles bigint, hash_sum bigint, mixed_sum bigint, minima array<int>"
    with Scratch(docs.sparkSession, "minhash") as scratch:
        signatures = scratch.stage(
            map_batches(texts, partial(_compute_signatures, method=method), schema)
        )
        distinct_sets = scratch.stage(
            signatures.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
            .groupBy(*_SET_KEY)
            .agg(F.min("id").alias("id"), F.first("minima").alias("minima"))
        )
        candidate_clusters = _find_candidate_clusters(
            distinct_sets.select("id", "minima"), method, scratch
        )
        components = _verify_clusters(texts, candidate_clusters, method, scratch)

        set_components = distinct_sets.join(
            broadcast_if_small(components), "id", "left"
        ).select(*_SET_KEY, F.coalesce("component", "id").alias("component"))
        component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
        result = signatures.join(set_components.hint("merge"), _SET_KEY, "left").select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
        return stage(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    clusters = near_duplicates(docs, method, id_col, text_col)
    id_stats = (
        clusters.dropna()
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*"))
    )
    duplicate_ids = stage(
        id_stats.toDF("id", "kept", "rows").filter("NOT kept OR rows > 1"), "copies"
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs[quoted(id_col)] == ids.id, how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    ids_to_deduplicate = duplicate_ids.filter("kept")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(ids_to_deduplicate, "left_semi").dropDuplicates(
            [id_col, text_col]
        )
    )


def _find_candidate_clusters(
    signatures: DataFrame, method: MinHash, scratch: Scratch
) -> DataFrame:
    """Find connected components of pairs that share an LSH band and pass signature verification."""
    band = F.slice("minima", F.col("band") * method.band_hashes + 1, method.band_hashes)
    banded = signatures.withColumn(
        "band", F.explode(F.lit(list(range(method.bands))))
    ).select(F.xxhash64("band", band).alias("bucket"), "id")
    # Near duplicates collide in most bands. Key buckets by their members to verify each group once.
    shared_buckets = scratch.cache(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("group"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    candidates = (
        banded.join(broadcast_if_small(shared_buckets), "bucket")
        .select("group", "id")
        .distinct()
    )
    indexed_hashes = F.transform(
        "minima", lambda value, i: F.shiftleft(i.cast("bigint"), 32) + value
    )
    members = signatures.join(
        broadcast_if_small(scratch.cache(candidates)), "id"
    ).select("group", "id", indexed_hashes.alias("features"))
    signature_threshold = Fraction(
        method.min_agreement, 2 * method.hashes - method.min_agreement
    )
    return find_similar_components(
        members, signature_threshold, scratch, method.block_members
    )


def _verify_clusters(
    texts: DataFrame, candidate_clusters: DataFrame, method: MinHash, scratch: Scratch
) -> DataFrame:
    """Find connected components within each candidate cluster by comparing full shingle sets."""
    candidate_texts = texts.join(
        broadcast_if_small(candidate_clusters), "id"
    ).distinct()
    add_shingles = partial(_with_shingle_sets, width=method.shingle_words)
    members = map_batches(
        candidate_texts, add_shingles, "group bigint, id bigint, features array<bigint>"
    )
    return find_similar_components(
        members, _to_fraction(method.threshold), scratch, method.block_members
    )


def _compute_signatures(batches: Batches, method: MinHash) -> Batches:
    """Compute the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    multipliers, addends = random_uint64(2 * method.hashes, method.seed).reshape(2, -1)
    for batch in chunks(batches, "text", 384 << 10):
        shingles, offsets = _build_shingle_sets(batch["text"], method.shingle_words)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        keys = shingles >> np.uint64(32)
        hashed = np.empty_like(shingles)
        signatures = np.zeros((len(batch), method.hashes), np.uint64)
        # Multiply-add-shift hashing, which is strongly universal on 32-bit keys.
        for column, (multiplier, addend) in enumerate(zip(multipliers, addends)):
            np.multiply(keys, multiplier, out=hashed)
            hashed += addend
            signatures[non_empty_rows, column] = np.minimum.reduceat(
                hashed, offsets[non_empty_rows]
            )
        signatures = (
            (signatures.ravel() >> np.uint64(32)).astype(np.uint32).view(np.int32)
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": np.diff(offsets),
                "hash_sum": segmented_reduce(np.add, shingles, offsets).view(np.int64),
                "mixed_sum": segmented_reduce(np.add, mix(shingles), offsets).view(
                    np.int64
                ),
                "minima": to_lists(
                    signatures, np.arange(len(batch) + 1) * method.hashes
                ),
            }
        )


def _with_shingle_sets(batches: Batches, width: int) -> Batches:
    for batch in chunks(batches, "text", 1 << 20):
        shingles, offsets = _build_shingle_sets(batch["text"], width)
        features = to_lists(shingles.view(np.int64), offsets)
        yield pa.record_batch(
            {"group": batch["component"], "id": batch["id"], "features": features}
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = shingle_hashes(*word_hashes(texts), width)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = np.append(is_run_start(shingles), False)
    distinct_mask[offsets[:-1]] = True
    return shingles[distinct_mask[:-1]], lengths_to_offsets(distinct_mask[:-1])[offsets]


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10_000)
