"""Nearest-neighbour search by inner product, using randomly rotated one-bit codes.

The quantiser follows Gao and Long, "RaBitQ" (2024). A vector's direction from the centroid is
randomly rotated and only its sign bits are stored. Together with two correction factors, the bits
give an unbiased estimate of any inner product and an error bound. Exact inner products are computed
only for vectors whose upper bound reaches the current top-k scores.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flatseat.llm.arrays import (
    from_binary,
    is_run_start,
    local_indices,
    run_offsets,
    to_binary,
)
from flatseat.llm.frames import (
    Batches,
    as_id_column,
    prepare_session,
    with_computed_columns,
)
from flatseat.operators.columns import quoted
from flatseat.sources.workspace import stage

# Maximum number of elements in any of a task's intermediate matrices.
_MATRIX_CELLS = 1 << 21
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MATCH_SORT_KEYS = [
    ("query_id", "ascending"),
    ("score", "descending"),
    ("vec_id", "ascending"),
]


@dataclass(frozen=True)
class Quantiser:
    """A RaBitQ quantiser: the centroid and a rotation from vector space into code space."""

    centroid: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return packed sign bits, centroid distance and the cosine between code and direction."""
        rotated = (vectors - self.centroid) @ self.rotation
        radius = np.linalg.norm(rotated, axis=1)
        projection = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        alignment = np.divide(
            projection, radius, out=np.ones_like(radius), where=radius > 0
        )
        return np.packbits(rotated > 0, axis=1), radius, np.minimum(alignment, 1)

    def estimate(
        self,
        queries: np.ndarray,
        codes: np.ndarray,
        radius: np.ndarray,
        alignment: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the inner product and its maximum standard error for each query-code pair."""
        bits = self.rotation.shape[1]
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        code_products = (queries / query_norms @ self.rotation).astype(
            np.float32
        ) @ signs.T
        estimate = code_products * (radius / alignment / math.sqrt(bits))
        estimate *= query_norms
        estimate += (queries @ self.centroid)[:, None]
        return estimate, query_norms * (
            radius * np.sqrt((alignment**-2 - 1) / (bits - 1))
        )


@dataclass(frozen=True)
class VectorIndex:
    """A staged table of `id`, `vector`, `code`, `radius` and `alignment`, with its quantiser."""

    rows: DataFrame
    count: int
    quantiser: Quantiser


def build_index(
    vectors: DataFrame,
    *,
    bits: int = 512,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Quantise each valid vector to `bits` sign bits, using at least one bit per dimension.

    A row is skipped if its id or vector is null, if the vector is empty, is all zeros or contains a
    null or non-finite value, or if its dimension differs from the most common one.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    dimension_counts = valid_vectors.groupBy(
        F.size("vector").alias("dimension")
    ).count()
    dimension, count = dimension_counts.orderBy(
        F.desc("count"), "dimension"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dimension)

    centroid = np.zeros(dimension)
    for axis, mean in (
        valid_vectors.select(F.posexplode("vector")).groupBy("pos").avg("col").collect()
    ):
        centroid[axis] = mean
    bits = 8 * math.ceil(max(bits, dimension) / 8)
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dimension)))
    quantiser = Quantiser(centroid, (q * np.sign(np.diag(r))).T)

    encode = partial(
        _encode, quantiser=vectors.sparkSession.sparkContext.broadcast(quantiser)
    )
    schema = "code binary, radius double, alignment double"
    encoded = with_computed_columns(
        valid_vectors, encode, schema, vector=F.col("vector")
    )
    return VectorIndex(stage(encoded, "vector-index"), count, quantiser)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    error_bound: float = 3.0,
    shard_rows: int = 65_536,
    block_queries: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's top `k` indexed vectors by inner product, or all if there are fewer.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the exact inner product in double
    precision. Ties are broken by the smaller id. A vector is reranked if its estimate is within
    `error_bound` standard errors of the top-k threshold; at 3, a borderline neighbour is missed
    once in 700.

    Each query block is compared with each index shard in one task, which emits only its top `k` per
    query. Both sides are hash-partitioned by id, so duplicate vectors do not cause skew. Invalid
    queries are skipped by the same rules as indexed rows. Duplicate ids count once, with their
    highest score.
    """
    spark = queries.sparkSession
    prepare_session(spark)
    dimension = len(index.quantiser.centroid)
    queries = _filter_valid_vectors(queries, id_col, vector_col).filter(
        F.size("vector") == dimension
    )
    # Split even small inputs into about one tile per core.
    min_splits = math.ceil(math.sqrt(spark.sparkContext.defaultParallelism))
    n_shards = max(min_splits, math.ceil(index.count / shard_rows))
    n_blocks = max(min_splits, math.ceil(queries.count() / block_queries))
    quantiser = spark.sparkContext.broadcast(index.quantiser)

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        partitioned = df.withColumn(
            partition_col, F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")
        )
        replicated = partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(
            block, shard, quantiser.value, k, exclude_own_id, error_bound
        )

    matches = (
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_tile(index.rows, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        as_id_column(id_col).alias("id"), F.col(quoted(vector_col)).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _encode(batches: Batches, quantiser: Broadcast) -> Batches:
    for batch in filter(len, batches):
        codes, radius, alignment = quantiser.value.encode(_to_matrix(batch["vector"]))
        packed = to_binary(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])
        yield pa.record_batch(
            {"code": packed, "radius": radius, "alignment": alignment}
        )


def _search_tile(
    block: pa.Table,
    shard: pa.Table,
    quantiser: Quantiser,
    k: int,
    exclude_own_id: bool,
    error_bound: float,
) -> pa.Table:
    """Scan a shard in chunks, raising each query's score threshold as better matches are found."""
    results = [_MATCH_SCHEMA.empty_table()]
    chunks = _drop_excess_duplicates(shard, k + 1).combine_chunks().to_batches(8192)
    for queries in filter(
        len, block.combine_chunks().to_batches(_MATRIX_CELLS // 8192)
    ):
        matches = _MATCH_SCHEMA.empty_table()
        for chunk in filter(len, chunks):
            matches = _search_chunk(
                queries, chunk, matches, quantiser, k, exclude_own_id, error_bound
            )
        results.append(matches)
    return _top_k(pa.concat_tables(results), k)


def _drop_excess_duplicates(shard: pa.Table, max_copies: int) -> pa.Table:
    """Keep the `max_copies` smallest ids per distinct vector; the rest lose every tie-break."""
    if not len(shard):
        return shard
    vectors = _to_matrix(shard["vector"].combine_chunks())
    ids = shard["id"].to_numpy()
    vector_bytes = to_binary(
        vectors.ravel(), np.arange(len(ids) + 1) * vectors.shape[1]
    )
    vector_keys = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort((ids, vector_keys))
    order = order[is_run_start(vector_keys[order], ids[order])]
    return shard.take(
        order[local_indices(run_offsets(vector_keys[order])) < max_copies]
    )


def _search_chunk(
    queries: pa.RecordBatch,
    chunk: pa.RecordBatch,
    matches: pa.Table,
    quantiser: Quantiser,
    k: int,
    exclude_own_id: bool,
    error_bound: float,
) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    ids = chunk["id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"])
    vectors = _to_matrix(chunk["vector"])
    codes = from_binary(chunk["code"])[0].reshape(len(chunk), -1)
    corrections = chunk["radius"].to_numpy(), chunk["alignment"].to_numpy()
    estimate, std_error = quantiser.estimate(query_vectors, codes, *corrections)
    upper_bound = estimate + error_bound * std_error
    pending = (
        query_ids[:, None] != ids
        if exclude_own_id
        else np.ones(upper_bound.shape, bool)
    )

    def rerank(rows: np.ndarray, columns: np.ndarray) -> pa.Table:
        rows, columns = (indices[pending[rows, columns]] for indices in (rows, columns))
        pending[rows, columns] = False
        scores = _inner_products(query_vectors, rows, vectors, columns)
        scored_pairs = pa.table(
            [query_ids[rows], ids[columns], scores], schema=_MATCH_SCHEMA
        )
        return _top_k(pa.concat_tables([matches, scored_pairs]), k)

    if not len(matches) and len(ids) > k + 1:
        candidates = np.argpartition(upper_bound, -k - 1, axis=1)[:, -k - 1 :]
        matches = rerank(
            np.repeat(np.arange(len(query_vectors)), k + 1), candidates.ravel()
        )
    threshold = _kth_score(matches, query_ids, k)
    # Allow for floating-point rounding, which matters when a code has no quantisation error.
    return rerank(
        *np.nonzero(upper_bound >= (threshold - 1e-6 * np.abs(threshold))[:, None])
    )


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
):
    """Compute inner products of the given pairs, summing in order so equal vectors tie exactly."""
    scores = np.empty(len(rows))
    batch_size = max(1, (1 << 17) // left.shape[1])
    for start in range(0, len(rows), batch_size):
        terms = (
            left[rows[start : start + batch_size]]
            * right[columns[start : start + batch_size]]
        )
        scores[start : start + batch_size] = np.cumsum(terms, axis=1)[:, -1]
    return scores


def _top_k(matches: pa.Table, k: int) -> pa.Table:
    """Return the top `k` distinct vectors per query, sorted by query and then descending score."""
    pairs = matches.group_by(["query_id", "vec_id"], use_threads=False)
    max_scores = pairs.aggregate([("score", "max")]).rename_columns(
        {"score_max": "score"}
    )
    max_scores = max_scores.sort_by(_MATCH_SORT_KEYS)
    return max_scores.filter(
        local_indices(run_offsets(max_scores["query_id"].to_numpy())) < k
    )


def _kth_score(matches: pa.Table, query_ids: np.ndarray, k: int) -> np.ndarray:
    """Return each query's k-th highest score, or -inf if it has fewer than `k` matches."""
    kth_matches = matches.filter(
        local_indices(run_offsets(matches["query_id"].to_numpy())) == k - 1
    )
    thresholds = dict(
        zip(kth_matches["query_id"].to_pylist(), kth_matches["score"].to_pylist())
    )
    return np.array(
        [thresholds.get(query_id, -math.inf) for query_id in query_ids.tolist()]
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
