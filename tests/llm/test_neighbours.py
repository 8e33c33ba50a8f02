import math

import numpy as np
import pytest

from flatseat.llm import jobs
from flatseat.llm.neighbours import build_index, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, table_rows


def embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<float>"
    ).coalesce(2)


def assert_recall(actual, vectors: np.ndarray, query_ids, k: int) -> None:
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -math.inf)
    expected = {
        (q, i)
        for q in query_ids
        for i in np.argsort(-dot_products[q], kind="stable")[:k]
    }
    assert len(actual) == len(expected)
    assert sum((q, i) in expected for q, _, i, _ in actual) >= 0.99 * len(expected)
    assert all(
        score == pytest.approx(dot_products[q, i], rel=1e-12)
        for q, _, i, score in actual
    )


def test_recall_on_clustered_vectors_with_varying_norms_across_shards(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 24))[rng.integers(12, size=1500)] + rng.normal(
        size=(1500, 24)
    )
    vectors = (
        ((vectors + 2) * rng.uniform(0.1, 5, (1500, 1)))
        .astype(np.float32)
        .astype(float)
    )
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, bits=128)
    neighbours_df = nearest_neighbours(
        index,
        embeddings_df.filter("vec_id < 60"),
        10,
        exclude_own_id=True,
        shard_rows=300,
        block_queries=15,
    )
    assert_recall(collect_sorted_rows(neighbours_df), vectors, range(60), 10)

    estimate, std_error = index.quantiser.estimate(
        vectors[:60], *index.quantiser.encode(vectors)
    )
    z_scores = (estimate - vectors[:60] @ vectors.T) / std_error
    assert abs(z_scores.mean()) < 0.1 and 0.7 < z_scores.std() < 1.1


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (3, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [1.0, 5.0]),
        (2, [1.0, 5.0]),
        (0, [1.0, -1.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, rows), "vector", "score", "code"
    )
    queries_df = embeddings_df.filter("vec_id >= 3")
    neighbours_df = nearest_neighbours(
        build_index(embeddings_df),
        queries_df.union(queries_df),
        20,
        exclude_own_id=True,
    )
    assert collect_sorted_rows(neighbours_df) == [
        (3, 1, 1, 2.0),
        (3, 2, 0, 1.0),
        (3, 3, 2, 1.0),
    ]


def test_identical_vectors_are_ranked_by_id(spark):
    embeddings_df = embeddings(spark, [(i, [0.3, 0.1, 0.7]) for i in range(300)] * 5)
    queries_df = embeddings_df.filter("vec_id = 1")
    neighbours_df = nearest_neighbours(
        build_index(embeddings_df), queries_df, 3, exclude_own_id=True
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    assert nearest_neighbours(build_index(empty_df), empty_df, 5).isEmpty()


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    actual = collect_sorted_rows(jobs.embedding_neighbours(spark, data_dir))
    assert_recall(actual, vectors, range(0, len(rows), 20), 20)
