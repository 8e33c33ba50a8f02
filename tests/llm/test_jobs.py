"""Tests for every corpus job, on edge-case tables through the CLI and on empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatseat.llm import jobs
from flatseat.llm.__main__ import main
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words

TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(generate_words(0, 20_000))]
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "size",
    "score",
    "kept",
    "held_out",
    "ids",
    "spans",
    "shard",
    "start",
)


def write_data_dir(data_dir, num_rows: int) -> str:
    ids = pa.array(range(len(TEXTS)))
    vectors = [
        [None, [], [float(i), None], [1.0, 2.0]][(i + 3) % 4] for i in range(len(TEXTS))
    ]
    tables = {
        "documents": {"doc_id": ids, "text": TEXTS},
        "labels": {
            "doc_id": ids,
            "toxic": [[0, 1, None][i % 3] for i in range(len(TEXTS))],
        },
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        extra_columns = dict.fromkeys(
            CONFLICTING_COLUMNS, pa.nulls(len(TEXTS), pa.string())
        )
        pq.write_table(
            pa.table(columns | extra_columns)[:num_rows], data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", jobs.JOBS)
def test_outputs_result_for_every_document_or_query(spark, tmp_path, job):
    output = tmp_path / "result"
    main(
        [
            job.__name__,
            "--data",
            write_data_dir(tmp_path, len(TEXTS)),
            "--output",
            str(output),
        ]
    )
    result = pq.read_table(output)
    expected_ids = [0, 20] if job is jobs.embedding_neighbours else range(len(TEXTS))
    assert set(result[0].to_pylist()) == set(expected_ids)
    assert {name for name in result.column_names if result[name].null_count} <= {
        "grown_shard"
    }


@pytest.mark.parametrize("job", jobs.JOBS)
def test_empty_input_returns_empty_result(plain_spark, tmp_path, job):
    assert job(plain_spark, write_data_dir(tmp_path, 0)).isEmpty()
