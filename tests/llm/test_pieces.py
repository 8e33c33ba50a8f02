import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flatseat.llm import jobs
from flatseat.llm.arrays import random_uint64
from flatseat.llm.piece_lattice import PieceModel
from flatseat.llm.pieces import decode_pieces, sample_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_docs_df,
    generate_words,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table_rows

MODEL_NAME = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(MODEL_NAME))


@given(
    texts=st.lists(st.text() | st.text("ab ▁é語\n\r."), max_size=5),
    alpha=st.floats(0, 5),
)
@settings(deadline=None)
def test_arbitrary_text_round_trips_losslessly(model, texts, alpha):
    ids, offsets = model.sample(
        pa.array(texts, pa.string()), random_uint64(len(texts), 0), alpha
    )
    assert model.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.1), ("été à", 0.3), ("a  ab", 0.0)]
)
def test_sampled_segmentations_match_exact_distribution(model, text, alpha):
    valid_ids = np.flatnonzero(~np.isnan(model.log_probabilities)).tolist()
    id_by_piece = {model.pieces[i]: i for i in valid_ids}

    def enumerate_segmentations(remaining: bytes):
        prefixes = [
            remaining[:end]
            for end in range(1, len(remaining) + 1)
            if remaining[:end] in id_by_piece
        ]
        segmentations = [
            (id_by_piece[prefix], *tail)
            for prefix in prefixes
            for tail in enumerate_segmentations(remaining[len(prefix) :])
        ]
        return segmentations if remaining else [()]

    weights = {
        ids: math.exp(alpha * model.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(f" {text}".encode())
    }
    n_samples = 40_000
    ids, offsets = model.sample(
        pa.array([text] * n_samples), random_uint64(n_samples, 0), alpha
    )
    sample_counts = Counter(
        tuple(sample.tolist()) for sample in np.split(ids, offsets[1:-1])
    )
    assert len(sample_counts) > 5 and sample_counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        assert sample_counts[ids] / n_samples == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )


def test_sampling_is_deterministic_per_key_and_seed(spark, model):
    text = generate_words(0, 100)
    docs_df = make_docs_df(
        spark, [(1, text), (1, text), (2, text), (None, text), (3, "other")]
    )
    baseline = collect_sorted_rows(
        sample_pieces(docs_df.coalesce(1), model), "doc_id", "ids"
    )
    assert baseline == collect_sorted_rows(
        sample_pieces(docs_df.repartition(4), model), "doc_id", "ids"
    )
    assert baseline[0] == baseline[1] and baseline[0][1] != baseline[2][1]
    assert (
        baseline[0]
        != collect_sorted_rows(sample_pieces(docs_df, model, seed=1), "doc_id", "ids")[
            0
        ]
    )


def test_edge_case_and_long_texts_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "a▁b <s> <0x41>", " ".join(generate_words(0, 150_000))]
    encoded_df = sample_pieces(
        with_conflicting_columns(documents(spark, texts), "ids", "seed"), model
    )
    rows_by_id = by_id(decode_pieces(encoded_df, model))
    assert [rows_by_id[i]["decoded"] for i in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert rows_by_id[0]["ids"] == [] and rows_by_id[0]["seed"] == "theirs"
    assert all(row["lossless"] for row in rows_by_id.values())
    assert sample_pieces(documents(spark, []), model).isEmpty()


def test_invalid_ids_decode_without_error(spark, model):
    letter_id, invalid_byte_id = model.byte_ids[[ord("A"), 0xFF]].tolist()
    rows = [(None,), ([1, letter_id, None, -5, 10**6, 2],), ([invalid_byte_id],)]
    decoded_df = decode_pieces(spark.createDataFrame(rows, "ids array<int>"), model)
    assert collect_sorted_rows(decoded_df, "decoded") == [("",), ("A",), ("�",)]


def test_job_output_decodes_with_sentencepiece(spark, sample_dir):
    result_df = jobs.sampled_segmentations(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    decoder = SentencePieceProcessor(model_file=get_tokenizer_path(MODEL_NAME))
    rows_by_id = by_id(result_df)
    for document in table_rows(sample_dir, "documents"):
        assert decoder.decode(rows_by_id[document["doc_id"]]["ids"]) == document["text"]
