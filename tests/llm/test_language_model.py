import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatseat.llm import jobs
from flatseat.llm.language_model import fit_mixture, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    lower_words,
    make_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table_rows

END, BEGIN = object(), object()


def tokens(text) -> list:
    return [*lower_words(text), END]


def ngrams(text, order: int) -> list[tuple]:
    padded = [BEGIN] * (order - 1) + tokens(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


def build_reference_estimator(texts, vocab_size: int):
    """Return a function that maps a trigram to its bucket and probability estimates.

    The estimates are the uniform probability, then one per n-gram order with an observed context.
    """
    counts = Counter(
        gram for text in texts for n in (1, 2, 3) for gram in ngrams(text, n)
    )
    context_counts = Counter(gram[:-1] for gram in counts.elements())

    def estimate(trigram):
        supported_ngrams = [
            gram for n in (1, 2, 3) if context_counts[(gram := trigram[-n:])[:-1]]
        ]
        probabilities = [
            counts[gram] / context_counts[gram[:-1]] for gram in supported_ngrams
        ]
        return (
            len(supported_ngrams),
            context_counts[supported_ngrams[-1][:-1]].bit_length(),
        ), [1 / (vocab_size + 1), *probabilities]

    return estimate


def test_scores_match_brute_force_model(spark):
    rng = random.Random(0)

    def generate_markov_words():
        state = rng.randrange(40)
        return [
            f"w{(state := (state * 3 + rng.choice([1, 1, 2, 5])) % 40)}"
            for _ in range(30)
        ]

    texts = [
        " ".join(generate_markov_words() + generate_words(i, i % 2)) for i in range(400)
    ]
    docs_df = documents(spark, texts)
    held_out_ids = {
        i
        for (i,) in docs_df.filter(F.xxhash64("doc_id") % 4 == 0)
        .select("doc_id")
        .collect()
    }
    training_ids = range(40, 400)
    vocab_size = len({token for i in training_ids for token in tokens(texts[i])})
    estimate = build_reference_estimator(
        [texts[i] for i in training_ids if i not in held_out_ids], vocab_size
    )
    estimates_by_bucket = {}
    for i in held_out_ids.intersection(training_ids):
        for bucket, estimates in map(estimate, ngrams(texts[i], 3)):
            estimates_by_bucket.setdefault(bucket, []).append(estimates)
    weights = {
        b: fit_mixture(np.array(rows), np.ones(len(rows)))
        for b, rows in estimates_by_bucket.items()
    }

    def log_probability(bucket, estimates):
        nearest_bucket = min(
            weights, key=lambda b: (b[0] != bucket[0], abs(b[1] - bucket[1]), b)
        )
        return math.log10(weights[nearest_bucket] @ estimates)

    estimate = build_reference_estimator([texts[i] for i in training_ids], vocab_size)
    scored_df = score_documents(
        docs_df, F.col("doc_id") >= 40, deleted_one_in=4, shard_tokens=500
    )
    for i, row in by_id(scored_df).items():
        expected = sum(log_probability(*estimate(gram)) for gram in ngrams(texts[i], 3))
        assert row["score"] == pytest.approx(expected, rel=0.02)
        assert row["score"] > row["unigram_score"]


def test_scores_edge_case_texts_with_uniform_weights(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 50_000)),
        "two words and new ones",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "role", "score")
    rows_by_id = by_id(
        score_documents(docs_df, F.col("doc_id") < len(texts) - 1, deleted_one_in=2**40)
    )
    estimate = build_reference_estimator(
        texts[:-1], len({token for text in texts[:-1] for token in tokens(text)})
    )
    for i, text in enumerate(texts):
        expected = sum(
            math.log10(np.mean(estimate(gram)[1])) for gram in ngrams(text, 3)
        )
        assert rows_by_id[i]["score"] == pytest.approx(expected)


def test_scores_are_independent_of_block_size(spark):
    docs_df = documents(
        spark, [generate_words(i % 7, 20) + generate_words(i, 5) for i in range(60)]
    )
    large_block_scores, small_block_scores = (
        by_id(
            score_documents(
                docs_df, F.col("doc_id") >= 6, deleted_one_in=3, block_bytes=size
            )
        )
        for size in (1 << 20, 500)
    )
    assert small_block_scores == {
        i: pytest.approx(row) for i, row in large_block_scores.items()
    }


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    weights = fit_mixture(components, components @ [0.25, 0.75] * 1e6)
    assert weights == pytest.approx([0.25, 0.75], abs=1e-3)


def test_all_tokens_are_unknown_without_training_rows(spark):
    docs_df = make_docs_df(spark, [(1, "a b"), (1, "a b"), (None, None)])
    scored_df = score_documents(docs_df, F.lit(None).cast("boolean"))
    actual = collect_sorted_rows(scored_df, "doc_id", "n_tokens", "n_known", "score")
    assert actual == [(1, 3, 0, 0.0), (1, 3, 0, 0.0), (None, 1, 0, 0.0)]
    assert score_documents(docs_df.limit(0), F.lit(True)).isEmpty()


def test_job_counts_all_training_tokens(spark, sample_dir):
    tokens_by_id = {
        row["doc_id"]: tokens(row["text"])
        for row in table_rows(sample_dir, "documents")
    }
    held_out_ids = {i for i in tokens_by_id if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(
        token for i in tokens_by_id.keys() - held_out_ids for token in tokens_by_id[i]
    )
    total_tokens = counts.total()
    rows_by_id = by_id(jobs.language_model_scores(spark, sample_dir))
    for i, words in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[word] + 1) / (total_tokens + len(counts) + 1))
            for word in words
        )
        n_known = sum(word in counts for word in words)
        expected = [
            i,
            i in held_out_ids,
            len(words),
            n_known,
            total_tokens,
            pytest.approx(base_score),
        ]
        assert list(rows_by_id[i].values())[:6] == expected
    assert (
        sum(rows_by_id[i]["score"] - rows_by_id[i]["base_score"] for i in held_out_ids)
        > 0
    )
