"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimate of
each order. The mixture weights depend on the token's *bucket*: the longest context seen in
training and the log2 of its count. The weights are fitted by expectation-maximisation on a
held-out split of the training documents, which is excluded from the counts during fitting.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.llm.frames import as_id_column, as_text_column
from flatseat.llm.ngram_counts import (
    Block,
    DocumentRole,
    count_ngrams,
    build_token_blocks,
)
from flatseat.sources.workspace import Scratch, releasing_shuffles, stage

# Counts are below 2**64, and the quantised estimates of up to _MAX_ORDER orders fit in one bigint.
_LEVELS = 64
_MAX_ORDER = 8


@dataclass(frozen=True)
class _CorpusStats:
    """Totals for the documents covered by one count column of `count_ngrams`."""

    column: str
    docs: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    deleted_one_in: int = 10,
    block_bytes: int = 6 << 20,
    shard_tokens: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train an n-gram model on the rows where `is_training` is true and score every row.

    Returns `doc_id`; `n_tokens` (ASCII-lowercased words plus one end token); `n_known` (tokens seen
    in training); `train_tokens`; `unigram_score` (log10 probability under an add-one unigram
    model); `score` (log10 probability under the interpolated model); and its `perplexity`. All
    out-of-vocabulary words share one probability. The mixture weights are the only part of the
    model collected to the driver.

    The most frequent n-gram is aggregated from one partial count per `block_bytes` of text, or per
    input partition if partitions are smaller. Increase both sizes for corpora larger than a few
    terabytes; neither affects the scores.

    Null or empty text is scored as a single end token, and long text is not truncated. Duplicate
    rows are each counted and returned. With no training rows, every token is out of vocabulary and
    has probability 1.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
    is_held_out = F.pmod(F.xxhash64(as_id_column(id_col)), F.lit(deleted_one_in)) == 0
    train_role = F.when(is_held_out, DocumentRole.DELETED.value).otherwise(
        DocumentRole.RETAINED.value
    )
    role = (
        F.when(is_training, train_role)
        .otherwise(DocumentRole.UNSEEN.value)
        .alias("role")
    )
    texts = docs.select(
        as_id_column(id_col).alias("id"), role, as_text_column(text_col).alias("text")
    )

    spark = docs.sparkSession
    with Scratch(spark, "language-model") as scratch, releasing_shuffles(spark):
        blocks = scratch.stage(build_token_blocks(texts, block_bytes))
        totals = np.zeros((len(DocumentRole), 2), np.int64)
        for role_id, *sums in (
            blocks.groupBy("role").sum("n_docs", "n_tokens").collect()
        ):
            totals[role_id] = sums
        cores = spark.sparkContext.defaultParallelism
        n_shards = max(cores, math.ceil(totals[:, 1].sum() / shard_tokens))
        # Stage one order at a time so that shuffle storage holds only one order's keys at once.
        counts_by_order = [
            scratch.stage(count_ngrams(blocks, n + 1, n_shards)) for n in range(order)
        ]
        ngram_counts = reduce(DataFrame.union, counts_by_order)
        vocab_size = counts_by_order[0].agg(F.sum("distinct")).first()[0] or 0

        retained_stats = _CorpusStats(
            "retained", *totals[DocumentRole.RETAINED].tolist(), vocab_size
        )
        weights = _fit_weights(blocks, ngram_counts, retained_stats, order)
        train_totals = (
            totals[DocumentRole.RETAINED] + totals[DocumentRole.DELETED]
        ).tolist()
        train_stats = _CorpusStats("trained", *train_totals, vocab_size)

        def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
            role_blocks = (Block.read(block, i) for i in range(len(block)))
            return pa.concat_tables(
                _score_token_block(part, counts, train_stats, weights)
                for part in role_blocks
            )

        scores = _cogroup_by_block(blocks, ngram_counts.drop("retained")).applyInArrow(
            score_block,
            "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "unigram_score double, score double, perplexity double",
        )
        return stage(scores, "language-model-scores")


def fit_mixture(
    estimates: np.ndarray, event_counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Fit the mixture weights that maximise held-out likelihood, using expectation-maximisation.

    Row `i` of `estimates` holds each component's probability for an event observed
    `event_counts[i]` times. A pseudocount of 0.5 per component keeps every weight above zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(iterations):
        expected_counts = (
            weights * ((event_counts / (estimates @ weights)) @ estimates) + 0.5
        )
        weights = expected_counts / expected_counts.sum()
    return weights


def _fit_weights(
    blocks: DataFrame, ngram_counts: DataFrame, stats: _CorpusStats, order: int
) -> np.ndarray:
    """Fit weights per bucket. Empty buckets fall back to the nearest fitted one of equal depth."""
    prob_cols = [f"p{n}" for n in range(order + 1)]

    def count_events(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _held_out_counts(Block.read(block), counts, stats, prob_cols)

    def fit_bucket(cells: pa.Table) -> pa.Table:
        bucket = cells["bucket"][0].as_py()
        event_counts = cells["events"].to_numpy()
        sums = np.column_stack(
            [cells[name].to_numpy() for name in prob_cols[: bucket // _LEVELS + 1]]
        )
        return pa.table(
            {
                "bucket": [bucket],
                "mix": [fit_mixture(sums / event_counts[:, None], event_counts)],
            }
        )

    held_out = _cogroup_by_block(
        blocks.filter(F.col("role") == DocumentRole.DELETED.value),
        ngram_counts.filter(F.octet_length("retained") > 0).drop("trained"),
    )
    schema = "bucket bigint, cell bigint, events bigint" + "".join(
        f", {n} double" for n in prob_cols
    )
    fitted = dict(
        held_out.applyInArrow(count_events, schema)
        .groupBy("bucket", "cell")
        .agg(*(F.sum(name).alias(name) for name in ["events", *prob_cols]))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, mix array<double>")
        .collect()
    )
    weights = np.zeros(((order + 1) * _LEVELS, order + 1))
    for bucket, row in enumerate(weights):
        depth = bucket // _LEVELS
        same_depth_buckets = sorted(
            other for other in fitted if other // _LEVELS == depth
        )
        nearest = min(
            same_depth_buckets, key=lambda other: abs(other - bucket), default=None
        )
        row[: depth + 1] = fitted.get(nearest, 1 / (depth + 1))
    return weights


def _held_out_counts(
    block: Block, ngram_counts: pa.Table, stats: _CorpusStats, prob_cols: list[str]
) -> pa.Table:
    """Count a block's tokens, grouped by bucket and by their estimates quantised to powers of two.

    The number of groups (cells) does not grow with the corpus. Each also holds its estimate sums.
    """
    _, estimates, bucket = _compute_estimates(
        block, ngram_counts, stats, len(prob_cols) - 1
    )
    cell = bucket
    for estimate in estimates[1:]:
        cell = cell * _LEVELS + np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0)
    cells, first_idx, inverse_idx, event_counts = np.unique_all(cell)
    sums = {
        name: np.bincount(inverse_idx, estimate)
        for name, estimate in zip(prob_cols, estimates)
    }
    return pa.table(
        {"bucket": bucket[first_idx], "cell": cells, "events": event_counts, **sums}
    )


def _score_token_block(
    block: Block, ngram_counts: pa.Table, stats: _CorpusStats, weights: np.ndarray
) -> pa.Table:
    unigram_counts, estimates, bucket = _compute_estimates(
        block, ngram_counts, stats, weights.shape[1] - 1
    )
    interpolated_probs = sum(
        weight[bucket] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    unigram_probs = (unigram_counts + 1) / (stats.tokens + stats.vocabulary + 1)
    starts = block.offsets[:-1]
    lengths = np.diff(block.offsets)
    score = np.add.reduceat(np.log10(interpolated_probs), starts)
    return pa.table(
        {
            "doc_id": block.ids,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), stats.tokens),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": score,
            "perplexity": 10 ** (-score / lengths),
        }
    )


def _compute_estimates(
    block: Block, ngram_counts: pa.Table, stats: _CorpusStats, order: int
):
    """Return each token's unigram count, uniform and maximum-likelihood estimates, and bucket.

    Every word has a next token, so a context's count equals that of the n-gram one token earlier.
    """
    n_tokens = len(block.tokens)
    estimates = [np.full(n_tokens, 1 / (stats.vocabulary + 1))]
    context_counts = np.full(n_tokens, float(stats.tokens))
    bucket = np.zeros(n_tokens, np.int64)
    for n in range(1, order + 1):
        counts = block.counts(ngram_counts, n, stats.column)
        if n == 1:
            unigram_counts = counts
        estimates.append(
            np.minimum(counts, context_counts) / np.maximum(context_counts, 1)
        )
        bucket = np.where(
            context_counts > 0, n * _LEVELS + np.frexp(context_counts)[1] - 1, bucket
        )
        context_counts = block.previous(counts, stats.docs)
    return unigram_counts, estimates, bucket


def _cogroup_by_block(blocks: DataFrame, ngram_counts: DataFrame):
    return blocks.groupBy("block").cogroup(ngram_counts.groupBy("block"))
