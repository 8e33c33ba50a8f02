"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). Each n-gram's feature value is
its log-count ratio between the classes, so regularization shrinks the n-grams that naive Bayes
considers neutral and has little effect on the discriminative ones.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flatseat.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    lengths_to_offsets,
    is_run_start,
    to_binary,
    to_lists,
)
from flatseat.llm.frames import (
    Batches,
    chunks,
    as_id_column,
    in_sample,
    map_batches,
    as_text_column,
    with_computed_columns,
)
from flatseat.operators.columns import quoted
from flatseat.sources.workspace import Scratch

_BUCKET_BITS = 22
_NUM_BUCKET_BLOCKS = 64
_CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class ToxicityTraining:
    """Hyperparameters for `train_toxicity`."""

    # N-grams span at most one word and its surrounding spaces, ignoring case and punctuation.
    ngram_lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8, 9, 10)
    # Larger labelled datasets are downsampled to this size by id hash.
    max_rows: int = 50_000
    # Keep the top features by G statistic against the label; each must reach `min_evidence`.
    max_features: int = 65_536
    min_evidence: float = 15.0
    smoothing: float = 1.0
    # L2 regularization strength, relative to the summed loss.
    penalty: float = 1.0
    iterations: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Hash buckets of the selected n-grams and the log-odds weight each adds when present."""

    ngram_lengths: tuple[int, ...]
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTraining = ToxicityTraining(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full text of the labelled documents; a label above 0 means toxic.

    Null labels and labels with no matching document are ignored. Texts are deduplicated and count
    as toxic if any of their labels is toxic. If a class is missing or no n-gram is significant, the
    model predicts the smoothed toxic rate for every text, which is 0.5 if nothing is labelled.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = _sample_training_examples(
            docs, labels, config.max_rows, id_col, text_col, label_col
        )
        examples = scratch.stage(sample)
        num_examples, num_toxic = examples.agg(
            F.count("*"), F.count_if("toxic")
        ).first()
        buckets, ratios = _log_count_ratios(
            examples, num_examples - num_toxic, num_toxic, config
        )
        if not len(buckets):
            odds = (num_toxic + 1) / (num_examples - num_toxic + 1)
            return ToxicityModel(config.ngram_lengths, buckets, ratios, math.log(odds))

        ratio_model = _broadcast(
            docs, ToxicityModel(config.ngram_lengths, buckets, ratios, 0.0)
        )
        schema = StructType().add("label", "double").add("features", VectorUDT())
        vectors = scratch.stage(
            map_batches(
                examples, partial(_vectorize_examples, model=ratio_model), schema
            )
        )
        lr_model = LogisticRegression(
            regParam=config.penalty / num_examples,
            maxIter=config.iterations,
            standardization=False,
        ).fit(vectors)
    weights = ratios * lr_model.coefficients.toArray()
    return ToxicityModel(config.ngram_lengths, buckets, weights, lr_model.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity`, the probability that the text is toxic, without a shuffle.

    The score depends only on the row's full text. Null or empty text scores the same as text
    with no known n-grams.
    """
    score_fn = partial(_score_batches, model=_broadcast(docs, model))
    return with_computed_columns(
        docs, score_fn, "toxicity double", text=as_text_column(text_col)
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    is_toxic = F.col(quoted(label_col)).cast("double") > 0
    valid_labels = labels.select(
        as_id_column(id_col).alias("id"), is_toxic.alias("toxic")
    ).dropna()
    candidates = valid_labels.where(
        in_sample(F.xxhash64("id"), max_rows, valid_labels.count())
    ).distinct()
    sample = candidates.orderBy(F.xxhash64("id"), F.desc("toxic")).limit(max_rows)
    texts = docs.select(
        as_id_column(id_col).alias("id"), as_text_column(text_col).alias("text")
    )
    return (
        texts.join(F.broadcast(sample), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _log_count_ratios(
    examples: DataFrame, num_clean: int, num_toxic: int, config: ToxicityTraining
):
    """Return the most discriminative buckets, sorted by bucket, and their naive Bayes ratios."""
    if not (num_clean and num_toxic):
        return np.empty(0, np.int64), np.empty(0)
    count_fn = partial(_count_documents, lengths=config.ngram_lengths)

    def select_buckets(block: pa.Table) -> pa.Table:
        return _select_significant_buckets(
            block, np.array([num_clean, num_toxic]), config.min_evidence
        )

    selected = (
        map_batches(examples, count_fn, "slab bigint, counts binary")
        .groupBy("slab")
        .applyInArrow(
            select_buckets, "bucket bigint, clean bigint, toxic bigint, evidence double"
        )
        .orderBy(F.desc("evidence"), "bucket")
        .limit(config.max_features)
        .toArrow()
        .sort_by("bucket")
    )
    # Split the pseudo-count in proportion to class size so an unseen n-gram has a log ratio of 0.
    prior = 2 * config.smoothing / (num_clean + num_toxic)
    toxic_freq = selected["toxic"].to_numpy() / num_toxic
    clean_freq = selected["clean"].to_numpy() / num_clean
    return selected["bucket"].to_numpy(), np.log(
        (toxic_freq + prior) / (clean_freq + prior)
    )


def _count_documents(batches: Batches, lengths: tuple[int, ...]) -> Batches:
    """Yield a task's per-class document frequency for each bucket, in dense blocks of buckets."""
    counts = None
    for batch in chunks(batches, "text", _CHUNK_BYTES):
        counts = np.zeros(2 << _BUCKET_BITS, np.int32) if counts is None else counts
        rows, buckets = _distinct_pairs(_hash_ngrams(batch["text"], lengths))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        np.add.at(counts, 2 * buckets + is_toxic[rows], np.int32(1))
    if counts is not None:
        blocks = to_binary(
            counts,
            np.arange(_NUM_BUCKET_BLOCKS + 1) * (len(counts) // _NUM_BUCKET_BLOCKS),
        )
        yield from pa.table(
            {"slab": np.arange(_NUM_BUCKET_BLOCKS), "counts": blocks}
        ).to_batches(1)


def _select_significant_buckets(
    block: pa.Table, class_sizes: np.ndarray, min_g_stat: float
) -> pa.Table:
    """Sum the per-task counts for one block and keep the buckets that pass the G-test."""
    doc_counts = sum(
        from_binary(chunk, np.int32)[0]
        .reshape(len(chunk), -1, 2)
        .sum(axis=0, dtype=np.int64)
        for chunk in block["counts"].chunks
    )
    g_stats = np.zeros(len(doc_counts))
    for observed in (doc_counts, class_sizes - doc_counts):
        expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
        ratio = np.divide(
            observed, expected, out=np.ones_like(expected), where=observed > 0
        )
        g_stats += 2 * (observed * np.log(ratio)).sum(axis=1)
    significant_idx = np.flatnonzero(g_stats >= min_g_stat)
    return pa.table(
        {
            "bucket": block["slab"][0].as_py() * len(doc_counts) + significant_idx,
            "clean": doc_counts[significant_idx, 0],
            "toxic": doc_counts[significant_idx, 1],
            "evidence": g_stats[significant_idx],
        }
    )


def _vectorize_examples(batches: Batches, model: Broadcast) -> Batches:
    """Convert each example to a label and a sparse MLlib vector of log-count ratios."""
    ratios = model.value.weights
    fields = list(to_arrow_type(VectorUDT()))
    for batch, rows, features in _extract_features(batches, model.value):
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        arrays = (
            pa.array(np.zeros(len(batch))),
            pa.array(np.full(len(batch), len(ratios))),
            to_lists(features, offsets),
            to_lists(ratios[features], offsets),
        )
        typed_arrays = [array.cast(field.type) for array, field in zip(arrays, fields)]
        vectors = pa.StructArray.from_arrays(typed_arrays, fields=fields)
        yield pa.record_batch(
            {"label": batch["toxic"].cast(pa.float64()), "features": vectors}
        )


def _score_batches(batches: Batches, model: Broadcast) -> Batches:
    for batch, rows, features in _extract_features(batches, model.value):
        sums = np.bincount(rows, model.value.weights[features], len(batch))
        yield pa.record_batch(
            {"toxicity": (1 + np.tanh((sums + model.value.intercept) / 2)) / 2}
        )


def _extract_features(batches: Batches, model: ToxicityModel):
    """Yield each input chunk with its sorted (row, feature) index pairs."""
    is_feature = np.zeros(1 << _BUCKET_BITS, bool)
    is_feature[model.buckets] = True
    for batch in chunks(batches, "text", _CHUNK_BYTES):
        rows, buckets = _distinct_pairs(
            (rows[known_idx], buckets[known_idx])
            for rows, buckets in _hash_ngrams(batch["text"], model.ngram_lengths)
            for known_idx in [np.flatnonzero(is_feature[buckets])]
        )
        yield batch, rows, np.searchsorted(model.buckets, buckets)


def _hash_ngrams(
    texts: pa.Array, lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the row index and hash bucket of every n-gram."""
    texts = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    code_points = np.where(
        _letter_lookup_table()[np.minimum(code_points, 0xFFFF)], code_points, 0
    )
    end_idx = np.flatnonzero(code_points[:-1] | code_points[1:]) + 1
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in texts]
    )[end_idx]
    hashes = (code_points[end_idx - 1] + np.uint64(1)) * GOLDEN_RATIO_64
    for length in range(2, max(lengths) + 1):
        next_chars = code_points[end_idx]
        hashes ^= hashes >> np.uint64(32)
        hashes += next_chars
        hashes *= GOLDEN_RATIO_64
        if length in lengths:
            yield rows, (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        active_idx = np.flatnonzero(next_chars != 0)
        end_idx = end_idx[active_idx] + 1
        rows = rows[active_idx]
        hashes = hashes[active_idx]


def _distinct_pairs(parts: Iterator[tuple[np.ndarray, np.ndarray]]):
    pairs = [rows.astype(np.int64) << _BUCKET_BITS | buckets for rows, buckets in parts]
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[is_run_start(pairs)]
    return pairs >> _BUCKET_BITS, pairs & (1 << _BUCKET_BITS) - 1


@cache
def _letter_lookup_table() -> np.ndarray:
    """Return a word-character mask by code point. The last entry covers all higher code points."""
    is_word_char = [
        unicodedata.category(chr(code))[0] in "LMN" for code in range(0xFFFF)
    ]
    return np.array([*is_word_char, True])


def _broadcast(df: DataFrame, model: ToxicityModel) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(model)
