"""PII detection and masking using regexes and a skip-chain conditional random field (CRF)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatseat.functions.arrays import make_struct
from flatseat.llm.arrays import from_binary, parent_indices, run_offsets
from flatseat.llm.crf import Graph, SkipChainCRF, build_graph
from flatseat.llm.frames import (
    Batches,
    chunks,
    in_sample,
    as_text_column,
    with_computed_columns,
)
from flatseat.llm.pii_examples import Example, generate_synthetic_examples
from flatseat.llm.pii_patterns import Span, find_pattern_spans
from flatseat.llm.text import code_point_counter
from flatseat.operators.columns import quoted

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EXAMPLES_PER_STEP = 40


@dataclass(frozen=True)
class EntityTagger:
    """A trained CRF tagger. Label 0 marks non-entity tokens and label `i + 1` marks `kinds[i]`."""

    kinds: tuple[str, ...]
    field: SkipChainCRF

    @classmethod
    def fit(cls, examples: Iterable[Example], epochs: int = 4) -> "EntityTagger":
        """Train on fully annotated examples, which must fit in memory."""
        examples = list(examples)
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        batches = [
            _build_labelled_graph(examples[start : start + _EXAMPLES_PER_STEP], kinds)
            for start in range(0, len(examples), _EXAMPLES_PER_STEP)
        ]
        return cls(kinds, SkipChainCRF.fit(batches, len(kinds) + 1, epochs))

    def tag(self, texts: pa.Array, confidence: float) -> Iterator[tuple[int, Span]]:
        """Yield (row, span) for each run of same-kind entity tokens that meet `confidence`."""
        graph = build_graph(texts)
        marginals = self.field.marginals(graph)
        labels = np.zeros(len(graph.nodes), np.int64)
        confident_tokens = np.flatnonzero(marginals[0] <= 1 - confidence)
        labels[confident_tokens] = marginals[:, confident_tokens].argmax(axis=0)
        rows = parent_indices(graph.tokens.offsets)
        runs = run_offsets(rows, labels)
        first_tokens, last_tokens = (
            bounds[labels[runs[:-1]] > 0] for bounds in (runs[:-1], runs[1:] - 1)
        )
        starts, ends = _code_point_offsets(
            texts, graph, rows[first_tokens], first_tokens, last_tokens
        )
        for row, label, start, end in zip(
            rows[first_tokens], labels[first_tokens], starts, ends
        ):
            yield row, Span(self.kinds[label - 1], int(start), int(end))


def train_tagger(
    docs: DataFrame, *, examples: int = 3000, seed: int = 0, text_col: str = "text"
) -> EntityTagger:
    """Train a tagger for names, secrets and account numbers from an unlabelled corpus.

    Training uses `examples` synthetic texts containing fake entities. Each includes at most one
    corpus line of up to 300 characters as a negative example, so the tagger learns that ordinary
    corpus text is not PII. These lines are sampled by hash and are the only text collected to the
    driver. If labelled data is available, use `EntityTagger.fit` to cover more contexts.
    """
    text = as_text_column(text_col)
    short_lines = F.filter(
        F.split(text, "\n"), lambda line: F.length(line).between(1, 300)
    )
    ranked = F.transform(
        short_lines, lambda line: make_struct(rank=F.xxhash64(line), line=line)
    )
    sampled = docs.filter(in_sample(F.xxhash64(text), examples, docs.count()))
    lines = sampled.select(
        F.xxhash64(text).alias("rank"), F.array_min(ranked).line.alias("line")
    )
    rows = lines.distinct().orderBy("rank").limit(examples).collect()
    corpus_lines = list(dict.fromkeys(row.line for row in rows if row.line))
    return EntityTagger.fit(generate_synthetic_examples(corpus_lines, examples, seed))


def detect_pii(
    docs: DataFrame,
    tagger: EntityTagger,
    *,
    confidence: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add `pii_spans` and `masked_text` columns without a shuffle.

    Each span has a `kind` and `start` and `end` offsets in code points. Spans are sorted by start,
    then by `PATTERN_KINDS` order. All pattern matches are included, plus any tagger entities that
    do not overlap them. `masked_text` replaces each span, or run of overlapping spans, with
    `[KIND]`.

    Null or empty texts have no spans and are returned unchanged. Each text is a single CRF graph,
    so mentions are linked at any distance. Rows are processed independently, so duplicate rows get
    identical results.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    tagged = with_computed_columns(
        docs,
        partial(_detect_spans, tagger=broadcast_tagger, confidence=confidence),
        "pii_spans array<struct<kind: string, start: bigint, end: bigint>>, masked_text string",
        text=as_text_column(text_col),
    )
    return tagged.withColumn(
        "masked_text", F.coalesce("masked_text", F.col(quoted(text_col)))
    )


def _detect_spans(batches: Batches, tagger: Broadcast, confidence: float) -> Batches:
    """Yield batches of PII spans and masked text. Masked text is null for rows without spans."""
    for batch in chunks(batches, "text", 64 << 10):
        texts = batch["text"]
        spans = find_pattern_spans(texts)
        pattern_positions = {}
        for row, span in tagger.value.tag(texts, confidence):
            if row not in pattern_positions:
                pattern_positions[row] = {
                    pos for _, start, end in spans[row] for pos in range(start, end)
                }
            if pattern_positions[row].isdisjoint(range(span.start, span.end)):
                spans[row].append(span)
        masked = [None] * len(batch)
        for row, row_spans in enumerate(spans):
            if row_spans:
                row_spans.sort(key=lambda span: span.start)
                masked[row] = _mask_spans(texts[row].as_py(), row_spans)
        yield pa.record_batch(
            {
                "pii_spans": pa.array(spans, _SPANS_TYPE),
                "masked_text": pa.array(masked, pa.string()),
            }
        )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _build_labelled_graph(
    examples: list[Example], kinds: tuple[str, ...]
) -> tuple[Graph, np.ndarray]:
    texts = pa.array([text for text, _ in examples], pa.string())
    graph = build_graph(texts)
    rows = parent_indices(graph.tokens.offsets)
    tokens = np.arange(len(graph.nodes))
    starts, ends = _code_point_offsets(texts, graph, rows, tokens, tokens)
    labels = np.zeros(len(tokens), np.int64)
    for row, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            labels[(rows == row) & (starts < end) & (ends > start)] = (
                kinds.index(kind) + 1
            )
    return graph, labels


def _code_point_offsets(
    texts: pa.Array, graph: Graph, rows, first_tokens, last_tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each token range as code point offsets within its text."""
    data, offsets = from_binary(texts)
    to_code_points = code_point_counter(data)
    text_starts = to_code_points(offsets[rows])
    return (
        to_code_points(graph.tokens.starts[first_tokens]) - text_starts,
        to_code_points(graph.tokens.ends[last_tokens]) - text_starts,
    )
