"""Tests for PII detection and masking. All names, numbers and credentials are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatseat.llm import jobs
from flatseat.llm.crf import build_graph, propagate_beliefs
from flatseat.llm.pii import detect_pii, train_tagger
from flatseat.llm.pii_examples import generate_synthetic_examples
from flatseat.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "card":
        luhn_terms = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return (
            12 <= len(digits) <= 19
            and sum(d - 9 * (d > 9) for d in luhn_terms) % 10 == 0
        )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force_pii_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return train_tagger(jobs.read_table(spark, sample_dir, "documents"))


def extract_entities(tagger, text: str) -> list[str]:
    return [
        text[span.start : span.end] for _, span in tagger.tag(pa.array([text]), 0.8)
    ]


@given(
    st.lists(st.sampled_from([*"a@.+- (é٣05", "a.b", "1.2.", "256", "0000", "4242"]))
)
@settings(deadline=None, max_examples=500)
def test_pattern_spans_match_reference_regexes(parts):
    text = "".join(parts) * 3
    assert find_pattern_spans(pa.array([text])) == [brute_force_pii_spans(text)]


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    node_potentials = rng.uniform(0.1, 1, (2, 6))
    edge_potentials = rng.uniform(0.3, 1, (2, 2, 2))
    exact_marginals = np.zeros_like(node_potentials)
    for labels in map(np.array, itertools.product(range(2), repeat=6)):
        weight = (
            node_potentials[labels, range(6)].prod()
            * edge_potentials[0, labels[:-1], labels[1:]].prod()
        )
        exact_marginals[labels, range(6)] += (
            weight * edge_potentials[1, labels[0], labels[4]]
        )
    edges = ((slice(0, -1), slice(1, None)), (np.array([0]), np.array([4])))
    beliefs, _ = propagate_beliefs(node_potentials, edges, edge_potentials, sweeps=12)
    assert beliefs == pytest.approx(
        exact_marginals / exact_marginals.sum(axis=0), abs=1e-3
    )


def test_label_propagates_from_titled_mention_through_skip_edges(tagger):
    plain_text = (
        "Okonkwo came late. It rained in Paris all day. Later, Okonkwo left for Paris."
    )
    text_with_title = f"{plain_text} We spoke with Dr. Okonkwo about it."
    assert extract_entities(tagger, plain_text) == []
    assert extract_entities(tagger, text_with_title) == ["Okonkwo"] * 3

    graph = build_graph(pa.array([text_with_title]))
    no_edges = (np.empty(0, int),) * 2
    chain_marginals = tagger.field.marginals(
        graph._replace(edges=(graph.edges[0], no_edges, no_edges))
    )
    assert np.count_nonzero(chain_marginals[0] < 0.5) == 1
    assert [
        row
        for row, _ in tagger.tag(
            pa.array([plain_text, text_with_title, plain_text]), 0.8
        )
    ] == [1, 1, 1]


def test_label_propagates_to_repeated_and_similar_mentions(tagger):
    assert (
        len(
            extract_entities(
                tagger, "Mr. Zedrik called. " + "Then we saw Zedrik in town. " * 8
            )
        )
        == 9
    )
    assert extract_entities(
        tagger, "Frau Lindner kam zu spät, denn es war Lindners Tag."
    ) == [
        "Lindner",
        "Lindners",
    ]


@pytest.mark.parametrize("before, after", [(0, 39), (0, 600), (600, 0), (300, 300)])
def test_label_propagates_to_hundreds_of_mentions_from_any_position(
    tagger, before, after
):
    plain_text = "Then we saw Zedrik in town. "
    text_with_title = plain_text * before + "Mr. Zedrik called. " + plain_text * after
    assert extract_entities(tagger, text_with_title) == ["Zedrik"] * (
        before + 1 + after
    )
    assert extract_entities(tagger, plain_text * (before + after)) == []


def test_nearby_mentions_do_not_block_label_propagation(tagger):
    text = "Mr. Zedrik called. Then we saw Zedrik and Zedrik in town. Then we saw Zedrik in town."
    assert extract_entities(tagger, text) == ["Zedrik"] * 4


def test_precision_and_recall_on_held_out_examples(tagger):
    texts, spans = zip(*generate_synthetic_examples([], 300, seed=99))
    expected = {
        (row, span) for row, row_spans in enumerate(spans) for span in row_spans
    }
    predicted = set(tagger.tag(pa.array(texts), 0.8))
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_masking_handles_edge_case_long_and_duplicate_rows(spark, tagger):
    pii_text = "é😀 Dear Maria, use 4242 4242 4242 4242, +1.2.3.4 55555 or Maria.Lo@example.org."
    masked_text = "é😀 Dear [NAME], use [CARD], [PHONE] or [EMAIL]."
    filler = " ".join(generate_words(0, 30_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, pii_text),
        (20, pii_text),
        (None, pii_text),
    ]
    rows.append((21, f"Mr. Quillon wrote {filler} and so did Quillon."))
    result_df = detect_pii(
        with_conflicting_columns(make_docs_df(spark, rows), "pii_spans"), tagger
    )
    assert collect_sorted_rows(result_df, "doc_id", "masked_text") == [
        *enumerate(EDGE_CASE_TEXTS),
        (20, masked_text),
        (20, masked_text),
        (21, f"Mr. [NAME] wrote {filler} and so did [NAME]."),
        (None, masked_text),
    ]
    kinds = [span["kind"] for span in by_id(result_df)[20]["pii_spans"]]
    assert kinds == ["name", "card", "phone", "ip", "email"]


def test_training_on_empty_input_returns_usable_tagger(spark):
    empty_df = documents(spark, [])
    tagger = train_tagger(empty_df)
    assert extract_entities(tagger, 'Set token = "9f8e7d6c5b4a39281706f5e4" now.') == [
        "9f8e7d6c5b4a39281706f5e4"
    ]
    assert detect_pii(empty_df, tagger).isEmpty()


def test_job_reports_all_pattern_matches_and_ignores_plain_prose(spark, sample_dir):
    rows_by_id = by_id(jobs.personal_data_spans(spark, sample_dir))
    for document in table_rows(sample_dir, "documents"):
        row, text = rows_by_id[document["doc_id"]], document["text"]
        matches = sorted(brute_force_pii_spans(text), key=lambda span: span[1])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [m[0] for m in matches].count(kind)
            for kind in PII_PATTERNS
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9@]", text) or not row["spans"]
