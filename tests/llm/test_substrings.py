import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatseat.llm import crowded_windows, jobs
from flatseat.llm.arrays import lengths_to_offsets
from flatseat.llm.compact_windows import build_compact_windows, covered, overlap_mask
from flatseat.llm.passage_search import matching
from flatseat.llm.substrings import (
    PassageSearch,
    remove_repeated_passages,
    repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    by_id,
    documents,
    replace_words,
    lower_words,
    make_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table_rows


def get_ngrams(words: list[str], length: int) -> list[tuple]:
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def assert_sound_and_complete(texts: dict, results: dict) -> None:
    """Assert that removed spans repeat earlier text and no two documents still share a 50-gram."""
    seen_shingles, seen_ngram_hashes = set(), set()
    for doc_id, text in sorted(texts.items()):
        text, spans = text or "", results[doc_id]["removed"]
        for span in spans:
            shingles = get_ngrams(lower_words(text[span["start"] : span["end"]]), 5)
            assert len(shingles) >= 46 and span["source"] < doc_id
            assert sum(shingle in seen_shingles for shingle in shingles) >= 0.8 * len(
                shingles
            )
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        remaining = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        assert WORD.findall(results[doc_id]["clean_text"]) == WORD.findall(
            " ".join(remaining)
        )
        assert spans or results[doc_id]["clean_text"] == text
        hashes = {
            hash(ngram)
            for part in remaining
            for ngram in get_ngrams(lower_words(part), 50)
        }
        assert hashes.isdisjoint(seen_ngram_hashes)
        seen_ngram_hashes |= hashes
        seen_shingles.update(get_ngrams(lower_words(text), 5))


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=4), st.integers(1, 6)
)
@settings(deadline=None)
def test_each_long_subsequence_maps_to_one_window_centered_on_its_minimum(
    sequences, length
):
    hashes = np.array(sum(sequences, []), np.uint64) << np.uint64(32)
    windows = build_compact_windows(
        hashes, lengths_to_offsets([len(s) for s in sequences]), length
    )
    for row, values in enumerate(sequences):
        for start in range(len(values)):
            for end in range(start + length, len(values) + 1):
                centers = [
                    center
                    for window_row, left, center, right in zip(*windows)
                    if window_row == row and left <= start <= center < end <= right
                ]
                assert [values[center] for center in centers] == [
                    min(values[start:end])
                ]


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6))), st.integers(1, 3))
def test_interval_join_finds_points_meeting_min_coverage(intervals, min_depth):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    points = np.arange(30)
    depth = ((starts <= points[:, None]) & (points[:, None] < starts + lengths)).sum(
        axis=1
    )
    mask = overlap_mask(
        points, points + 1, covered(starts, starts + lengths, min_depth)
    )
    assert mask.tolist() == (depth >= min_depth).tolist()


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = generate_words("passage", 160)
    unique = [generate_words(seed, 30) for seed in range(12)]
    texts = [
        unique[0] + passage + unique[1],
        unique[2] + [word.upper() for word in passage[:50]] + unique[3],
        unique[4] + passage[:49] + unique[5],
        unique[6] + replace_words(passage, [52, 105]) + unique[7],
        replace_words(passage, range(0, 160, 8)),
        unique[0] + passage + unique[1],
        f"é {unique[8][0]} {' '.join(passage[:60])}\nnext line {' '.join(passage[100:])}\n",
        (unique[9] + unique[10]) * 3,
        generate_words("long", 40_000) + passage,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "source", "removed", "cuts"
    )
    results = by_id(remove_repeated_passages(docs))
    assert [results[i]["n_removed_words"] for i in range(9)] == [
        0,
        50,
        0,
        160,
        0,
        220,
        120,
        0,
        160,
    ]
    assert results[1]["clean_text"] == " ".join(unique[2] + unique[3])
    assert results[5]["clean_text"] == ""
    assert results[6]["clean_text"] == f"é {unique[8][0]}\nnext line"
    assert results[1]["source"] == results[1]["cuts"] == "theirs"
    assert_sound_and_complete({i: row["text"] for i, row in results.items()}, results)


def test_detects_duplicate_passage_composed_of_earlier_fragments(spark):
    passage = generate_words(0, 70)
    fragments = [
        generate_words(i + 1, 60) + passage[i : i + 20] for i in range(0, 60, 10)
    ]
    texts = [
        *fragments,
        generate_words("a", 9) + passage,
        passage + generate_words("b", 9),
    ]
    results = by_id(remove_repeated_passages(documents(spark, texts)))
    assert [results[i]["n_removed_words"] for i in range(8)] == [0] * 7 + [70]


def find_near_duplicate_words(texts: list[list[str]]) -> set[tuple[int, int]]:
    """Brute-force the (doc_id, word position) pairs in 50-grams similar to an earlier text's."""
    seen_windows, positions = [], set()
    for doc_id, text in enumerate(texts):
        windows = get_ngrams([hash(shingle) for shingle in get_ngrams(text, 5)], 46)
        for start, window in enumerate(windows):
            sources = (
                other
                for other in seen_windows
                if window[0] in other and window[-1] in other
            )
            if any(
                len(other & set(window)) >= 0.8 * len(other | set(window))
                for other in sources
            ):
                positions.update((doc_id, pos) for pos in range(start, start + 50))
        seen_windows += map(set, windows)
    return positions


@pytest.mark.parametrize("options", [{}, {"tile_members": 1}])
def test_detects_edited_passage_despite_earlier_fragments_and_variants(spark, options):
    texts, expected = [], set()
    for seed in range(100):
        # Synthetic data: excerpts and low-similarity variants, then the passage and edited copies.
        passage = generate_words(seed, 70)
        group = [
            generate_words(f"{seed} {i}", 45) + passage[i : i + 20] for i in (10, 40)
        ]
        group += [replace_words(passage, range(i, 70, 18), "loose") for i in (3, 12)]
        group += [
            passage,
            replace_words(passage, [25 + seed % 20]),
            replace_words(passage, [8, 61]),
        ]
        expected |= {
            (len(texts) + doc_id, pos)
            for doc_id, pos in find_near_duplicate_words(group)
        }
        texts += group
    matches = repeated_passages(
        documents(spark, texts), PassageSearch(**options)
    ).collect()
    actual = {(row.doc_id, pos) for row in matches for pos in range(row.start, row.end)}
    assert (len(actual & expected), len(actual - expected)) == (len(expected), 0)


def make_near_duplicate_tile(
    copies: int, search: PassageSearch, vocab_size: int = 5000
) -> pa.RecordBatch:
    """Build a synthetic tile of edited copies of one window, each as both query and candidate."""
    rng, members = np.random.default_rng(copies), []
    original = rng.integers(
        1, vocab_size, search.min_words + search.min_shingles - 1, np.uint16
    )
    for doc_id in range(copies):
        edits = rng.choice(
            len(original), min(doc_id % 7, search.min_shingles - 1), replace=False
        )
        codes = original.copy()
        codes[edits[::2]] = 0
        codes = np.delete(codes, edits[1::2])
        window = {"tile": 0, "id": doc_id, "start": 3, "end": 3 + len(codes)}
        for uncut_mask in (
            None,
            (rng.random(len(codes)) < rng.choice([0.03, 1])).tobytes(),
        ):
            members.append(window | {"excerpt": codes.tobytes(), "uncut": uncut_mask})
    return pa.RecordBatch.from_pylist(members)


@pytest.mark.parametrize("copies", [100, 500])
def test_near_duplicate_comparisons_scale_linearly_with_tile_size(monkeypatch, copies):
    search, comparison_counts = PassageSearch(), []

    def matching_spy(codes, start, *args):
        comparison_counts.append(len(start))
        return matching(codes, start, *args)

    monkeypatch.setattr(crowded_windows, "matching", matching_spy)
    assert list(
        crowded_windows._match_tiles([make_near_duplicate_tile(copies, search)], search)
    )
    assert sum(comparison_counts) < 5 * copies


@pytest.mark.parametrize("copies, vocabulary", [(64, 5000), (200, 5000), (65, 3)])
@pytest.mark.parametrize(
    "options",
    [{}, {"threshold": 0.3}, {"threshold": 1}, {"min_words": 8, "shingle_words": 1}],
)
def test_tile_prefilter_does_not_change_matches(copies, vocabulary, options):
    search = PassageSearch(**options)
    tile = make_near_duplicate_tile(copies, search, vocabulary)

    def find_passages(prefilter: bool) -> list[tuple]:
        batches = crowded_windows._match_windows(tile, search, prefilter)
        return sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )

    assert find_passages(prefilter=True) == find_passages(prefilter=False) != []


def test_hash_count_is_derived_from_threshold_and_miss_rate():
    assert [
        PassageSearch(threshold=threshold).hashes for threshold in (0.5, 0.8, 1)
    ] == [20, 9, 1]
    assert PassageSearch(miss_rate=0.01).hashes == 3


def test_duplicate_of_shared_passage_with_short_suffix_becomes_empty(spark):
    passage = generate_words("shared", 120)
    originals = [passage + generate_words(seed, 10 + seed % 11) for seed in range(60)]
    results = by_id(
        remove_repeated_passages(documents(spark, [passage, *originals, *originals]))
    )
    assert [results[i]["n_removed_words"] for i in range(61)] == [0] + [120] * 60
    assert [i for i in range(61, 121) if results[i]["clean_text"]] == []


def test_deduplication_of_mixed_fragments_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    fragments = [generate_words(seed, rng.randint(5, 45)) for seed in range(8)] + [
        ["echo"] * 40
    ]
    texts = [
        " ".join(sum(rng.choices(fragments, k=5), [])) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 2
    docs = documents(spark, texts)
    results = by_id(remove_repeated_passages(docs.repartition(7)))
    assert_sound_and_complete(dict(enumerate(texts)), results)
    assert by_id(remove_repeated_passages(docs.coalesce(1))) == results


def test_handles_null_and_duplicate_ids(spark):
    text = generate_words(0, 60)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (3, text),
        (3, "other"),
        (None, text),
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(make_docs_df(spark, rows)), "doc_id", "n_removed_words"
    )
    assert actual == [(1, 0), (1, 0), (2, 60), (2, 60), (3, 0), (3, 0), (None, 0)]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_job_removes_all_duplicate_passages(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table_rows(sample_dir, "documents")}
    deduplicated_df = jobs.deduplicated_passages(spark, sample_dir)
    results = by_id(deduplicated_df.withColumnRenamed("text", "clean_text"))
    assert any(row["removed"] for row in results.values())
    assert_sound_and_complete(texts, results)
