import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import duckdb
import pytest

from flatseat.llm import jobs, set_links
from flatseat.llm.components import connected_components
from flatseat.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from flatseat.llm.statements import equivalent_sql
from flatseat.sources.workspace import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    lower_words,
    make_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted_rows

STRICT_MINHASH = MinHash(shingle_words=3, threshold=0.85)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(texts) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + 3])
            for start in range(max(len(words) - 2, bool(words)))
        }
        for words in (
            text if isinstance(text, list) else lower_words(text) for text in texts
        )
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 85 * len(a | b)
    ]
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def test_matches_brute_force_on_edge_case_long_chained_and_borderline_texts(spark):
    long_words = generate_words(1, 30_000)
    chain_words = generate_words(2, 200)
    at_threshold = generate_words(3, 102)
    below_threshold = generate_words(4, 102)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_words,
        replace_words(long_words, range(20_000, 30_000, 50)),
        long_words[:15_000] + generate_words(5, 15_000),
        *(chain_words[shift : shift + 100] for shift in range(60, -1, -6)),
        at_threshold,
        at_threshold[:87],
        below_threshold,
        below_threshold[:86],
    ]
    actual = collect_sorted_rows(
        near_duplicates(
            with_conflicting_columns(documents(spark, texts), "kept"), STRICT_MINHASH
        )
    )
    assert actual == brute_force_deduplicate(texts)
    assert [is_kept for *_, is_kept in actual[-4:]] == [True, False, True, True]


def test_groups_exceeding_block_size_preserve_connectivity(spark):
    rng = random.Random(0)
    base_words = generate_words(1, 90)
    passage = generate_words(2, 60)
    texts = [
        replace_words(base_words, rng.sample(range(0, 90, 4), rng.randint(0, 6)))
        for _ in range(200)
    ]
    texts += [
        passage + generate_words(seed // 2, 25) + [f"end{seed}"]
        for seed in range(20, 80)
    ]
    texts += [passage + generate_words(seed, 25) for seed in range(100, 130)] + [
        base_words
    ] * 100
    minhash = MinHash(shingle_words=3, threshold=0.85, block_members=12)
    expected = brute_force_deduplicate(texts)
    assert 60 < sum(is_kept for *_, is_kept in expected) < 200
    assert (
        collect_sorted_rows(near_duplicates(documents(spark, texts), minhash))
        == expected
    )


def compute_components_and_block_rows(spark, rows) -> tuple[list[tuple], int]:
    """Return the components of (group, id, features) rows and the block-pair pass's input row count."""
    members_df = spark.createDataFrame(
        rows, "group bigint, id bigint, features array<bigint>"
    )
    link_tiles_patch = mock.patch.object(
        set_links, "_link_tiles", wraps=set_links._link_tiles
    )
    with Scratch(spark, "sets") as scratch, link_tiles_patch as spy:
        components_df = set_links.find_similar_components(
            members_df, Fraction(4, 5), scratch, block_members=20
        )
        assert spy.call_count == 2
        return collect_sorted_rows(components_df), spy.call_args.args[0].count()


def test_variants_similar_only_to_original_scale_linearly(spark):
    original = list(range(100))
    variants = [
        original[10:] + list(range(100 * n, 100 * n + 10)) for n in range(1, 600)
    ]
    rows = [(0, *member) for member in enumerate([*variants, original])]
    components, second_pass_row_count = compute_components_and_block_rows(
        spark, rows + rows[:20]
    )
    assert components == [(i, 0) for i in range(600)]
    assert second_pass_row_count < 1.2 * len(rows)


def test_second_pass_skips_pairs_sharing_only_a_template(spark):
    template = list(range(60))
    feature_sets = [
        template + list(range(100 * (n // 2), 100 * (n // 2) + 40))
        for n in range(2, 402)
    ]
    rows = [
        (group, i, features)
        for i, features in enumerate(feature_sets)
        for group in (-1, i // 2)
    ]
    components, second_pass_row_count = compute_components_and_block_rows(spark, rows)
    assert components == [(i, i - i % 2) for i in range(400)]
    assert second_pass_row_count == 0


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_words(1, 200)
    other_text = generate_words(2, 200)
    rows = [
        (7, text),
        (3, replace_words(text, [9])),
        (7, text),
        (5, other_text),
        (5, other_text),
        (None, text),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*rows, (8, None), (9, None)]), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (3,),
        (5,),
        (8,),
        (9,),
        (None,),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100, 400), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 540)),
        (-1, 3),
        (3, -1),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (7, 7), (8, None)], "one bigint, other bigint"
    )
    with Scratch(spark, "components") as scratch:
        actual = dict(
            collect_sorted_rows(
                connected_components(edges_df, scratch, max_neighbours=5)
            )
        )
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_signature_length_meets_false_negative_rate_target():
    assert (
        (1 - 0.85**5) ** STRICT_MINHASH.bands
        <= 1e-6
        < (1 - 0.85**5) ** (STRICT_MINHASH.bands - 1)
    )
    assert 0.6 < STRICT_MINHASH.min_agreement / STRICT_MINHASH.hashes < 0.75
    with pytest.raises(ValueError):
        MinHash(threshold=0)


def test_job_matches_equivalent_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            equivalent_sql(jobs.near_duplicate_groups)
        ).to_arrow_table()
    assert_same_table(jobs.near_duplicate_groups(spark, sample_dir).toArrow(), expected)
