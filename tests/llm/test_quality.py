import re
from collections import Counter

from flatseat.llm import jobs
from flatseat.llm.quality import clean_lines, with_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    by_id,
    documents,
    make_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_SENTENCE = "The river rose slowly through the night."


def counted(text) -> list[int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_each_rule_removes_matching_lines(spark):
    rule_by_line = {
        "Home | News | Sport | Weather.": "navigation",
        "« Back to top!": "navigation",
        "© 2020 Example. All Rights Reserved.": "boilerplate",
        "buy*** now$$$ cheap###.": "symbols",
        "WOW!! GREAT!! DEAL!!": "shouting",
        "Posted in general": "punctuation",
        " ".join(generate_words(0, 30)): "punctuation",
        "She said: “Come home.” \r": None,
        "It costs $5 | about 4%, they say.": None,
        f"{CLEAN_SENTENCE} By morning the bridge had closed and": None,
        f"{CLEAN_SENTENCE * 6} Nobody had read the privacy policy.": None,
    }
    rows_by_id = by_id(
        clean_lines(
            documents(
                spark,
                [
                    f"{CLEAN_SENTENCE}\n{line}\n\n{CLEAN_SENTENCE}"
                    for line in rule_by_line
                ],
            )
        )
    )
    for i, rule in enumerate(rule_by_line.values()):
        violated_rules = [
            name for name, count in rows_by_id[i]["removed_lines"].items() if count
        ]
        assert violated_rules == [rule] * bool(rule)
        assert rows_by_id[i]["clean_text"] == (
            f"{CLEAN_SENTENCE}\n\n{CLEAN_SENTENCE}" if rule else rows_by_id[i]["text"]
        )


def test_keeps_nonempty_documents_with_at_most_30_percent_of_words_removed(spark):
    rows = [
        (1, f"{CLEAN_SENTENCE}\na b c"),
        (2, f"{CLEAN_SENTENCE}\na b c d"),
        (3, None),
        (3, None),
        (None, " \n"),
    ]
    cleaned_df = clean_lines(
        with_conflicting_columns(make_docs_df(spark, rows), "KEPT", "line")
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "n_lines", "lost_share", "kept"
    ) == [
        (1, 2, 0.3, True),
        (2, 2, 4 / 11, False),
        (3, 0, 0.0, False),
        (3, 0, 0.0, False),
        (None, 0, 0.0, False),
    ]


def test_computes_statistics_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a a a a",
        "a b c A b c # a b c",
        " ".join(generate_words(0, 40_000) * 2),
    ]
    rows_by_id = by_id(with_text_statistics(documents(spark, texts)))
    assert [
        [rows_by_id[i][name] for name in COUNT_COLUMNS] for i in sorted(rows_by_id)
    ] == list(map(counted, texts))
    assert with_text_statistics(clean_lines(documents(spark, []))).isEmpty()


def test_job_matches_quality_labels_without_udfs_or_shuffle(spark, sample_dir):
    result_df = jobs.document_quality(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    rows_by_id = by_id(result_df)
    for document in table_rows(sample_dir, "documents"):
        row, expected = rows_by_id[document["doc_id"]], counted(document["text"])
        assert [row[name] for name in COUNT_COLUMNS] == expected
        assert row["base_failed"] == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (row["base_failed"] and row["kept"])
    labelled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in table_rows(sample_dir, "labels")
    ]
    label_matches = [
        row["kept"] == quality
        for row, quality in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(label_matches) / len(label_matches) > 0.97
