"""Line-level text quality filters built from native Spark expressions.

All rules are evaluated per row, so they need no shuffle and run no Python on the executors.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.functions.arrays import (
    array_sum,
    bind,
    count_equal,
    flat_map,
    make_struct,
)
from flatseat.functions.scalars import first_matching_label
from flatseat.llm.frames import as_text_column, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rules in priority order. A removed line is counted under the first rule it fails.
LINE_RULES = ("navigation", "boilerplate", "symbols", "shouting", "punctuation")

# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Common link and button labels.
NAVIGATION_LABELS = (
    "about us",
    "add to cart",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_SEPARATOR_PATTERN = r"[|»›•·]| > "
_SYMBOL_PATTERN = r"[#*$%&<>{}^~\\]"
_REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
# Fast path: for most lines, a single scan rules out all three patterns above.
_PLAIN_LINE_PATTERN = r"\A[^|»›•·#*$%&<>{}^~\\!?]*+\z"
_SENTENCE_END_PATTERN = r"[.!?。！？؟।]"
_LINE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*+\s*+\z"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `clean_lines`. Line-level shares are ratios of matches to words."""

    # navigation: too many menu separators per word, or the line is only a link label.
    max_separator_share: float = 0.2
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    # boilerplate: a known phrase in a line too short to have other meaningful content.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    # symbols: markup or code characters per word.
    max_symbol_share: float = 0.5
    # shouting: runs of repeated punctuation, such as "!!" or "?!", per word.
    max_shouting_share: float = 0.3
    # punctuation: no terminal punctuation, unless the line is long and contains a full sentence.
    min_unfinished_words: int = 10
    # A document is rejected if more than this fraction of its words is removed.
    max_lost_share: float = 0.3


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Remove lines that fail a quality rule and flag documents that lose too many words.

    Adds `clean_text`, `n_lines` (non-blank lines), `removed_lines` (a count per rule in
    `LINE_RULES`), `lost_share` (fraction of words removed) and `kept`. Text is split on line feeds
    and blank lines are preserved, so a text with no violations is unchanged. Null, empty or blank
    texts have nothing removed and `kept` set to false. Texts are never truncated, and rows are
    evaluated independently.
    """

    def evaluate_line(line: Column) -> Column:
        return bind(
            _count(line, WORD_PATTERN),
            lambda n_words: make_struct(
                text=line, words=n_words, fault=_first_failed_rule(line, n_words, rules)
            ),
        )

    def summarise_lines(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line.fault.isNull())
        n_words = array_sum(lines.words)
        lost_share = (n_words - array_sum(valid_lines.words)) / F.greatest(
            n_words, F.lit(1)
        )
        return make_struct(
            clean_text=F.array_join(valid_lines.text, "\n"),
            n_lines=F.size(F.array_remove(lines.words, 0)).cast("bigint"),
            removed_lines=make_struct(
                **{rule: count_equal(lines.fault, rule) for rule in LINE_RULES}
            ),
            lost_share=lost_share,
            kept=(n_words > 0) & (lost_share <= rules.max_lost_share),
        )

    return with_struct_fields(
        docs,
        bind(
            F.transform(F.split(as_text_column(text_col), "\n"), evaluate_line),
            summarise_lines,
        ),
    )


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add five document-level counts, all 0 for null or empty text.

    - `n_words`: words in the text.
    - `word_chars`: code points in those words.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once.
    """

    def compute_statistics(text: Column, words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count(text, "[#*$%&|<>]"),
            "n_dup_lines": bind(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words, 3),
        }
        return make_struct(
            **{name: count.cast("bigint") for name, count in metrics.items()}
        )

    def analyse_text(text: Column) -> Column:
        return bind(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            lambda words: compute_statistics(text, words),
        )

    return with_struct_fields(docs, bind(as_text_column(text_col), analyse_text))


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if there is none."""

    def exceeds_ratio(pattern: str, max_ratio: float) -> Column:
        return _count(line, pattern) > F.greatest(n_words * max_ratio, F.lit(1))

    def evaluate_rules(has_special_chars: Column) -> Column:
        is_nav_label = line.rlike(
            rf"(?i)\A\W*+{_build_alternation_pattern(rules.navigation_labels)}\W*+$"
        )
        has_boilerplate = line.rlike(
            rf"(?i)\b{_build_alternation_pattern(rules.boilerplate_phrases)}\b"
        )
        has_sentence = (n_words >= rules.min_unfinished_words) & line.rlike(
            _SENTENCE_END_PATTERN
        )
        return first_matching_label(
            navigation=(
                has_special_chars
                & exceeds_ratio(_SEPARATOR_PATTERN, rules.max_separator_share)
            )
            | is_nav_label,
            boilerplate=(n_words <= rules.max_boilerplate_words) & has_boilerplate,
            symbols=has_special_chars
            & exceeds_ratio(_SYMBOL_PATTERN, rules.max_symbol_share),
            shouting=has_special_chars
            & exceeds_ratio(_REPEATED_PUNCTUATION_PATTERN, rules.max_shouting_share),
            punctuation=~(has_sentence | line.rlike(_LINE_END_PATTERN)),
        )

    return F.when(n_words > 0, bind(~line.rlike(_PLAIN_LINE_PATTERN), evaluate_rules))


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of size `width` that occur more than once in a text.

    Duplicates are found by sorting, in two passes. The first sorts one bigint per n-gram, with a
    hash in the high bits and the position in the low bits. The second compares the actual text,
    but only for n-grams with a duplicate hash.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [
            words[pos + offset] if offset else words[pos] for offset in range(width)
        ]

    def pack_hash_and_position(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(pos)), 32) + pos

    def resolve_ngram(packed_key: Column) -> Column:
        pos = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return bind(
            pos, lambda pos: make_struct(text=F.concat_ws(" ", *get_ngram(pos)), at=pos)
        )

    packed_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - width), pack_hash_and_position
    )
    candidates = _find_duplicates(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram.text
    )
    covered = flat_map(
        duplicates.at, lambda pos: F.array(*(pos + offset for offset in range(width)))
    )
    return F.when(F.size(words) > width, F.size(F.array_distinct(covered))).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. The key must be a prefix of the items' sort order."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(F.sort_array(items), filter_duplicates)


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), 0))


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
