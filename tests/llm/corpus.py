"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
import string
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two WORDS",
    "two\twords\n",
    "ÉCOLE école no break 日本語 😀 \x00 é ́",
    "same " * 300,
    "x" * 5_000,
    " line one.\n\n line one.\r\n line one.\n",
]


def generate_words(seed, num_words: int) -> list[str]:
    """Generate random words that are unlikely to collide across seeds."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return [
        "".join(rng.choices(letters, k=rng.randint(4, 11))) for _ in range(num_words)
    ]


def replace_words(words: list[str], positions, prefix: str = "edit") -> list[str]:
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def lower_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(_ASCII_LOWER))


def documents(spark, texts, first_id: int = 0) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from strings or word lists."""
    return make_docs_df(spark, enumerate(texts, first_id))


def make_docs_df(spark, rows) -> DataFrame:
    rows = [(i, " ".join(text) if isinstance(text, list) else text) for i, text in rows]
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with those an operator uses."""
    names = {"id", "key", "group", "value", "a.b", *names}
    return docs.withColumns({name: F.lit("theirs") for name in sorted(names)})


def by_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
