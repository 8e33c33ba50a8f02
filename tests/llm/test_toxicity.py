import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from flatseat.llm import jobs
from flatseat.llm.toxicity import ToxicityTraining, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table_rows

# Synthetic words that stand in for toxic terms.
INSULTS = ["grobnik", "snarfüle", "dweezle"]
VOCABULARY = generate_words("vocabulary", 500)


def text_of(number: int) -> list[str]:
    rng = random.Random(number)
    return rng.choices(VOCABULARY, k=40) + (
        rng.choices(INSULTS, k=2) if number % 4 == 0 else []
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((i, text_of(i)) for i in range(300)),
        (0, text_of(0)),
        (None, "lost"),
        (300, None),
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(300)),
        (300, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "toxic", "label")
    return train_toxicity(
        docs, make_labels_df(spark, labels), ToxicityTraining(max_rows=250)
    )


def test_classifies_held_out_texts_correctly(spark, model):
    scored = by_id(
        score_toxicity(documents(spark, map(text_of, range(400, 500)), 400), model)
    )
    assert {i for i, row in scored.items() if row["toxicity"] >= 0.7} == set(
        range(400, 500, 4)
    )


def test_detects_insults_regardless_of_case_suffix_or_position(spark, model):
    clean = text_of(1)
    texts = [
        [*clean, "GROBNIK!!"],
        [*clean, "Snarfüles"],
        clean * 3_000 + ["dweezle"],
        *EDGE_CASE_TEXTS,
    ]
    scored = by_id(
        score_toxicity(
            with_conflicting_columns(documents(spark, texts), "toxicity"), model
        )
    )
    assert [i for i, row in sorted(scored.items()) if row["toxicity"] > 0.5] == [
        0,
        1,
        2,
    ]
    assert scored[3]["toxicity"] == pytest.approx(1 / (1 + math.exp(-model.intercept)))


@pytest.mark.parametrize(("marks", "share"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, share):
    docs = documents(spark, ["some text", "more text"])
    model = train_toxicity(docs, make_labels_df(spark, marks))
    assert collect_sorted_rows(score_toxicity(docs, model), F.round("toxicity", 9)) == [
        (share,),
        (share,),
    ]
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_job_meets_per_class_recall_on_held_out_split(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = by_id(jobs.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in scored.items()
    )
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        ids = [
            row["doc_id"]
            for row in table_rows(data_dir, "labels")
            if row["toxic"] == label
        ]
        is_correct = [
            scored[i]["predicted"] == label for i in ids if scored[i]["held_out"]
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall
