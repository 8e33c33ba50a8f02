import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flatseat.llm.jobs import read_table
from flatseat.llm.packing import ID_TYPE
from flatseat.sources.workspace import stage
from tests.llm.corpus import (
    by_id,
    documents,
    replace_words,
    generate_words,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import table_rows


def test_each_stage_affects_only_targeted_documents(spark, sample_dir):
    # The insults and the email address are synthetic test data.
    clean_words = generate_words(0, 200)
    passage = generate_words(1, 80)
    texts = [
        clean_words + passage,
        generate_words(2, 100) + "idiot moron stupid pathetic loser".split(),
        replace_words(clean_words, [50]) + passage,
        generate_words(3, 100) + passage,
        passage,
        [*generate_words(4, 100), "someone@example.org"],
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "toxicity", "clean_text", "original", "row"
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("bigint"))
    expected_dtypes, before = docs_df.dtypes, by_id(docs_df)
    changes = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, sample_dir), "test")
        assert docs_df.dtypes == expected_dtypes
        after = by_id(docs_df)
        changes.append(
            (before.keys() - after.keys(), {i for i in after if after[i] != before[i]})
        )
        before = after
    assert changes == [({1}, set()), ({2}, set()), ({4}, {3}), (set(), {5})]
    assert after[3]["text"] == " ".join(generate_words(3, 100))
    assert after[5]["text"].endswith(" [EMAIL]") and after[5]["n_chars"] == len(
        after[5]["text"]
    )

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
        .orderBy("start")
        .collect()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    for doc_id, row in after.items():
        ids = np.frombuffer(
            b"".join(p.ids for p in pieces if p.doc_id == doc_id), ID_TYPE
        )
        assert ids.tolist() == [*tokenizer.encode(row["text"] or "").ids, 1]


def test_pipeline_retains_most_documents_and_removes_duplicates(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts_by_id = {
        row["doc_id"]: row["text"] for row in table_rows(data_dir, "documents")
    }
    output_by_id = by_id(corpus_pipeline.run(spark, data_dir))
    assert (
        0.6 * len(texts_by_id)
        < len(output_by_id)
        == len({texts_by_id[i] for i in output_by_id})
    )


def test_empty_corpus_returns_no_sequences(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels"):
        read_table(spark, sample_dir, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
