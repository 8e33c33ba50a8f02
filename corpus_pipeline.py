"""From raw documents to packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder. All but the last
return the columns of `documents`. Each result is written as Parquet before the next stage reads
it, so a lost executor costs only part of one stage.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.llm.jobs import TOXICITY_THRESHOLD, read_table, training_pieces
from flatseat.llm.minhash import drop_near_duplicates
from flatseat.llm.pii import detect_pii, train_tagger
from flatseat.llm.substrings import remove_repeated_passages
from flatseat.llm.toxicity import score_toxicity, train_toxicity
from flatseat.session import session_builder
from flatseat.sources.parquet import parquet_sink
from flatseat.sources.workspace import Scratch, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `sf_dir`. Documents without text are kept."""
    model = train_toxicity(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    scored = score_toxicity(_wrap_rows(docs), model)
    has_text = F.coalesce(F.length("text"), F.lit(0)) > 0
    return scored.filter(~has_text | (F.col("toxicity") < TOXICITY_THRESHOLD)).select(
        "original.*"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that become empty."""
    cleaned = remove_repeated_passages(_wrap_rows(docs))
    has_removed_words = F.col("n_removed_words") > 0
    remaining = cleaned.filter(~has_removed_words | (F.col("clean_text") != ""))
    return _unwrap_rows(remaining, F.when(has_removed_words, F.col("clean_text")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`."""
    detections = detect_pii(_wrap_rows(docs), train_tagger(docs))
    return _unwrap_rows(
        detections, F.when(F.size("pii_spans") > 0, F.col("masked_text"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of all documents as chunks of packed 2,048-token sequences."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (name, pack) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for _, clean in cleaning_stages:
            docs = scratch.stage(clean(spark, docs, sf_dir))
        return stage(pack(spark, docs, sf_dir), name)


def main() -> None:
    """Run the pipeline from a shell or from spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to write; it must not exist yet")
    arguments = parser.parse_args()
    parquet_sink(run(session_builder().getOrCreate(), arguments.data), arguments.output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest the full row in a struct so operators can't overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


def _unwrap_rows(df: DataFrame, new_text: Column) -> DataFrame:
    """Restore the original rows, updating the text and its length where `new_text` is not null."""
    field_types = {
        field.name: field.dataType for field in df.schema["original"].dataType
    }
    updated_row = F.col("original").withField("text", new_text)
    if "n_chars" in field_types:
        updated_row = updated_row.withField(
            "n_chars", F.length(new_text).cast(field_types["n_chars"])
        )
    row = F.when(new_text.isNull(), F.col("original")).otherwise(updated_row)
    return df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
