"""Jobs that apply the corpus operators to the tables in a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.functions.arrays import count_equal
from flatseat.llm.language_model import score_documents
from flatseat.llm.minhash import MinHash, near_duplicates
from flatseat.llm.neighbours import build_index, nearest_neighbours
from flatseat.llm.packing import pack_documents
from flatseat.llm.piece_lattice import PieceModel
from flatseat.llm.pieces import sample_pieces
from flatseat.llm.pii import detect_pii, train_tagger
from flatseat.llm.pii_patterns import PATTERN_KINDS
from flatseat.llm.quality import clean_lines, with_text_statistics
from flatseat.llm.sharding import assign_shards
from flatseat.llm.substrings import remove_repeated_passages
from flatseat.llm.toxicity import score_toxicity, train_toxicity

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 85% of their three-word shingles."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return near_duplicates(read_table(spark, data_dir, "documents"), minhash)


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece encoding of each document and report whether it round-trips."""
    model = PieceModel.load(_get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    encoded = sample_pieces(read_table(spark, data_dir, "documents"), model)
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "lossless")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return nearest_neighbours(build_index(embeddings), queries, 20, exclude_own_id=True)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass line cleaning and are neither too short nor too repetitive."""
    stats = with_text_statistics(clean_lines(read_table(spark, data_dir, "documents")))
    n_words = F.col("n_words")
    base_failed = (n_words < 50) | (100 * F.col("n_repeat_words") > 50 * n_words)
    return stats.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "n_lines",
        "removed_lines",
        "lost_share",
        F.length("clean_text").cast("bigint").alias("clean_chars"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", F.col("clean_text").alias("text"), "n_removed_words", "removed"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding out a seventh of them from training."""
    held_out = _assign_fold(7) == 2
    return score_documents(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in packed 2,048-token training sequences."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_documents` with the production tokenizer and add a checksum of each piece's ids."""
    tokenizer_path = _get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = pack_documents(
        docs, tokenizer_path, end_id=1, sequence_length=2048, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, ordered by a hash of the text."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("key"),
    )
    assigned = assign_shards(
        entries, 40, key=F.col("key"), tie=F.col("doc_id"), size=F.col("size")
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    spans = F.col("pii_spans")
    pattern_matches = F.filter(spans, lambda span: span.kind.isin(*PATTERN_KINDS))
    return detect_pii(docs, train_tagger(docs)).select(
        "doc_id",
        *(
            count_equal(spans.kind, kind).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


JOBS = (
    near_duplicate_groups,
    sampled_segmentations,
    toxicity_scores,
    embedding_neighbours,
    document_quality,
    deduplicated_passages,
    language_model_scores,
    packed_pieces,
    document_shards,
    personal_data_spans,
)


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id`, so that other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
