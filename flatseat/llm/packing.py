"""Sequence packing: concatenate all document tokens and split them into fixed-length sequences."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatseat.llm.arrays import lengths_to_offsets, to_binary
from flatseat.llm.frames import (
    Batches,
    chunks,
    as_id_column,
    map_batches,
    as_text_column,
)
from flatseat.llm.token_ids import TextEncoder, WordEncoder
from flatseat.sources.workspace import stage

# Token ids are stored as unsigned little-endian 32-bit integers, the format data loaders expect.
ID_TYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Concatenate the tokens of all documents and split them into fixed-length sequences.

    Returns one boundary record per *segment*, the part of a document within one sequence: `doc_id`,
    `doc_tokens`, `start` (within the document), `length`, `sequence_id`, `offset` (within the
    sequence) and `ids` (binary, see `ID_TYPE`). Only the last sequence can be short.

    The first pass tokenises and stages each document with its partition id and its token offset in
    that partition. Prefix sums over the partition totals (one value per task) then give each
    document its global offset, and the second pass splits documents at sequence boundaries. No
    tokens are shuffled, and input order is preserved.

    Every document ends with `end_id`, so null or empty text yields one token. Long text spans as
    many sequences as needed. Every row is packed, including those with null or duplicate ids.

    Set `by_word` if the tokenizer drops whitespace and splits off punctuation. Each distinct word
    in a batch is then tokenised once, which produces the same ids several times faster.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoder = (WordEncoder if by_word else TextEncoder)(
        Path(tokenizer_file).read_text("utf-8")
    )
    encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    texts = docs.select(
        as_id_column(id_col).alias("doc_id"), as_text_column(text_col).alias("text")
    )
    tokenise = partial(_tokenise, encoder=encoder, end_id=end_id)
    schema = (
        "doc_id bigint, doc_tokens bigint, ids binary, part int, tokens_before bigint"
    )
    tokenised = stage(map_batches(texts, tokenise, schema), "tokens")

    with_offsets = tokenised.join(
        F.broadcast(_compute_partition_offsets(tokenised)), "part"
    )
    doc_start = F.col("part_offset") + F.col("tokens_before")
    doc_end = doc_start + F.col("doc_tokens")
    first_seq, last_seq = (
        F.call_function("div", pos, F.lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )
    seq_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, seq_start)
    start = segment_start - doc_start
    length = F.least(doc_end, seq_start + sequence_length) - segment_start
    id_bytes = ID_TYPE.itemsize
    ids = F.substring(
        "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
    )
    return with_offsets.withColumn(
        "sequence_id", F.explode(F.sequence(first_seq, last_seq))
    ).select(
        "doc_id",
        "doc_tokens",
        start.alias("start"),
        length.alias("length"),
        "sequence_id",
        (segment_start - seq_start).alias("offset"),
        ids.alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, *, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate the segments from `pack_documents` into one training row per sequence.

    Returns `sequence_id`, `ids` (padded to full length), `n_tokens` (excluding padding) and the
    `boundaries` used to build attention masks and position ids.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.call_function(
            "rpad", token_ids, F.lit(sequence_length * ID_TYPE.itemsize), padding
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
    )


def _compute_partition_offsets(tokenised: DataFrame) -> DataFrame:
    totals = tokenised.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    totals = totals.toArrow().sort_by("part")
    offsets = lengths_to_offsets(totals["tokens"].to_numpy())[:-1]
    table = pa.table({"part": totals["part"], "part_offset": offsets})
    return tokenised.sparkSession.createDataFrame(table)


def _tokenise(batches: Batches, encoder: Broadcast, end_id: int) -> Batches:
    total_tokens = 0
    for batch in chunks(batches, "text", 20 << 20):
        for rows, ids, offsets in encoder.value.encode(batch):
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary(ids, offsets),
                    "part": np.full(
                        len(rows), TaskContext.get().partitionId(), np.int32
                    ),
                    "tokens_before": total_tokens + offsets[:-1],
                }
            )
            total_tokens += offsets[-1]
