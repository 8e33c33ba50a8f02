"""Lossless SentencePiece encoding with sampling (subword regularisation, Kudo 2018)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatseat.llm.arrays import lengths_to_offsets, to_lists
from flatseat.llm.frames import Batches, chunks, as_text_column, with_computed_columns
from flatseat.llm.piece_lattice import PieceModel
from flatseat.operators.columns import quoted


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `ids`, a sampled segmentation of the text, and `lossless`, a round-trip check.

    Sampling is determined by the text, the row key and `seed`, so it is reproducible across runs
    and partitionings; use the epoch as the seed. A smaller `alpha` gives more varied segmentations,
    and 0 samples uniformly. No shuffle is required.

    Texts are not normalised and out-of-vocabulary characters use byte fallback, so every text
    decodes exactly. Null or empty texts produce no ids, and long texts are not truncated. Null keys
    are allowed, and duplicate rows get the same ids.
    """
    encode = partial(
        _encode, model=docs.sparkSession.sparkContext.broadcast(model), alpha=alpha
    )
    row_seed = F.xxhash64(F.lit(seed), F.col(quoted(key_col)).cast("string"))
    schema = "ids array<int>, lossless boolean"
    return with_computed_columns(
        docs, encode, schema, text=as_text_column(text_col), seed=row_seed
    )


def decode_pieces(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Decode the piece ids in `ids_col` into a `decoded` text column.

    Null lists decode to an empty string. Null, out-of-range and control ids are skipped. Byte
    pieces that are not valid UTF-8 are replaced with U+FFFD.
    """
    decode = partial(_decode, model=df.sparkSession.sparkContext.broadcast(model))
    ids = F.coalesce(F.col(quoted(ids_col)), F.array())
    decoded = with_computed_columns(df, decode, "decoded binary", ids=ids)
    return decoded.withColumn("decoded", as_text_column("decoded"))


def _encode(batches: Batches, model: Broadcast, alpha: float) -> Batches:
    for batch in chunks(batches, "text", 1 << 20):
        seeds = batch["seed"].to_numpy().view(np.uint64)
        ids, offsets = model.value.sample(batch["text"], seeds, alpha)
        lossless = pc.equal(
            model.value.decode(ids, offsets), batch["text"].cast(pa.binary())
        )
        yield pa.record_batch({"ids": to_lists(ids, offsets), "lossless": lossless})


def _decode(batches: Batches, model: Broadcast) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), 256):
            id_lists = batch["ids"].slice(start, 256)
            offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            yield pa.record_batch({"decoded": model.value.decode(ids, offsets)})
