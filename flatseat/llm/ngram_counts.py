"""Corpus-wide n-gram counting, with each count joined back to the n-gram's occurrences.

One row per token and order would be many times larger than the text, so documents are grouped into
*blocks* of about a million tokens. Each block pre-aggregates its n-grams and emits one row per
*shard* of the hash space, holding the keys in that shard. Each shard sums these partial counts and
returns the global totals for every input row. A frequent n-gram therefore costs one entry per
block, and nothing is pruned. Regardless of the shard count, a block emits at most one row per
distinct n-gram, and all processing is columnar. N-grams are identified by 64-bit hashes.
"""

from enum import IntEnum
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flatseat.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    from_varints,
    mix,
    lengths_to_offsets,
    random_uint64,
    run_offsets,
    to_binary,
    to_varints,
)
from flatseat.llm.frames import Batches, chunks, map_batches, map_groups
from flatseat.llm.text import word_hashes

_BEGIN, _END = random_uint64(2, seed=1)


class DocumentRole(IntEnum):
    """How a document is used in model training."""

    UNSEEN = 0
    RETAINED = 1
    # Held out to fit the mixture weights, then counted like a retained document.
    DELETED = 2


class Block(NamedTuple):
    """A block's documents for one role, each tokenised as lowercased words plus one end token."""

    role: int
    ids: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, index: int = 0) -> "Block":
        """Decode a block from one row of `build_token_blocks` output."""
        vocabulary = np.frombuffer(rows["vocabulary"][index].as_py(), np.uint64)
        tokens = vocabulary[from_varints(pa.array([rows["tokens"][index]]))]
        lengths = rows["lengths"][index].values.to_numpy()
        return cls(
            rows["role"][index].as_py(),
            rows["ids"][index].values,
            tokens,
            lengths_to_offsets(lengths),
        )

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding documents with begin tokens."""
        keys = self.tokens
        for _ in range(order - 1):
            keys = mix(self.previous(keys, _BEGIN) * GOLDEN_RATIO_64 + self.tokens)
        return keys

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def counts(self, ngram_counts: pa.Table, order: int, column: str) -> np.ndarray:
        """Look up each token's n-gram count in this block's rows of `count_ngrams` output."""
        matching_rows = ngram_counts.filter(
            (pc.field("role") == self.role) & (pc.field("order") == order)
        )
        totals = from_varints(
            matching_rows.sort_by("shard")[column].combine_chunks()
        ).astype(np.float64)
        return totals[np.unique(self.ngrams(order), return_inverse=True)[1]]


def build_token_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenise rows of `id`, `role` and `text` into one row per role and `block_bytes` of text."""
    schema = (
        "block bigint, role bigint, n_docs bigint, n_tokens bigint, "
        "ids array<bigint>, lengths array<bigint>, vocabulary binary, tokens binary"
    )
    return map_batches(
        texts, partial(_tokenise_blocks, block_bytes=block_bytes), schema
    )


def count_ngrams(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Return corpus-wide counts of each block's distinct n-grams, split by shard.

    `trained` covers retained and held-out (`DELETED`) documents. `retained` excludes held-out
    documents and is populated only for their blocks. `distinct` sums to the number of distinct
    n-grams in the training data.
    """
    count_locally = partial(_count_block_ngrams, order=order, shards=shards)
    partial_counts = map_batches(
        blocks,
        count_locally,
        "shard bigint, block bigint, role bigint, keys binary, counts binary",
    )
    return map_groups(
        partial_counts,
        "shard",
        partial(_aggregate_shards, order=order),
        "block bigint, role bigint, order bigint, shard bigint, "
        "trained binary, retained binary, distinct bigint",
    )


def _tokenise_blocks(batches: Batches, block_bytes: int) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        chunks(batches, "text", block_bytes), first_block_id
    ):
        for role in pc.unique(batch["role"]).to_pylist():
            docs = batch.filter(pc.field("role") == role)
            words, offsets = word_hashes(docs["text"])
            tokens = pa.array(np.insert(words, offsets[1:], _END)).dictionary_encode()
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "role": [role],
                    "n_docs": [len(docs)],
                    "n_tokens": [len(tokens)],
                    "ids": pa.ListArray.from_arrays([0, len(docs)], docs["id"]),
                    "lengths": [np.diff(offsets) + 1],
                    "vocabulary": [tokens.dictionary.to_numpy().tobytes()],
                    "tokens": to_varints(
                        tokens.indices.to_numpy(), lengths_to_offsets([len(tokens)])
                    ),
                }
            )


def _count_block_ngrams(batches: Batches, order: int, shards: int) -> Batches:
    for batch in batches:
        for i in range(len(batch)):
            keys, counts = np.unique(
                Block.read(batch, i).ngrams(order), return_counts=True
            )
            # Keys are range-partitioned into shards, so sorted keys are also sorted by shard.
            shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
                np.int64
            )
            shard_offsets = run_offsets(shard)
            yield pa.record_batch(
                {
                    "shard": shard[shard_offsets[:-1]],
                    "block": pa.repeat(batch["block"][i], len(shard_offsets) - 1),
                    "role": pa.repeat(batch["role"][i], len(shard_offsets) - 1),
                    "keys": to_binary(keys, shard_offsets),
                    "counts": to_varints(counts, shard_offsets),
                }
            )


def _aggregate_shards(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy())):
            yield _aggregate_shard_counts(batch.slice(start, end - start), order)


def _aggregate_shard_counts(partials: pa.RecordBatch, order: int) -> pa.RecordBatch:
    keys, offsets = from_binary(partials["keys"], np.uint64)
    ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    counts = from_varints(partials["counts"])
    sizes = np.diff(offsets)
    row_roles = partials["role"].to_numpy()
    key_roles = np.repeat(row_roles, sizes)
    train_counts = np.bincount(ngram_ids, counts * (key_roles != DocumentRole.UNSEEN))
    retained_counts = np.bincount(
        ngram_ids, counts * (key_roles == DocumentRole.RETAINED)
    )
    held_out_offsets = lengths_to_offsets(sizes * (row_roles == DocumentRole.DELETED))
    return pa.record_batch(
        {
            "block": partials["block"],
            "role": partials["role"],
            "order": np.full(len(partials), order),
            "shard": partials["shard"],
            "trained": to_varints(train_counts[ngram_ids], offsets),
            "retained": to_varints(
                retained_counts[ngram_ids[key_roles == DocumentRole.DELETED]],
                held_out_offsets,
            ),
            "distinct": np.count_nonzero(train_counts)
            * (np.arange(len(partials)) == 0),
        }
    )
