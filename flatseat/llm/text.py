"""Vectorized word splitting and shingling over the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatseat.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix,
    lengths_to_offsets,
    local_indices,
    concat_ranges,
)

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a batch of texts. Text `i` has the ranges `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def find_spans(
    in_span: np.ndarray, mergeable: np.ndarray, text_offsets: np.ndarray
) -> Spans:
    """Group the `in_span` bytes into spans. Adjacent bytes share a span if both are `mergeable`."""
    is_continuation = np.zeros(len(in_span) + 1, bool)
    is_continuation[1:-1] = mergeable[1:] & mergeable[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_span & ~is_continuation[:-1])
    ends = np.flatnonzero(in_span & ~is_continuation[1:]) + 1
    return Spans(starts, ends, np.searchsorted(starts, text_offsets))


def find_words(data: np.ndarray, text_offsets: np.ndarray) -> Spans:
    """Return the byte spans of whitespace-delimited words."""
    in_word = ~is_space(data)
    return find_spans(in_word, in_word, text_offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        remaining = span_ends - positions
        block = uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining, 8)]
        return mix(block + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, ends)
    if len(long_spans := np.flatnonzero(ends - starts > 8)):
        extra_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
        offsets = lengths_to_offsets(extra_blocks)
        positions = np.repeat(starts[long_spans] + 8, extra_blocks) + 8 * local_indices(
            offsets
        )
        hashes[long_spans] += np.add.reduceat(
            hash_blocks(positions, np.repeat(ends[long_spans], extra_blocks)),
            offsets[:-1],
        )
    return hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ASCII-lowercased words and the per-text offsets."""
    data, text_offsets = from_binary(pc.ascii_lower(texts))
    words = find_words(data, text_offsets)
    return hash_spans(data, words.starts, words.ends), words.offsets


def sliding_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of `width` tokens in a single sequence."""
    count = max(len(tokens) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for step in range(width):
        hashes += tokens[step : step + count]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
    return hashes


def shingle_hashes(tokens: np.ndarray, offsets: np.ndarray, width: int):
    """Return the `sliding_hashes` of each sequence and their offsets.

    A non-empty sequence shorter than `width` produces a single shingle.
    """
    lengths = np.diff(offsets)
    padded_starts = offsets[:-1] + (width - 1) * np.arange(len(lengths))
    padded = np.zeros(len(tokens) + (width - 1) * len(lengths), np.uint64)
    padded[concat_ranges(padded_starts, lengths)] = tokens
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return sliding_hashes(padded, width)[
        concat_ranges(padded_starts, counts)
    ], lengths_to_offsets(counts)


def code_point_counter(data: np.ndarray):
    """Return a function that converts byte offsets to code point offsets."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return lambda byte_offsets: byte_offsets - np.searchsorted(
        continuations, byte_offsets
    )
