"""Prefilter source windows to those whose match could cover a given word of another window.

An inverted index stores one bit per (shingle, source) pair, so misses in each run of a window are
counted for 64 sources at a time. The filter never rejects a source that `matching` would accept.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatseat.llm.arrays import from_binary, parent_indices, local_indices, run_offsets
from flatseat.llm.passage_search import PassageSearch
from flatseat.llm.text import shingle_hashes

# Number of (window, 64-source bitmask) pairs processed per block, sized to fit the CPU cache.
_BLOCK_SIZE = 512


class SourceFilter:
    """Index of the candidate `sources` that may match each `uncut` word in the window excerpts."""

    def __init__(
        self,
        excerpts: pa.Array,
        uncut: np.ndarray,
        sources: pa.Array,
        search: PassageSearch,
    ) -> None:
        _, offsets = from_binary(excerpts, np.uint16)
        self._count = len(sources)
        self._words = np.flatnonzero(uncut)
        self._window = parent_indices(offsets)[uncut]
        positions = local_indices(offsets)[uncut]
        bitmaps, shingles = _build_shingle_index(excerpts, sources, search)
        first = np.maximum(positions - search.shingle_words + 1, 0)
        last = np.minimum(positions, shingles.shape[1] - 1)

        self._bits = np.zeros((len(positions), len(bitmaps)), "<u8")
        step = max(_BLOCK_SIZE // len(bitmaps), 1)
        for i in range(0, len(excerpts), step):
            start_mask, end_mask = _match_boundary_masks(
                bitmaps.take(shingles[i : i + step], axis=1), search
            )
            block = slice(*np.searchsorted(self._window, [i, i + step]))
            window = self._window[block] - i
            self._bits[block] = (
                start_mask[:, window, last[block]] & end_mask[:, window, first[block]]
            ).T

    def next_sources(
        self, windows: np.ndarray, cursors: np.ndarray, uncut: np.ndarray
    ) -> np.ndarray:
        """Return each window's first source at or after its cursor that may match an `uncut` word.

        Windows with no remaining candidate get the number of sources as a sentinel.
        """
        word_mask = uncut[self._words] & np.isin(self._window, windows)
        starts = run_offsets(self._window[word_mask])[:-1]
        window = self._window[word_mask][starts]
        bits = np.bitwise_or.reduceat(self._bits[word_mask], starts).view(np.uint8)
        eligible = np.unpackbits(
            bits, axis=1, count=self._count + 1, bitorder="little"
        ).view(bool)
        eligible &= np.arange(self._count + 1) >= cursors[window, None]
        eligible[:, -1] = True
        next_source = np.full(len(cursors), self._count)
        next_source[window] = eligible.argmax(axis=1)
        return next_source[windows]


def _build_shingle_index(excerpts: pa.Array, sources: pa.Array, search: PassageSearch):
    """Return a source bitmap column per distinct shingle and a row of column indices per excerpt.

    All runs in a window contain its center, so a window is shorter than two runs. Rows are padded
    to that length with a sentinel shingle that appears in no source.
    """
    hashes, offsets = shingle_hashes(
        *from_binary(excerpts, np.uint16), search.shingle_words
    )
    src_hashes, src_offsets = shingle_hashes(
        *from_binary(sources, np.uint16), search.shingle_words
    )
    hashes = pa.array(hashes).dictionary_encode()
    shingles = np.full(
        (len(excerpts), 2 * search.min_shingles - 1), len(hashes.dictionary)
    )
    shingles[parent_indices(offsets), local_indices(offsets)] = (
        hashes.indices.to_numpy()
    )

    column = (
        pc.index_in(pa.array(src_hashes), hashes.dictionary).fill_null(-1).to_numpy()
    )
    row, bit = np.divmod(parent_indices(src_offsets)[column >= 0], 64)
    bitmaps = np.zeros(
        ((len(sources) + 63) // 64, len(hashes.dictionary) + 1), np.uint64
    )
    np.bitwise_or.at(
        bitmaps, (row, column[column >= 0]), np.uint64(1) << bit.astype(np.uint64)
    )
    return bitmaps, shingles


def _match_boundary_masks(
    hits: np.ndarray, search: PassageSearch
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of sources whose match starts at or before, and ends at or after, a shingle."""
    length = search.min_shingles
    max_misses = search.min_shingles - search.min_matches
    # Every run crosses the midpoint, so count misses outward from it in both directions.
    before = _miss_count_masks(hits[..., length - 1 :: -1], max_misses)
    after = reversed(_miss_count_masks(hits[..., length:], max_misses))
    similar = reduce(np.bitwise_or, (b[..., :0:-1] & a for b, a in zip(before, after)))
    matches = hits & np.concatenate(
        [_prefix_or(similar), _suffix_or(similar)[..., 1:]], axis=-1
    )
    start_mask = _prefix_or(matches)
    end_mask = _suffix_or(matches)
    spans = start_mask[..., :length] & end_mask[..., length - 1 :]
    return start_mask & np.bitwise_or.reduce(spans, axis=-1, keepdims=True), end_mask


def _miss_count_masks(hits: np.ndarray, max_misses: int) -> list[np.ndarray]:
    """Return masks where `[k][..., n]` marks sources missing at most k of the first n shingles."""
    masks = [np.zeros((*hits.shape[:-1], hits.shape[-1] + 1), np.uint64)]
    for _ in range(max_misses + 1):
        mask = ~masks[0]
        np.bitwise_and.accumulate(
            hits | masks[-1][..., :-1], axis=-1, out=mask[..., 1:]
        )
        masks.append(mask)
    return masks[1:]


def _prefix_or(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_or.accumulate(bits, axis=-1)


def _suffix_or(bits: np.ndarray) -> np.ndarray:
    return _prefix_or(bits[..., ::-1])[..., ::-1]
