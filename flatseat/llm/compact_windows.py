"""Compact windows, each representing the subsequences of a text that share one min-hash.

In the Cartesian tree over a text's token hashes, the node at `center` spans the widest range
`left:right` in which its hash is the minimum. Every subsequence of that range that includes the
center has this min-hash. For n tokens, only about 2n / t nodes span t tokens or more, so they
represent all long subsequences far more compactly than enumerating them. See Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation" (2023).
"""

from typing import NamedTuple

import numpy as np

from flatseat.llm.arrays import local_indices

# Break ties between equal hashes by hashed position, which keeps the tree shallow for periodic text.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 2**32))


class Windows(NamedTuple):
    """Cartesian tree nodes, with positions relative to the start of sequence `row`."""

    row: np.ndarray
    left: np.ndarray
    center: np.ndarray
    right: np.ndarray

    def starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's half-open range of start positions for subsequences of `length`."""
        first_start = np.maximum(self.left, self.center - length + 1)
        return first_start, np.minimum(self.center, self.right - length) + 1


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> Windows:
    """Build the nodes that span at least `min_length` tokens, level by level for all sequences."""
    ranks = np.zeros(len(hashes) + 1, np.uint64)
    np.bitwise_and(hashes, np.uint64(0xFFFFFFFF << 32), out=ranks[:-1])
    ranks[:-1] |= local_indices(offsets).astype(np.uint32) * _HASH_MULTIPLIER

    levels = [np.empty((4, 0), np.int64)]
    row = np.arange(len(offsets) - 1)
    left = offsets[:-1]
    right = offsets[1:]
    while (meets_min_length := right - left >= min_length).any():
        row = row[meets_min_length]
        left = left[meets_min_length]
        right = right[meets_min_length]
        min_rank = np.minimum.reduceat(ranks, _interleave(left, right))[::2]
        row_start = offsets[row]
        center = row_start + min_rank.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        levels.append(
            np.stack([row, left - row_start, center - row_start, right - row_start])
        )
        row = row.repeat(2)
        left = _interleave(left, center + 1)
        right = _interleave(center, right)
    return Windows(*np.concatenate(levels, axis=1))


def covered(
    starts: np.ndarray, ends: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted half-open intervals of exactly the points in at least `min_count` intervals."""
    starts = np.sort(starts)[min_count - 1 :]
    ends = np.sort(ends)[: len(starts)]
    return starts[starts < ends], ends[starts < ends]


def overlap_mask(
    starts: np.ndarray, ends: np.ndarray, coverage: tuple[np.ndarray, np.ndarray]
):
    """Return a mask of the intervals that overlap `coverage`, as returned by `covered`."""
    return np.searchsorted(coverage[0], ends) > np.searchsorted(
        coverage[1], starts, side="right"
    )


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()
