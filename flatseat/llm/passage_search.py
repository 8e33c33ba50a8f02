"""Settings and candidate verification for duplicate passage detection."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flatseat.llm.arrays import (
    from_binary,
    merge_intervals,
    lengths_to_offsets,
    parent_indices,
    random_uint64,
    concat_ranges,
)
from flatseat.llm.text import shingle_hashes


@dataclass(frozen=True)
class PassageSearch:
    """Similarity and recall settings for duplicate passage detection.

    A duplicate passage has at least `min_words` words, and starts and ends with a shingle from its
    source. Every window of `min_words` words must meet the Jaccard `threshold` against the source,
    using ASCII case-insensitive shingles. `miss_rate` is the probability that a window exactly at
    the threshold shares no min-hash with its source, and determines the number of hashes. One task
    compares about `tile_members` windows that share a min-hash against as many others.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    tile_members: int = 1000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.shingle_words <= self.min_words and self.tile_members > 0):
            raise ValueError("need 0 < shingle_words <= min_words and 0 < tile_members")
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")

    @property
    def hashes(self) -> int:
        """The minimum number of min-hashes that keeps false negatives within `miss_rate`."""
        mismatch_prob = 1 - self.threshold
        return (
            math.ceil(math.log(self.miss_rate) / math.log(mismatch_prob))
            if mismatch_prob
            else 1
        )

    @property
    def min_shingles(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_matches(self) -> int:
        """The number of shingles two minimum-length passages must share to meet the threshold."""
        return math.ceil(
            2 * self.min_shingles * self.threshold / (1 + self.threshold) - 1e-9
        )


def matching(
    codes: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    excerpts: pa.Array,
    search: PassageSearch,
):
    """Return the candidate index, start and end of each span matching its candidate's excerpt."""
    width = search.shingle_words
    window_size = search.min_shingles
    shingles, offsets = shingle_hashes(
        codes[concat_ranges(start, end - start)], lengths_to_offsets(end - start), width
    )
    src_shingles, src_offsets = shingle_hashes(*from_binary(excerpts, np.uint16), width)
    salts = random_uint64(len(start), 0)
    candidate_idx = parent_indices(offsets)
    shingles = shingles + salts[candidate_idx]
    src_shingles = np.sort(src_shingles + salts[parent_indices(src_offsets)])
    is_match = (
        src_shingles[np.searchsorted(src_shingles, shingles, side="right") - 1]
        == shingles
    )

    cum_matches = lengths_to_offsets(is_match)
    win_starts = concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)
    win_starts = win_starts[
        cum_matches[win_starts + window_size] - cum_matches[win_starts]
        >= search.min_matches
    ]
    # Trim each window to its first and last match so that unrelated adjacent text is not removed.
    match_idx = np.flatnonzero(is_match)
    first, last = (
        match_idx[cum_matches[win_starts]],
        match_idx[cum_matches[win_starts + window_size] - 1],
    )
    _, span_offsets = merge_intervals(first, last)
    first, last = first[span_offsets[:-1]], last[span_offsets[1:] - 1]
    first, last = (bound[last - first + 1 >= window_size] for bound in (first, last))
    shift = (start - offsets[:-1])[candidate_idx[first]]
    return candidate_idx[first], first + shift, last + width + shift
