"""NumPy helpers for ragged arrays stored as flat values and offsets, like an Arrow list column.

`offsets[i]:offsets[i + 1]` is the slice of sequence `i`.
"""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that maps consecutive integers far apart.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate 64-bit pseudo-random integers, reproducible across machines and NumPy versions."""
    return mix(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed % 2**32 << 32))
        * GOLDEN_RATIO_64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segmented_reduce(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each sequence to one value, using 0 for empty sequences."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = np.zeros(len(non_empty), values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from the previous element in any key."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group adjacent or overlapping half-open intervals.

    Return the indices that sort the intervals by start, and the group offsets into those indices.
    """
    order = np.argsort(starts, kind="stable")
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order][1:] > np.maximum.accumulate(ends[order])[:-1]
    return order, np.append(np.flatnonzero(is_group_start), len(order))


def from_binary(column: pa.Array, dtype: np.typing.DTypeLike = np.uint8):
    """Return the values and offsets of a null-free string or binary column, viewed as `dtype`."""
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with the bytes of one sequence per row."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column with one sequence per row."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def to_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode mostly small counts as a binary column of varints (7 data bits, 1 continuation bit)."""
    counts = counts.astype(np.int64)
    sizes = 1 + np.searchsorted(128 ** np.arange(1, 9), counts, side="right")
    byte_offsets = lengths_to_offsets(sizes)
    data = (np.repeat(counts, sizes) >> 7 * local_indices(byte_offsets)).astype(
        np.uint8
    ) | 0x80
    data[byte_offsets[1:] - 1] &= 0x7F
    return to_binary(data, byte_offsets[offsets])


def from_varints(column: pa.Array) -> np.ndarray:
    """Decode a `to_varints` column into a flat array of counts, in row order."""
    data, _ = from_binary(column)
    offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    return segmented_reduce(
        np.add, (data & 0x7F).astype(np.int64) << 7 * local_indices(offsets), offsets
    )
