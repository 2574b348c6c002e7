"""NumPy helpers for ragged arrays, and hash functions shared by the operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with SplitMix64, which is collision-free."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of `width` hashes, in about log2(width) passes."""
    if len(hashes) < width:
        return hashes[:0]
    if width == 1:
        return hashes
    half = width // 2
    half_hashes = rolling_hash(hashes, half)
    combined = half_hashes[:-half] * np.uint64(pow(int(GOLDEN_GAMMA), half, 2**64))
    combined += half_hashes[half:]
    return combined[:-1] * GOLDEN_GAMMA + hashes[width - 1 :] if width % 2 else combined


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Apply `np.minimum` or `np.maximum` over a sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def is_new(values: np.ndarray) -> np.ndarray:
    """Flag the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and sizes of the runs that begin where `is_first` is true."""
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each consecutive group of rows. Empty groups sum to zero."""
    dtype = values.dtype if values.dtype.itemsize > 1 else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], axis=0, dtype=dtype)
    return sums


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), dtype=bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def outside_spans_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is false inside the given sorted, disjoint spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))


def batch_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total cost, excluding the last item, is at most `budget`."""
    for start, size in zip(
        *find_runs(is_new(sizes_to_bounds(costs)[:-1] // budget)), strict=True
    ):
        yield slice(int(start), int(start + size))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
