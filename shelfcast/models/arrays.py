"""Conversions between Arrow list columns and NumPy arrays with rows on the last axis."""

import numpy as np
import pyarrow as pa


def lists_to_numpy(lists: pa.Array) -> np.ndarray:
    """Convert a column of equal-length, possibly nested lists to an array, skipping null rows."""
    shape = [len(lists) - lists.null_count]
    while isinstance(lists, (pa.ListArray, pa.LargeListArray)):
        n_lists = len(lists) - lists.null_count
        lists = lists.flatten()
        shape.append(len(lists) // n_lists)
    values = lists.to_numpy(zero_copy_only=False).reshape(shape)
    return np.ascontiguousarray(np.moveaxis(values, 0, -1))


def numpy_to_lists(values: np.ndarray, like: pa.Array) -> pa.Array:
    """Convert a 2-D array to a list column, restoring null rows wherever `like` is null."""
    is_valid = like.is_valid().to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(is_valid) * len(values)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.T.ravel(), mask=like.is_null())
