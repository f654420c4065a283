"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total cost exceeds ``budget`` by at most one item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(costs)])
    )


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array, returning its values and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` into byte strings, which Spark copies much faster than lists."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def from_binary_array(binaries: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte strings, returning the flattened values and the number of values in each."""
    binaries = binaries.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    bounds = np.frombuffer(offsets, np.int64)[binaries.offset :][: len(binaries) + 1]
    values = np.frombuffer(data[bounds[0] : bounds[-1]], dtype)
    return values, np.diff(bounds) // values.itemsize
