"""Content-defined chunking of byte strings with a gear rolling hash (Xia et al., 2014).

A chunk ends where the hash is the minimum of a sliding window of ``window_size`` positions. This
depends only on nearby bytes, so an insertion does not affect distant boundaries. Unlike testing the
hash against a mask, it also caps the gap between cut points at the window size. Chunks average
``window_size / 2`` bytes.
"""

import numpy as np
import xxhash

# Each step shifts the 32-bit hash by one bit, so it depends on only this many trailing bytes.
CONTEXT_BYTES = 32

GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte, using recursive doubling."""
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_ends(data: bytes, window_size: int) -> np.ndarray:
    """Return the end offset of each chunk. For non-empty input, the last is ``len(data)``."""
    return compute_chunk_digests(data, window_size)[1]


def compute_chunk_digests(
    data: bytes, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``starts``, ``ends`` and 64-bit ``digests`` of the chunks, including context.

    A chunk's context is the bytes that determined the preceding cut point. Including it prevents
    accidental matches, even for one-byte chunks.

    A short repeating pattern is split at every period, producing identical chunks. All but the
    first are merged and keep the same digest, so they count as a single duplicate.
    """
    ends = _find_cut_points(data, window_size)
    starts = np.maximum(np.append(0, ends)[:-1] - CONTEXT_BYTES, 0)
    chunks = (
        data[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(ends))
    is_group_start = np.ones(len(ends), bool)
    is_group_start[2:] = (digests[2:] != digests[1:-1]) | (digests[2:] != digests[:-2])
    is_group_end = np.append(is_group_start[1:], is_group_start[:1])
    return (
        starts[is_group_start],
        ends[is_group_end],
        digests[is_group_start].view(np.int64),
    )


def _find_cut_points(data: bytes, window_size: int) -> np.ndarray:
    if len(data) <= window_size:
        return np.array([len(data)] if data else [], np.int64)
    hashes = compute_gear_hashes(data)[:-1]
    window_minima = np.zeros(len(hashes) + window_size - 1, np.uint32)
    window_minima[window_size - 1 : len(hashes)] = _sliding_extremum(
        np.minimum, hashes, window_size
    )
    cut_points = np.flatnonzero(
        hashes == _sliding_extremum(np.maximum, window_minima, window_size)
    )
    return np.append(cut_points + 1, len(data))


def _sliding_extremum(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reducer(values[:-step], values[step:])
        current_size += step
    return values
