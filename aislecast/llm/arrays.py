"""Vectorised NumPy helpers for ragged arrays: n texts or groups stored contiguously, delimited by n + 1 offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = offsets_from_counts(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def running_totals(values: np.ndarray) -> np.ndarray:
    """Return the prefix sums with a leading zero. Unsigned values wrap around on overflow."""
    totals = np.cumsum(values)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each group. Empty groups sum to 0."""
    return np.diff(running_totals(values)[offsets])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding-window minimum or maximum over ``width`` elements by repeatedly doubling the window."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = reducer(values[:-step], values[step:])
        window_size += step
    return values


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def random_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random odd multipliers, each of which defines a permutation of the 64-bit integers."""
    return mix(np.arange(1, count + 1) + (seed << 32)) | np.uint64(1)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and row offsets of a string or binary array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one row of raw bytes per group."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices. Each may exceed ``max_bytes``, but by less than the size of its last text."""
    offsets = run_bounds(
        offsets_from_counts(pc.binary_length(texts).to_numpy())[:-1] // max_bytes
    )
    return map(slice, offsets[:-1].tolist(), offsets[1:].tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty batches of bounded ``text`` size."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], max_bytes)
    )
