"""Two-stage suffix sorting (Itoh and Tanaka) for a single shard of a corpus.

A suffix is *S-type* if it sorts before its successor, and *L-type* otherwise. Only S-type suffixes are sorted directly.
The order of L-type suffixes is induced from their successors in one scan over the first-byte buckets.
"""

import numpy as np

from aislecast.llm.arrays import (
    offsets_from_counts,
    uint64_windows,
    concat_ranges,
    run_bounds,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes."""
    runs = run_bounds(data)
    run_bytes = data[runs[:-1]].astype(np.int16)
    run_lengths = np.diff(runs)
    is_s_type = np.repeat(np.diff(run_bytes, append=-1) > 0, run_lengths)
    bucket_bounds = offsets_from_counts(np.bincount(data, minlength=256))

    # Within a bucket, L-type suffixes come first.
    s_suffixes = _radix_sort(
        _sort_keys(data, depth), np.flatnonzero(is_s_type)[::-1], depth
    )
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    s_starts = bucket_bounds[1:] - s_counts
    order = np.empty(len(data), np.int64)
    order[concat_ranges(s_starts, s_counts)] = s_suffixes

    bucket_heads = bucket_bounds[:-1].copy()

    def induce(suffixes: np.ndarray) -> None:
        counts = np.bincount(data[suffixes], minlength=256)
        order[concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(data[suffixes], kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.arange(len(data))[-1:])
    offset_in_run = concat_ranges(0, run_lengths)
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        # Suffixes within a run of identical bytes are induced into the same bucket, by distance from the run's end.
        run_ends = order[bucket_bounds[byte] : bucket_heads[byte]]
        distances = concat_ranges(1, offset_in_run[run_ends])
        run_suffixes = np.repeat(run_ends, offset_in_run[run_ends]) - distances
        order[bucket_heads[byte] : s_starts[byte]] = run_suffixes[
            np.argsort(distances, kind="stable")
        ]
        predecessors = order[bucket_bounds[byte] : bucket_bounds[byte + 1]] - 1
        induce(predecessors[(predecessors >= 0) & (data[predecessors] > byte)])
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous in ``order``, up to ``depth``; 0 for the first."""
    keys = _sort_keys(data, depth)
    lcp = np.zeros(len(order), np.int64)
    is_equal = np.ones(max(len(order) - 1, 0), bool)
    for offset in range(0, depth, 8):
        block_keys = keys[order + offset]
        diff_bits = (block_keys[1:] ^ block_keys[:-1]).byteswap()
        lcp[1:] += (
            np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) // 8 * is_equal
        )
        is_equal &= diff_bits == 0
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(order[1:], order[:-1]))
    return np.minimum(lcp, depth)


def _sort_keys(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian integer sort key, zero-padded past the end."""
    return (
        uint64_windows(np.concatenate([data, np.zeros(depth, np.uint8)]))
        .astype(np.uint64)
        .byteswap(inplace=True)
    )


def _radix_sort(keys: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Stable-sort suffixes eight bytes at a time, reordering only the groups in which those bytes differ."""
    suffixes, group_ids = suffixes.copy(), np.zeros(len(suffixes), np.int64)
    for offset in range(0, depth, 8):
        block_keys = keys[suffixes + offset]
        needs_sort = np.zeros(len(suffixes), bool)
        needs_sort[
            group_ids[1:][
                (group_ids[1:] == group_ids[:-1]) & (block_keys[1:] != block_keys[:-1])
            ]
        ] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        sorted_indices = indices[np.lexsort((block_keys[indices], group_ids[indices]))]
        suffixes[indices], block_keys[indices] = (
            suffixes[sorted_indices],
            block_keys[sorted_indices],
        )
        group_ids[1:] = np.cumsum(
            (group_ids[1:] != group_ids[:-1]) | (block_keys[1:] != block_keys[:-1])
        )
    return suffixes
