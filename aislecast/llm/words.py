"""Vectorized splitting of texts into words, lines and shingles, represented as offsets and 64-bit hashes.

A word is a run of bytes other than ASCII whitespace (space, and tab through carriage return). Hashes ignore ASCII case.
"""

from typing import NamedTuple

import numpy as np

from aislecast.llm.arrays import (
    offsets_from_counts,
    group_sums,
    uint64_windows,
    mix,
    group_indices,
    concat_ranges,
)

# 2**64 divided by the golden ratio, the usual multiplier for combining hashes.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The byte range and hash of each word, with per-text offsets into those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(data: np.ndarray, text_bounds: np.ndarray) -> Words:
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    lowercased = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(
        ord("a") - ord("A")
    )
    return Words(
        starts,
        ends,
        _hash_ranges(lowercased, starts, ends - starts),
        np.searchsorted(starts, text_bounds),
    )


def split_lines(
    data: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of the lines (including their newlines) and per-text offsets into the lines."""
    line_bounds = np.union1d(text_bounds, np.flatnonzero(data == ord("\n")) + 1)
    return line_bounds, np.searchsorted(line_bounds, text_bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` words at each position, zero-padded past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += padded[offset : offset + len(hashes)]
    return mix(combined)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ordered shingle hashes and per-text offsets. A text under ``width`` words has one, or none if blank."""
    word_counts = np.diff(words.bounds)
    padded_starts = words.bounds[:-1] + np.arange(len(word_counts)) * width
    padded = np.zeros(len(words.hashes) + len(word_counts) * width, np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = words.hashes
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return window_hashes(padded, width)[
        concat_ranges(padded_starts, shingle_counts)
    ], offsets_from_counts(shingle_counts)


def distinct_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes deduplicated within each text, and per-text offsets."""
    shingles, bounds = shingle_hashes(words, width)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first)
    return shingles[distinct_indices[:-1]], np.searchsorted(distinct_indices, bounds)


def distinct_ratio(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the fraction of distinct hashes per group, comparing only the upper 32 bits; 1 for an empty group."""
    counts = np.diff(bounds)
    sorted_keys = np.sort(
        group_indices(counts).astype(np.uint64) << np.uint64(32)
        | hashes >> np.uint64(32)
    )
    is_duplicate = np.zeros(len(sorted_keys), bool)
    is_duplicate[1:] = sorted_keys[1:] == sorted_keys[:-1]
    return 1 - group_sums(is_duplicate, bounds) / np.maximum(counts, 1)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return a text's shingles as tuples of words, for exact comparison."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = uint64_windows(data)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return mix(
            mix(windows[positions] << excess_bits) + remaining_bytes.astype(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    hashes[long_indices] += group_sums(
        hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
        offsets_from_counts(extra_blocks),
    )
    return hashes
