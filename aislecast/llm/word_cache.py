"""A per-worker cache from words to token ids, backed by two fixed-size arrays."""

import numpy as np
import pyarrow as pa

from aislecast.llm.arrays import (
    to_binary_array,
    offsets_from_counts,
    flatten_bytes,
    mix,
    random_odd_multipliers,
    concat_ranges,
)

# A slot holds a word's bytes and token ids, each followed by its length: 48 bytes for a vocabulary size up to 65,536.
MAX_WORD_BYTES = 23
MAX_WORD_TOKENS = 11


class WordCache:
    """A two-way set-associative cache: each word hashes to two slots, and a hit requires an exact byte match."""

    def __init__(self, num_slots: int, max_token_id: int):
        self._words = np.zeros((num_slots, (MAX_WORD_BYTES + 1) // 8), np.uint64)
        self._ids = np.zeros(
            (num_slots, MAX_WORD_TOKENS + 1), np.min_scalar_type(max_token_id)
        )

    def get(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's uint32 token ids (empty on a miss) and a mask of cache misses."""
        keys, fits = _pad_groups(*flatten_bytes(words), MAX_WORD_BYTES)
        keys = keys.view(np.uint64)
        primary, secondary = self._slots(keys)
        primary_hit, secondary_hit = (
            (self._words.take(slots, axis=0) == keys).all(axis=1)
            for slots in (primary, secondary)
        )
        entries = self._ids.take(np.where(primary_hit, primary, secondary), axis=0)
        counts = np.where(fits & (primary_hit | secondary_hit), entries[:, -1], 0)
        ids = entries[np.arange(MAX_WORD_TOKENS + 1) < counts[:, None]].astype(
            np.uint32
        )
        return to_binary_array(ids, offsets_from_counts(counts)), counts == 0

    def put(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache the words that fit in a slot. Primary entries are never evicted, as early words tend to be frequent."""
        data, bounds = flatten_bytes(ids)
        flat_ids = data.view(np.uint32)
        keys, word_fits = _pad_groups(*flatten_bytes(words), MAX_WORD_BYTES)
        values, ids_fit = _pad_groups(
            flat_ids, bounds // flat_ids.itemsize, MAX_WORD_TOKENS
        )
        keys = keys.view(np.uint64)[word_fits & ids_fit]
        values = values[word_fits & ids_fit]
        primary, secondary = self._slots(keys)
        slots, insert_indices = np.unique(
            np.where(self._ids[primary, -1] == 0, primary, secondary), return_index=True
        )
        self._words[slots], self._ids[slots] = (
            keys[insert_indices],
            values[insert_indices],
        )

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        set_indices = mix(
            mix(keys) @ random_odd_multipliers(keys.shape[1], 0)
        ) % np.uint64(len(self._words) // 2)
        primary = 2 * set_indices.astype(np.int64)
        return primary, primary + 1


def _pad_groups(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group padded to ``width`` with its length appended (all zeros if too long), and whether it fits."""
    lengths = np.diff(bounds)
    fits = lengths <= width
    lengths = lengths * fits
    rows = np.zeros((len(lengths), width + 1), values.dtype)
    rows[np.arange(width + 1) < lengths[:, None]] = values[
        concat_ranges(bounds[:-1], lengths)
    ]
    rows[:, -1] = lengths
    return rows, fits
