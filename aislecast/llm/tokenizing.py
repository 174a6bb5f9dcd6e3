"""Locate vocabulary files and encode texts to token ids efficiently."""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from aislecast.llm.arrays import to_binary_array, offsets_from_counts, flatten_bytes
from aislecast.llm.word_cache import WordCache

TOKEN_BYTES = 4

# Encoding uncached words dominates the runtime. A cache of this size takes about 60 MB per worker.
MAX_CACHED_WORDS = 1_300_000
WORDS_PER_CALL = 64

# Flags the last UTF-8 byte of every whitespace character; the highest is the ideographic space (U+3000).
IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory) / name


class CachingEncoder:
    """A ``tokenizers`` wrapper that caches each distinct word's ids and produces the same ids as whole-text encoding.

    A byte-level tokenizer never merges a word with the space that follows it, so text can safely be split there. Other
    tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = (
            _token_sizes(self._tokenizer)
            if _preserves_word_boundaries(self._tokenizer)
            else None
        )
        self._known = (
            None
            if self._token_sizes is None
            else WordCache(MAX_CACHED_WORDS, len(self._token_sizes) - 1)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids and per-text offsets, without adding special tokens."""
        if self._token_sizes is None:
            return self._encode_each(texts)
        data, text_bounds = flatten_bytes(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[text_bounds] = True
        split_points = np.flatnonzero(is_boundary)
        words = to_binary_array(data, split_points).dictionary_encode()
        ids, word_bounds = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            word_bounds[np.searchsorted(split_points, text_bounds)] // TOKEN_BYTES,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        cached_ids, is_miss = self._known.get(words)
        uncached_words = words.filter(is_miss)
        new_ids = self._encode_joined(uncached_words)
        self._known.put(uncached_words, new_ids)
        return pc.replace_with_mask(cached_ids, pa.array(is_miss), new_ids)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words and split the ids by byte length, as per-word calls cost more than the merges."""
        data, bounds = flatten_bytes(words)
        is_batch_boundary = ~_word_start_mask(data)[bounds]
        is_batch_boundary[::WORDS_PER_CALL] = True
        ids, _ = self._encode_each(to_binary_array(data, bounds[is_batch_boundary]))
        return to_binary_array(
            ids, np.searchsorted(offsets_from_counts(self._token_sizes[ids]), bounds)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = array("I"), [0]
        for text in texts.cast(pa.string()).to_pylist():
            ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            bounds.append(len(ids))
        return np.array(ids, np.uint32), np.array(bounds)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | Path
) -> Callable[[], CachingEncoder]:
    """Broadcast the tokenizer and return a getter for the per-worker encoder. Executors need no access to the file."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_worker_encoder() -> CachingEncoder:
        # Workers retain broadcast values across tasks, so the encoder and its word cache are reused.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_worker_encoder


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all positions plus the end, marking spaces that are guaranteed not to follow whitespace."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == ord(" ")) & ~IS_WHITESPACE_END_BYTE[data[:-1]]
    return is_start


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.rstrip or " " in token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary represents each byte as one character."""
    size_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    size_by_id |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array(
        [size_by_id.get(token_id, 0) for token_id in range(max(size_by_id) + 1)]
    )
