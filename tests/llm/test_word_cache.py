import tracemalloc

import numpy as np
import pyarrow as pa

from aislecast.llm import queries
from aislecast.llm.tokenizing import CachingEncoder, vocabulary_path
from aislecast.llm.word_cache import WordCache


def test_encoder_memory_does_not_grow_with_distinct_words():
    encoder = CachingEncoder(
        vocabulary_path(queries.PACKING_TOKENIZER).read_text(encoding="utf-8")
    )
    encoder.encode(pa.array(["a first text"]))
    texts = pa.array([" ".join(f"w{i}" for i in range(50_000))])
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 500_000


def test_hash_collisions_never_return_wrong_token_ids():
    token_ids = {
        b"a": [1],
        b"a\0": [70_000, 2],
        b"b" * 23: [3] * 11,
        b"b" * 24: [4],
        b"c": [5] * 12,
        b"d": [6],
    }
    serialized_ids = {
        word: np.array(ids, np.uint32).tobytes() for word, ids in token_ids.items()
    }
    cache, cached_words = WordCache(2, 70_000), set()
    for word in token_ids:
        cache.put(pa.array([word]), pa.array([serialized_ids[word]]))
        cached_values, miss_mask = cache.get(pa.array(list(token_ids)))
        hits = {
            word: value
            for word, value, is_miss in zip(
                token_ids, cached_values.to_pylist(), miss_mask
            )
            if not is_miss
        }
        assert hits.items() <= serialized_ids.items()
        cached_words |= set(hits)
    assert cached_words == {b"a", b"a\0", b"b" * 23, b"d"}
