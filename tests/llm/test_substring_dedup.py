import re
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aislecast.llm import queries
from aislecast.llm.substring_dedup import remove_repeated_substrings
from aislecast.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_substring_dedup(texts: dict, length: int = 50) -> dict:
    """Remove substrings seen in earlier documents and return (removed spans, remaining bytes) per document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        substrings, duplicate_mask = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ], bytearray(len(data))
        for offset, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[offset : offset + length] = b"x" * length
        seen.update(substrings)
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            remaining_bytes,
        )
    return results


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from([b"\0", b"\0" * 9, b"a", b"b", b"ab" * 6, b"\xff"])).map(
        b"".join
    ),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    assert build_lcp_array(data, suffix_array, depth)[1:].tolist() == [
        max(size for size in range(len(left) + 1) if left[:size] == right[:size])
        for left, right in zip(prefixes, prefixes[1:])
    ]


def test_query_matches_brute_force(spark, small_dir, small_texts):
    result_df = queries.repeated_substrings(spark, small_dir)
    assert collect_by_doc_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            size := len(small_texts[doc_id].encode()),
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in brute_force_substring_dedup(
            small_texts
        ).items()
    }


def test_splitting_skewed_shards_does_not_change_result(spark):
    base_text = generate_text(150, 1)
    shared_line = generate_text(9, 2)
    text_factories = [
        lambda doc_id: base_text,
        lambda doc_id: replace_words(base_text, 3, doc_id),
        lambda doc_id: f"{generate_text(10, doc_id)} {shared_line} {generate_text(10, doc_id % 7)}",
        lambda doc_id: "ab " * doc_id,
    ]
    texts = {doc_id: text_factories[doc_id % 4](doc_id) for doc_id in range(400)}
    result_df = remove_repeated_substrings(documents(spark, texts), shard_bytes=8192)
    assert collect_by_doc_id(
        result_df, "removed", "kept"
    ) == brute_force_substring_dedup(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(40_000, 1)
    min_length_text = "0123456789" * 5
    texts = {
        -1: None,
        2: "",
        3: long_text,
        4: f"x{long_text}y",
        5: min_length_text,
        6: min_length_text,
        7: min_length_text[:25],
        8: min_length_text[25:],
        9: min_length_text[:49],
        10: "q" * 300_000,
        11: "q" * 300_000,
        12: "z" * 49 + "é",
        13: "z" * 49 + "è",
        14: generate_text(20, 2) * 2,
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*texts.items(), (5, min_length_text), (None, long_text)])
    )
    assert collect_by_doc_id(
        remove_repeated_substrings(docs_df), "removed", "kept"
    ) == brute_force_substring_dedup(texts)


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
