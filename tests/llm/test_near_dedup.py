import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislecast.llm import linking, queries, queries_sql
from aislecast.llm.arrays import flatten_bytes, mix
from aislecast.llm.components import connected_components
from aislecast.llm.minhash import match_threshold, compute_signatures
from aislecast.llm.near_dedup import find_near_duplicates
from aislecast.llm.words import shingle_hashes, shingle_set, split_words
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    get_shingles,
    find_similarity_components,
    find_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def brute_force_near_dedup(texts: dict, width: int) -> dict:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    return {
        doc_id: (len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_similarity_components(shingles).items()
    }


def collect_dedup_results(result) -> dict:
    return collect_by_doc_id(result, "n_shingles", "component_id", "kept")


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [" ", "\n", "\x0b", "a", "A", "É", "\x00", " ", "longer-than-8"]
            )
        )
    )
)
def test_distinct_hash_counts_match_distinct_shingle_counts(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    hashes, offsets = shingle_hashes(
        split_words(*flatten_bytes(pa.array(texts, pa.string()))), 3
    )
    expected = [get_shingles(text, 3) for text in texts]
    assert [
        len(set(hashes[start:end])) for start, end in zip(offsets, offsets[1:])
    ] == list(map(len, expected))
    assert [len(shingle_set(text.encode(), 3)) for text in texts] == list(
        map(len, expected)
    )
    assert len(set(hashes)) == len(set().union(*expected))


def test_minhash_values_match_independently_with_jaccard_probability():
    shingle_ids = np.arange(3000)[:, None] * 100 + np.arange(90)
    left, right = (
        compute_signatures(mix((shingle_ids + shift).ravel()), np.arange(3001) * 90)
        for shift in (0, 10)
    )
    matches = (left == right).sum(axis=1)
    assert (matches.mean(), matches.std()) == pytest.approx((102.4, 4.53), abs=0.4)
    assert matches.min() >= match_threshold(0.8, 1e-7) == 77


def test_connected_components_handles_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (7, 7),
        (300, 301),
        (301, 300),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_query_matches_brute_force_comparison(spark, small_dir, small_texts):
    assert collect_dedup_results(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_near_dedup(small_texts, 4)


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries_sql.NEAR_DUPLICATES))
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_finds_edges_between_non_pivot_documents_across_blocks(spark):
    base_text = generate_text(200, 1)
    word_sequence = words(400, 2)
    variants = [replace_words(base_text, 6, seed) for seed in range(25)]
    texts = [
        base_text,
        *variants,
        *(
            replace_words(variant, 1, 100 + seed)
            for seed, variant in enumerate(variants)
        ),
    ]
    texts += [
        f"{generate_text(100, 3)} {generate_text(5 + seed % 20, 200 + seed)}"
        for seed in range(60)
    ]
    texts += [
        " ".join(word_sequence[shift : shift + 100]) for shift in range(0, 300, 10)
    ]
    random.Random(4).shuffle(texts)
    texts = dict(enumerate(texts))
    assert collect_dedup_results(
        find_near_duplicates(documents(spark, texts), block_members=8)
    ) == brute_force_near_dedup(texts, 5)


def test_large_near_duplicate_cluster_needs_linear_comparisons(spark, monkeypatch):
    pair_counts = []
    original_linked_spokes = linking._linked_spokes
    monkeypatch.setattr(
        linking,
        "_linked_spokes",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_linked_spokes(pairs, *args),
    )
    monkeypatch.setattr(
        linking,
        "_bridges_in_cell",
        lambda *args: pytest.fail("followers were compared"),
    )
    texts = {
        doc_id: replace_words(generate_text(200, 1), 1, doc_id)
        for doc_id in range(1500)
    }
    assert set(
        collect_by_doc_id(
            find_near_duplicates(documents(spark, texts)), "component_id"
        ).values()
    ) == {0}
    assert sum(pair_counts) < 3 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, 1)
    short_text = generate_text(9, 2)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "Two words",
        5: "two\tWORDS",
        6: "É",
        7: "é",
        8: long_text,
        9: replace_words(long_text, 100, 3),
        10: short_text,
        11: short_text.rsplit(" ", 1)[0],
        -12: short_text.rsplit(" ", 2)[0],
    }
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), (4, "Two words"), (None, short_text)])
    )
    actual = collect_dedup_results(find_near_duplicates(docs))
    assert actual == brute_force_near_dedup(texts, 5)
    assert [doc_id for doc_id in texts if not actual[doc_id][2]] == [5, 9, 11]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
