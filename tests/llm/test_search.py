import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from aislecast.llm import queries, queries_sql
from aislecast.llm.search import Postings, Segment, quantize, top_k
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_same_rows, values

SPARSE_VECTOR_SCHEMA = pa.schema(
    {"id": pa.int64(), "terms": pa.list_(pa.int64()), "weights": pa.list_(pa.int64())}
)


def make_sparse_vector_table(vectors: dict[int, dict[int, int]]) -> pa.Table:
    rows = [
        {"id": vec_id, "terms": list(vector), "weights": list(vector.values())}
        for vec_id, vector in vectors.items()
    ]
    return pa.Table.from_pylist(rows, SPARSE_VECTOR_SCHEMA)


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{small_dir}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(queries_sql.NEAREST_EMBEDDINGS))
    assert_same_rows(queries.nearest_embeddings(spark, small_dir), expected)


def test_sharded_top_k_matches_brute_force_for_sparse_signed_vectors_with_ties(spark):
    rng = random.Random(1)
    vectors = {
        vec_id: {
            term: rng.randint(-3, 3)
            for term in rng.sample(range(25), rng.randint(0, 8))
        }
        for vec_id in range(-1000, 2000)
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    expected = []
    for query_id, query in query_vectors.items():
        scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:7], 1)
        ]
    input_dfs = [
        spark.createDataFrame(make_sparse_vector_table(rows))
        for rows in (query_vectors, vectors)
    ]
    assert (
        values(top_k(*input_dfs, k=7, shard_postings=6000, block_queries=25))
        == expected
    )


def test_low_weight_common_term_is_probed_only_for_competitive_rows(monkeypatch):
    probed_rows, original_probe = [], Postings.probe
    monkeypatch.setattr(
        Postings,
        "probe",
        lambda self, rows, count: probed_rows.extend(rows)
        or original_probe(self, rows, count),
    )
    segment = Segment(
        make_sparse_vector_table(
            {
                vec_id: {0: 1} | ({1: 50} if vec_id % 100 == 0 else {})
                for vec_id in range(300)
            }
        )
    )
    ids, scores = segment.scores_above({0: 1, 1: 1}, threshold=50)
    assert (ids.tolist(), scores.tolist(), probed_rows) == (
        [0, 100, 200],
        [51] * 3,
        [0, 100, 200],
    )


def test_handles_edge_case_vectors(spark):
    vectors_df = quantize(
        make_embeddings_df(
            spark,
            [
                (0, [1.0, -0.0001]),
                (0, [1.0, -0.0001]),
                (1, None),
                (2, [None, 1.0]),
                (3, [np.nan, 1.0]),
                (4, [-np.inf, 1.0]),
                (5, []),
                (6, [-1.0]),
                (7, [0.5, 1.0, 9.0]),
                (7, [0.5, 1.0, 9.0]),
                (None, [9.0, 0.0]),
            ],
        ),
        "vec_id",
        "embedding",
    )
    assert values(top_k(vectors_df.filter("id < 5"), vectors_df)) == [
        (0, 1, 7, 1024 * 511),
        (0, 2, 7, 1024 * 511),
        (0, 3, 5, 0),
        (0, 4, 6, -1024 * 1024),
    ]


def test_handles_empty_input(spark):
    vectors_df = quantize(make_embeddings_df(spark, []), "vec_id", "embedding")
    assert top_k(vectors_df, vectors_df).collect() == []


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        Segment(make_sparse_vector_table({1: {0: 2**40}})).scores_above(
            {0: -(2**40)}, 0
        )
