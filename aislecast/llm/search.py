"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size; each task runs one block
against one shard, and the per-shard results are merged. A query's terms are sorted by their score upper bounds. The
lowest, which together cannot beat the current k-th best score, are *non-essential*: only the other terms' postings are
traversed, and the non-essential ones are probed only while a candidate can still enter the top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.arrays import group_indices, run_bounds
from aislecast.llm.corpus import hash_bucket, repartition_by_group
from aislecast.operators.keys import top_n_per_key

SHARD_POSTINGS = 1_000_000
BLOCK_QUERIES = 1024

# A shard's first segment is scored almost exhaustively to establish a threshold. Later segments grow geometrically.
FIRST_SEGMENT_ROWS = 512
SEGMENT_GROWTH = 32

HIT_SCHEMA = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Quantize dense vectors to ``id, terms, weights``: each position becomes a term with weight ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    valid_vectors = vectors.filter(F.forall(vector, lambda x: F.abs(x) < float("inf")))
    return valid_vectors.select(
        F.col(id_column).alias("id"),
        F.transform(vector, lambda _, position: position).alias("terms"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    shard_postings: int = SHARD_POSTINGS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id, rank, id, score``, breaking ties by lowest id.

    Both inputs hold sparse vectors: ``id``, distinct integer ``terms`` and their signed integer ``weights``. Missing
    terms have weight 0, so an empty vector scores 0. Rows containing nulls are dropped and other columns are ignored.
    Queries are deduplicated, but duplicate candidates are ranked separately. Empty input returns an empty DataFrame.
    Weights that could overflow a 64-bit score raise an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _select_valid_vectors(queries).distinct()
    candidates = _select_valid_vectors(candidates)
    n_postings = candidates.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    n_shards = math.ceil(n_postings / shard_postings)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)

    def replicate_to_cells(df: DataFrame, first_cell, step: int, n_replicas: int):
        cells = F.sequence(
            first_cell, first_cell + step * (n_replicas - 1), F.lit(step)
        )
        return repartition_by_group(
            df.select("*", F.explode(cells).alias("cell")), "cell", n_shards * n_blocks
        ).groupBy("cell")

    query_groups = replicate_to_cells(
        queries, hash_bucket(n_blocks, "id") * n_shards, 1, n_shards
    )
    candidate_groups = replicate_to_cells(
        candidates, hash_bucket(n_shards, "id"), n_shards, n_blocks
    )
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, exclude_self),
        "query_id long, id long, score long",
    )
    top_hits = top_n_per_key(hits, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return top_hits.select("query_id", "rank", "id", "score")


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("id").cast("long"),
        *(F.col(name).cast("array<long>") for name in ("terms", "weights")),
    )
    has_no_nulls = F.forall(F.concat("terms", "weights"), lambda x: x.isNotNull())
    return typed.filter(F.col("id").isNotNull() & has_no_nulls)


@dataclass(frozen=True)
class Postings:
    """Posting list for one term: ascending row indices, their weights, and the minimum and maximum weight."""

    rows: np.ndarray
    weights: np.ndarray
    lowest: int
    highest: int

    def probe(self, rows: np.ndarray, row_count: int) -> np.ndarray:
        """Look up the term's weight in each of the given rows, returning 0 where it is absent."""
        if len(self.rows) == row_count:
            return self.weights[rows]
        positions = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
        return self.weights[positions] * (self.rows[positions] == rows)


class Segment:
    """An inverted index over a contiguous range of candidates sorted by id."""

    def __init__(self, candidates: pa.Table):
        self.ids = candidates["id"].to_numpy()
        terms, weights = (
            candidates[name].combine_chunks() for name in ("terms", "weights")
        )
        order = np.argsort(terms.flatten().to_numpy(), kind="stable")
        rows = group_indices(terms.value_lengths().to_numpy())[order]
        terms, weights = (
            terms.flatten().to_numpy()[order],
            weights.flatten().to_numpy()[order],
        )
        bounds = run_bounds(terms)
        self.postings = {
            int(terms[run.start]): Postings(
                rows[run],
                weights[run],
                int(weights[run].min()),
                int(weights[run].max()),
            )
            for run in map(slice, bounds[:-1], bounds[1:])
        }

    def scores_above(
        self, query: dict[int, int], threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the candidates that score above the threshold."""
        query_postings = [
            (weight, self.postings[term])
            for term, weight in query.items()
            if term in self.postings
        ]
        if (
            sum(
                abs(weight) * max(postings.highest, -postings.lowest)
                for weight, postings in query_postings
            )
            >= 2**63
        ):
            raise OverflowError("the weights are too large for 64-bit scores")
        essential = [
            (
                max(weight * postings.lowest, weight * postings.highest, 0),
                weight,
                postings,
            )
            for weight, postings in query_postings
        ]
        essential.sort(key=lambda entry: -entry[0])
        non_essential, remaining_bound = [], 0
        while essential and remaining_bound + essential[-1][0] <= threshold:
            non_essential.append(essential.pop())
            remaining_bound += non_essential[-1][0]

        scores = np.zeros(len(self.ids), np.int64)
        for _, weight, postings in essential:
            scores[postings.rows] += weight * postings.weights
        rows = np.flatnonzero(scores > threshold - remaining_bound)
        scores = scores[rows]
        while non_essential and len(rows):
            upper_bound, weight, postings = non_essential.pop()
            scores += weight * postings.probe(rows, len(self.ids))
            remaining_bound -= upper_bound
            competitive = scores > threshold - remaining_bound
            rows = rows[competitive]
            scores = scores[competitive]
        return self.ids[rows], scores


def _search_shard(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` hits per query within one shard.

    Segments are searched in id order, so a later candidate must strictly exceed the k-th score.
    """
    candidates = candidates.sort_by("id")
    segments = []
    segment_size = FIRST_SEGMENT_ROWS
    while candidates.num_rows:
        segments.append(Segment(candidates[:segment_size]))
        candidates = candidates[segment_size:]
        segment_size = segment_size * SEGMENT_GROWTH
    hits = []
    for query in queries.to_pylist():
        vector = dict(zip(query["terms"], query["weights"], strict=True))
        top_ids = top_scores = np.zeros(0, np.int64)
        for segment in segments:
            ids, scores = segment.scores_above(
                vector, int(top_scores[-1]) if len(top_scores) == k else -math.inf
            )
            eligible = (ids != query["id"]) | (not exclude_self)
            ids = np.append(top_ids, ids[eligible])
            scores = np.append(top_scores, scores[eligible])
            top_idx = np.argsort(-scores, kind="stable")[:k]
            top_ids = ids[top_idx]
            top_scores = scores[top_idx]
        hits.append(
            pa.record_batch(
                [np.full(len(top_ids), query["id"]), top_ids, top_scores],
                schema=HIT_SCHEMA,
            )
        )
    return pa.Table.from_batches(hits, HIT_SCHEMA).combine_chunks()
