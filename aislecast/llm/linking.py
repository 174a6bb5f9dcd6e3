"""Cluster similar texts into connected components, starting from posting lists of candidates.

Two texts in the same posting list are linked if their sketches match in enough coordinates and their full shingle
sets meet the similarity threshold. The components reflect all such links, without materializing all pairs of a list:

1. Each member is compared with its list's *pivot*, the most representative member. This resolves a near-duplicate
   cluster of any size with one comparison per member.
2. A pivot's candidates that are still in different components are compared pairwise, in blocks that distribute large
   candidate sets across tasks. Each task emits only the links that merge two components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.arrays import flatten_bytes, group_indices
from aislecast.llm.components import connected_components, with_component
from aislecast.llm.corpus import (
    hash_bucket,
    materialize_id_table,
    settle,
    shuffle_partitions,
)
from aislecast.llm.words import distinct_shingles, shingle_set, split_words
from aislecast.operators.keys import join_key_aggregates, keep_first_per_key

MAX_BLOCK_MEMBERS = 512

# When sizing blocks, a text longer than this counts as multiple members.
MEMBER_BYTES = 4096
COORDINATES_PER_STRIDE = 32
SHINGLES_PER_MATMUL = 4096
LINK_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class LinkRule:
    """Link thresholds: ``min_matches`` equal sketch coordinates and Jaccard ``similarity`` on ``width``-word shingles."""

    width: int
    similarity: float
    min_matches: int
    block_members: int = MAX_BLOCK_MEMBERS

    def __post_init__(self):
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "width must be positive, and similarity above 0 and at most 1"
            )

    def exact_test(self) -> Callable[[pa.Scalar, pa.Scalar], bool]:
        """Return a predicate that checks the Jaccard threshold on unhashed shingles, using integer arithmetic."""
        threshold = Fraction(str(self.similarity))
        get_shingles = lru_cache(2)(partial(shingle_set, width=self.width))

        def is_similar(left_text: pa.Scalar, right_text: pa.Scalar) -> bool:
            left = get_shingles(left_text.as_py())
            right = get_shingles(right_text.as_py())
            overlap = len(left & right)
            return (
                overlap * threshold.denominator
                >= (len(left) + len(right) - overlap) * threshold.numerator
            )

        return is_similar


def shared_postings(node_keys: DataFrame) -> DataFrame:
    """Explode each ``node``'s ``keys`` into ``key, node, members`` rows, dropping single-member posting lists."""
    postings = node_keys.select("node", F.explode("keys").alias("key"))
    shared_keys = (
        postings.groupBy("key")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return postings.join(settle(shared_keys), "key")


def link_components(
    postings: DataFrame, fetch_members: Callable[[DataFrame], DataFrame], rule: LinkRule
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node directly or transitively linked to it as ``component``.

    ``postings`` is the output of ``shared_postings`` or a subset of it. ``fetch_members`` takes a table of nodes and
    adds their ``text`` bytes and ``sketch`` (one byte per coordinate).
    """
    by_node = postings.groupBy("node")
    node_keys = settle(
        by_node.agg(
            F.collect_list("key").alias("keys"), F.sum("members").alias("company")
        )
    )
    members = settle(fetch_members(materialize_id_table(node_keys.select("node"))))

    entries = node_keys.select("node", "company", F.explode("keys").alias("key"))
    pivots = keep_first_per_key(
        entries, ["key"], [F.desc("company"), "node"]
    ).selectExpr("key", "node AS pivot")
    candidates = settle(
        join_key_aggregates(entries, pivots, "key")
        .filter("node != pivot")
        .select("node", "pivot")
        .distinct()
    )
    components = connected_components(
        settle(_linked_spokes(candidates.toDF("a", "b"), members, rule))
    )

    merge_edges = settle(
        _link_follower_components(with_component(candidates, components), members, rule)
    )
    if merge_edges.count() == 0:
        return components
    return connected_components(components.toDF("a", "b").unionByName(merge_edges))


def find_matching_pairs(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return the indices of the row pairs that match in at least ``min_matches`` columns.

    Coordinates are compared in chunks, and a pair is pruned as soon as it has too many mismatches to qualify.
    """
    active = np.arange(len(left))
    mismatch_budget = np.full(len(left), sketches.shape[1] - min_matches)
    for start in range(0, sketches.shape[1], COORDINATES_PER_STRIDE):
        chunk = np.ascontiguousarray(
            sketches[:, start : start + COORDINATES_PER_STRIDE]
        )
        mismatch_budget -= (
            chunk.take(left[active], 0) != chunk.take(right[active], 0)
        ).sum(axis=1, dtype=np.uint8)
        active = active[mismatch_budget >= 0]
        mismatch_budget = mismatch_budget[mismatch_budget >= 0]
    return active


def _as_matrix(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].reshape(len(sketches), -1)


def _linked_spokes(pairs: DataFrame, members: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the candidate pairs that satisfy ``rule``. Texts are joined only for pairs whose sketches match."""

    def join_sides(rows: DataFrame, column: str) -> DataFrame:
        values = members.select("node", column)
        return rows.join(values.toDF("b", "right"), "b").join(
            values.toDF("a", "left"), "a"
        )

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = np.vstack(
                [_as_matrix(batch["left"]), _as_matrix(batch["right"])]
            )
            rows = np.arange(len(batch))
            yield batch.select(["a", "b"]).take(
                find_matching_pairs(sketches, rows, rows + len(batch), rule.min_matches)
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_similar = rule.exact_test()
        for batch in batches:
            yield batch.select(["a", "b"]).filter(
                pa.array(map(is_similar, batch["left"], batch["right"]), pa.bool_())
            )

    return join_sides(
        join_sides(pairs, "sketch").mapInArrow(prefilter, LINK_SCHEMA), "text"
    ).mapInArrow(verify, LINK_SCHEMA)


def _link_follower_components(
    candidates: DataFrame, members: DataFrame, rule: LinkRule
) -> DataFrame:
    """Find cross-component links among each pivot's candidates. The largest component is not compared with itself."""
    weights = members.select(
        "node", F.ceil(F.length("text") / MEMBER_BYTES).alias("size")
    )
    sizes = (
        candidates.join(weights, "node")
        .groupBy("pivot", "component")
        .agg(F.sum("size").alias("size"))
    )
    totals = sizes.groupBy("pivot").agg(
        F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("main")
    )
    non_main_size = F.col("size") - F.col("main.size")
    unresolved_pivots = settle(
        totals.filter(non_main_size > 0).select(
            "pivot",
            F.col("main.component").alias("main"),
            F.ceil(non_main_size / rule.block_members).alias("outer_blocks"),
            F.ceil(F.col("main.size") / rule.block_members).alias("main_blocks"),
        )
    )

    n_outer = F.col("outer_blocks")
    n_main = F.col("main_blocks")
    is_main = F.col("component") == F.col("main")
    replicated = (
        candidates.join(unresolved_pivots, "pivot")
        .join(members, "node")
        .select(
            "pivot",
            "component",
            "sketch",
            "text",
            F.when(is_main, n_outer + hash_bucket(n_main, "node"))
            .otherwise(hash_bucket(n_outer, "node"))
            .alias("block"),
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_main, n_outer).otherwise(n_outer + n_main) - 1
                )
            ).alias("other"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    group_cols = ["pivot", "low", "high"]
    grouped = replicated.repartition(
        shuffle_partitions(replicated.sparkSession), *group_cols
    ).groupBy(*group_cols)
    return grouped.applyInArrow(lambda rows: _bridges_in_cell(rows, rule), LINK_SCHEMA)


def _bridges_in_cell(rows: pa.Table, rule: LinkRule) -> pa.Table:
    """Compare two blocks of candidates and return a spanning forest of the links between their components."""
    component = rows["component"].to_numpy()
    block = rows["block"].to_numpy()
    texts = rows["text"].combine_chunks()
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    pair_mask = (
        (block == low)[:, None] & (block == high) & (component[:, None] != component)
    )
    pairs = np.array(np.nonzero(np.triu(pair_mask) if low == high else pair_mask))
    pairs = pairs[
        :,
        find_matching_pairs(
            _as_matrix(rows["sketch"].combine_chunks()), *pairs, rule.min_matches
        ),
    ]
    if pairs.size:
        pairs = pairs[
            :, _jaccard_similarities(texts, pairs, rule.width) >= rule.similarity
        ]

    merge_edges, is_similar = [], rule.exact_test()
    while pairs.size:
        (left, right), pairs = pairs[:, 0], pairs[:, 1:]
        if is_similar(texts[left], texts[right]):
            merge_edges.append((component[left], component[right]))
            component = np.where(
                component == component[left], component[right], component
            )
            pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
    return pa.table(list(np.array(merge_edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _jaccard_similarities(texts: pa.Array, pairs: np.ndarray, width: int) -> np.ndarray:
    """Compute each pair's Jaccard similarity over its full sets of shingle hashes.

    Intersection sizes come from incidence matrix products, which is efficient for many pairs over few texts.
    """
    text_ids, pair_indices = np.unique(pairs, return_inverse=True)
    shingles, bounds = distinct_shingles(
        split_words(*flatten_bytes(texts.take(text_ids))), width
    )
    sizes = np.diff(bounds)
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    row_idx = group_indices(sizes)[is_shared]
    col_idx = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]

    overlap = np.zeros((len(text_ids), len(text_ids)))
    num_shared = np.count_nonzero(doc_freq > 1)
    for start in range(0, num_shared, SHINGLES_PER_MATMUL):
        incidence = np.zeros(
            (len(text_ids), min(num_shared - start, SHINGLES_PER_MATMUL)), np.float32
        )
        in_chunk = (col_idx >= start) & (col_idx < start + SHINGLES_PER_MATMUL)
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    left, right = pair_indices.reshape(2, -1)
    return overlap[left, right] / (sizes[left] + sizes[right] - overlap[left, right])
