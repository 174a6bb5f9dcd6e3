"""Near-duplicate detection using an inverted index join on MinHash signatures.

Each document is indexed by its (coordinate, value) pairs. Two documents that collide in at least ``t`` of ``n``
coordinates must share a posting list among the ``n - t + 1`` shortest of each, so *prefix filtering* joins only those
and skips the longest lists. Collisions are counted for each candidate pair, and pairs that meet the threshold are
verified against their full shingle sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislecast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    group_sums,
    to_list_array,
    mix,
    split_batches,
)
from aislecast.llm.components import with_component
from aislecast.llm.corpus import document_bytes, materialize_id_table, settle
from aislecast.llm.linking import (
    MAX_BLOCK_MEMBERS,
    LinkRule,
    link_components,
    shared_postings,
)
from aislecast.llm.minhash import NUM_PERMUTATIONS, match_threshold, compute_signatures
from aislecast.llm.words import distinct_shingles, split_words

MISS_RATE = 1e-7
SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, set_digest binary, keys array<long>, sketch binary"
)


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    miss_rate: float = MISS_RATE,
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each document.

    Documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``similarity``.
    Each component is identified by its smallest id, which is the document kept. There are no false positives. A pair
    exactly at the threshold is missed with probability at most ``miss_rate``, and more similar pairs far less often.

    A text shorter than ``width`` words forms one shingle. A text that is null or has no words has no shingles and is
    never linked, and long texts are processed in full. Rows with a null id are dropped, duplicate ids count once,
    other columns are ignored, and empty input returns an empty result.
    """
    rule = LinkRule(
        width, similarity, match_threshold(similarity, miss_rate), block_members
    )
    texts = document_bytes(docs)
    signatures = settle(
        texts.mapInArrow(
            partial(_compute_document_signatures, width=width), SIGNATURE_SCHEMA
        )
    )

    # Collapse documents with identical shingle sets, so a duplicate group of any size enters the join as one node.
    non_empty = signatures.filter(F.col("n_shingles") > 0)
    nodes = settle(non_empty.groupBy("set_digest").agg(F.min("doc_id").alias("node")))
    doc_nodes = settle(
        signatures.join(nodes, "set_digest", "left").select(
            "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")
        )
    )
    duplicate_ids = materialize_id_table(
        doc_nodes.filter(F.col("doc_id") != F.col("node")).select("doc_id")
    )
    distinct = non_empty.join(duplicate_ids, "doc_id", "anti").withColumnRenamed(
        "doc_id", "node"
    )

    def fetch_members(node_ids: DataFrame) -> DataFrame:
        sketches = non_empty.select("doc_id", "sketch")
        node_texts, node_sketches = (
            df.join(node_ids.toDF("doc_id"), "doc_id", "semi")
            for df in (texts, sketches)
        )
        return node_texts.join(node_sketches, "doc_id").withColumnRenamed(
            "doc_id", "node"
        )

    components = link_components(
        _apply_prefix_filter(shared_postings(distinct), rule.min_matches),
        fetch_members,
        rule,
    )
    component = F.col("component")
    return with_component(doc_nodes, components).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def _apply_prefix_filter(postings: DataFrame, min_matches: int) -> DataFrame:
    """Drop each document's postings in its ``min_matches - 1`` longest lists, which alone cannot produce a match."""
    longest_first = Window.partitionBy("node").orderBy(F.desc("members"), "key")
    return postings.withColumn("place", F.row_number().over(longest_first)).filter(
        F.col("place") >= min_matches
    )


def _compute_document_signatures(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, bounds = distinct_shingles(
            split_words(*flatten_bytes(batch["text"])), width
        )
        non_empty_bounds, signature_offsets = np.unique(bounds, return_inverse=True)
        signatures = compute_signatures(shingles, non_empty_bounds).ravel()
        digests = np.column_stack(
            [group_sums(shingles, bounds), group_sums(mix(shingles), bounds)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "set_digest": to_binary_array(digests, 2 * np.arange(len(bounds))),
                "keys": to_list_array(
                    signatures.view(np.int64), signature_offsets * NUM_PERMUTATIONS
                ),
                "sketch": to_binary_array(
                    signatures.astype(np.uint8), signature_offsets * NUM_PERMUTATIONS
                ),
            }
        )
