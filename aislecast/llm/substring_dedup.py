"""Exact substring deduplication with suffix arrays: remove substrings that also occur in an earlier document.

A suffix array of the whole corpus is too large for one task. Candidate regions are therefore sharded so that equal
substrings are co-located, and each shard runs a two-stage suffix sort. Adjacent suffixes with a long enough common
prefix start with the same substring, and each such group keeps only the occurrences with the lowest document id.

A skewed anchor (``home``), whose text exceeds the shard size, is salted across several shards. Each of them forwards
only its retained substrings to the next pass, and the process repeats until no anchor is skewed.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.arrays import flatten_bytes, group_indices, run_bounds
from aislecast.llm.corpus import (
    document_bytes,
    choose_group_count,
    hash_bucket,
    settle,
    repartition_by_group,
    total,
)
from aislecast.llm.shared_regions import find_shared_regions
from aislecast.llm.spans import remove_spans
from aislecast.llm.suffix_array import build_lcp_array, build_suffix_array

SHARD_BYTES = 1 << 19
FRAGMENTS_PER_SHARD = 8
MIN_LENGTH = 8


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each document's ``doc_id``, original ``n_bytes``, merged ``removed`` byte ranges and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``length`` UTF-8 bytes that also occurs in a document with a lower
    id. Substrings are matched against the original input and never span documents, and repeats within one document are
    kept. A removal may split a multi-byte character. The result is exact and independent of ``shard_bytes``.

    Null text is treated as empty, and long text is not truncated. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input produces empty output.
    """
    if not MIN_LENGTH <= length <= shard_bytes // FRAGMENTS_PER_SHARD:
        raise ValueError(
            f"length must be at least {MIN_LENGTH}, and fit into a shard {FRAGMENTS_PER_SHARD} times"
        )
    texts = document_bytes(docs)
    fragments = _split_into_fragments(texts, length, shard_bytes // FRAGMENTS_PER_SHARD)
    duplicate_spans = []
    for iteration in count():
        # Later passes seed on the full substring, to separate substrings that caused skew by sharing a shorter seed.
        seed_length = (
            length if iteration else max(8 * math.floor(length / 16), MIN_LENGTH)
        )
        regions = settle(find_shared_regions(fragments, length, seed_length, iteration))
        shard_results = settle(
            _assign_shards(regions, shard_bytes, iteration)
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _find_shard_duplicates(shard, length),
                "doc_id long, start long, end long, text binary",
            )
        )
        duplicate_spans.append(
            shard_results.filter(F.col("text").isNull()).drop("text")
        )
        fragments = shard_results.filter(F.col("text").isNotNull()).drop("end")
        if fragments.count() == 0:
            return remove_spans(texts, reduce(DataFrame.unionByName, duplicate_spans))


def _split_into_fragments(texts: DataFrame, length: int, stride: int) -> DataFrame:
    """Split texts into overlapping fragments of bounded size, with each ``length``-byte window in exactly one."""
    starts = F.sequence(F.lit(0), F.length("text") - length, F.lit(stride))
    fragments = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("start"),
            F.substring("text", start + 1, F.lit(stride + length - 1)).alias("text"),
        ),
    )
    return texts.filter(F.length("text") >= length).select(
        "doc_id", F.inline(fragments)
    )


def _assign_shards(regions: DataFrame, shard_bytes: int, salt: int) -> DataFrame:
    """Assign each region a ``shard``. Skewed anchors are salted across shards and flagged with ``is_crowded``."""
    anchor_sizes = settle(
        regions.groupBy("home").agg(F.sum(F.length("text")).alias("load"))
    )
    num_shards = choose_group_count(
        regions.sparkSession, total(anchor_sizes, F.col("load")), shard_bytes
    )
    num_splits = F.ceil(F.col("load") / shard_bytes)
    skewed_anchors = settle(
        anchor_sizes.filter(num_splits > 1).select("home", num_splits.alias("parts"))
    )
    split_id = hash_bucket(
        F.coalesce("parts", F.lit(1)), F.lit(salt), "doc_id", "start"
    )
    sharded_regions = regions.join(skewed_anchors, "home", "left").select(
        hash_bucket(num_shards, "home", split_id).alias("shard"),
        F.col("parts").isNotNull().alias("is_crowded"),
        "doc_id",
        "start",
        "text",
    )
    return repartition_by_group(
        sharded_regions, "shard", num_shards // FRAGMENTS_PER_SHARD
    )


def _find_shard_duplicates(regions: pa.Table, length: int) -> pa.Table:
    """Return the spans to remove (null ``text``) and the spans that still need a cross-shard check (with ``text``)."""
    data, bounds = flatten_bytes(regions["text"].combine_chunks())
    doc_ids, starts, is_skewed = (
        regions[name].to_numpy() for name in ("doc_id", "start", "is_crowded")
    )
    region_ids = group_indices(np.diff(bounds)).astype(np.int32)
    order = build_suffix_array(data, length)
    order = order[order + length <= bounds[region_ids[order] + 1]]
    group_starts = np.flatnonzero(build_lcp_array(data, order, length) < length)
    suffix_doc_ids = doc_ids[region_ids[order]]
    is_duplicate = suffix_doc_ids > np.repeat(
        np.minimum.reduceat(suffix_doc_ids, group_starts),
        np.diff(group_starts, append=len(order)),
    )

    def build_spans(suffixes: np.ndarray, with_text: bool) -> pa.Table:
        positions = np.sort(suffixes)
        runs = run_bounds(positions - np.arange(len(positions)))
        span_starts = positions[runs[:-1]]
        span_ends = positions[runs[1:] - 1] + length
        shift = (starts - bounds[:-1])[region_ids[span_starts]]
        texts = [
            data[start:end].tobytes() if with_text else None
            for start, end in zip(span_starts, span_ends)
        ]
        return pa.table(
            {
                "doc_id": doc_ids[region_ids[span_starts]],
                "start": span_starts + shift,
                "end": span_ends + shift,
                "text": pa.array(texts, pa.binary()),
            }
        )

    return pa.concat_tables(
        [
            build_spans(order[is_duplicate], False),
            build_spans(order[~is_duplicate & is_skewed[region_ids[order]]], True),
        ]
    )
