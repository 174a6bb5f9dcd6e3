"""Find corpus regions that may contain duplicate substrings, and assign shuffle keys that co-locate the duplicates.

A substring's *seed* is its minimizer: the smallest hash over its windows of a fixed shorter length, so equal substrings
have equal seeds. A substring whose seed occurs in only one document cannot appear in another and is filtered out. Every
other seed gets an *anchor* (the ``home`` column): one of its locations, chosen by a priority common to all seeds. The
substrings of a duplicated passage therefore mostly share an anchor and are shuffled as one region. Hash collisions add
work but do not affect correctness.

Seeds far outnumber documents, so they are shuffled in packed arrays, at eight bytes each. Each chunk of documents
deduplicates its seeds before the shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.arrays import (
    to_binary_array,
    offsets_from_counts,
    flatten_bytes,
    uint64_windows,
    mix,
    random_odd_multipliers,
    run_bounds,
    sliding_reduce,
    text_slices,
)
from aislecast.llm.corpus import (
    choose_group_count,
    hash_bucket,
    repartition_by_group,
    total,
)

CHUNK_BYTES = 1 << 23
SEEDS_PER_GROUP = 1 << 20

# An anchor is a block of this size within one document, which limits how many distinct substrings start in it.
BYTES_PER_ANCHOR = 1 << 12

# Packed seed layout: 32 hash bits, 31 anchor bits, and a flag set if it occurs in multiple documents of the chunk.
HALF_BITS = np.uint64(32)
LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
ONE = np.uint64(1)


def find_shared_regions(
    fragments: DataFrame, length: int, seed_length: int, salt: int
) -> DataFrame:
    """Return the regions of ``fragments`` that may share a ``length``-byte substring with another document.

    The input has columns ``doc_id, start, text``, and the output adds the anchor as ``home``. Every shared substring
    occurrence lies in exactly one region, and equal substrings have the same anchor.
    """
    spark = fragments.sparkSession
    total_bytes = total(fragments, F.length("text"))
    expected_seeds = total_bytes * 2 / (length - seed_length + 2)
    extractor = SeedExtractor(
        length,
        seed_length,
        salt,
        buckets=choose_group_count(spark, expected_seeds, SEEDS_PER_GROUP),
    )
    num_chunks = max(
        choose_group_count(spark, total_bytes, CHUNK_BYTES), extractor.buckets
    )

    # Both passes over the text reuse this shuffle.
    by_chunk = repartition_by_group(
        fragments.withColumn("chunk", hash_bucket(num_chunks, "doc_id")),
        "chunk",
        num_chunks,
    ).groupBy("chunk")
    seed_schema = "chunk long, bucket long, seeds binary"
    chunk_seeds = repartition_by_group(
        by_chunk.applyInArrow(lambda table: extractor.announce(table), seed_schema),
        "bucket",
        extractor.buckets,
    )
    shared_seeds = repartition_by_group(
        chunk_seeds.groupBy("bucket").applyInArrow(_assign_anchors, seed_schema),
        "chunk",
        num_chunks,
    )
    return by_chunk.cogroup(shared_seeds.groupBy("chunk")).applyInArrow(
        lambda table, assignments: extractor.extract(table, assignments),
        "home long, doc_id long, start long, text binary",
    )


@dataclass(frozen=True)
class SeedExtractor:
    length: int
    seed_length: int
    salt: int
    buckets: int

    def announce(self, fragments: pa.Table) -> pa.Table:
        """Return a chunk's distinct seeds, each with its minimum anchor in the chunk, packed as one row per bucket."""
        rows, starts, _, seeds = self._runs(fragments["text"].combine_chunks())
        order = np.argsort(seeds)
        rows = rows[order]
        starts = starts[order]
        seeds = seeds[order]
        doc_ids = fragments["doc_id"].to_numpy()[rows]
        blocks = (fragments["start"].to_numpy()[rows] + starts) // BYTES_PER_ANCHOR
        anchors = (
            mix(doc_ids + self.salt) + blocks.astype(np.uint64)
        ) << ONE & LOW_HALF_MASK

        group_starts = run_bounds(seeds)[:-1]
        is_shared = np.minimum.reduceat(doc_ids, group_starts) != np.maximum.reduceat(
            doc_ids, group_starts
        )
        packed = (
            seeds[group_starts] << HALF_BITS
            | np.minimum.reduceat(anchors, group_starts)
            | is_shared
        )
        bucket_ids = (seeds[group_starts] >> HALF_BITS).astype(np.int64)
        bounds = run_bounds(bucket_ids)
        chunk_ids = np.full(len(bounds) - 1, fragments["chunk"][0].as_py())
        return pa.table(
            {
                "chunk": chunk_ids,
                "bucket": bucket_ids[bounds[:-1]],
                "seeds": to_binary_array(packed, bounds),
            }
        )

    def extract(self, fragments: pa.Table, assignments: pa.Table) -> pa.Table:
        """Return a chunk's maximal runs of substrings whose seeds are shared and have the same anchor."""
        packed, bounds = _unpack_seeds(assignments)
        shared_seeds = (
            np.repeat(
                assignments["bucket"].to_numpy().astype(np.uint64), np.diff(bounds)
            )
            << HALF_BITS
            | packed >> HALF_BITS
        )
        order = np.argsort(shared_seeds)
        shared_seeds = np.append(shared_seeds[order], ~np.uint64(0))
        shared_anchors = (packed[order] & LOW_HALF_MASK).astype(np.int64)

        texts = fragments["text"].combine_chunks()
        rows, starts, ends, seeds = self._runs(texts)
        indices = np.searchsorted(shared_seeds, seeds)
        anchors = np.where(
            shared_seeds[indices] == seeds, np.append(shared_anchors, -1)[indices], -1
        )
        bounds = run_bounds(rows, anchors)
        is_shared = anchors[bounds[:-1]] >= 0
        first_runs = bounds[:-1][is_shared]
        last_runs = bounds[1:][is_shared] - 1
        rows = rows[first_runs]
        starts = starts[first_runs]
        ends = ends[last_runs] + self.length - 1

        data, text_bounds = flatten_bytes(texts)
        byte_ranges = zip(
            (text_bounds[rows] + starts).tolist(), (text_bounds[rows] + ends).tolist()
        )
        return pa.table(
            {
                "home": anchors[first_runs],
                "doc_id": fragments["doc_id"].to_numpy()[rows],
                "start": fragments["start"].to_numpy()[rows] + starts,
                "text": pa.array(
                    [data[start:end].tobytes() for start, end in byte_ranges],
                    pa.binary(),
                ),
            }
        )

    def _runs(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the row, start, end and seed (bucket and hash combined) of each run of substrings sharing a seed."""
        runs = [(*np.zeros((3, 0), np.int32), np.zeros(0, np.uint64))]
        offsets = sorted({*range(0, self.seed_length - 8, 8), self.seed_length - 8})
        for row_slice in text_slices(texts, 1 << 15):
            data, bounds = flatten_bytes(texts[row_slice])
            windows = uint64_windows(data).copy()
            num_hashes = len(data) - self.seed_length + 1
            windows ^= windows >> np.uint64(29)
            hashes = np.zeros(num_hashes, np.uint64)
            for offset, multiplier in zip(
                offsets, random_odd_multipliers(len(offsets), self.salt)
            ):
                hashes += windows[offset : offset + num_hashes] * multiplier
            minimizers = sliding_reduce(
                np.minimum, hashes, self.length - self.seed_length + 1
            )

            start_limits = bounds[1:] - self.length + 1
            is_boundary = np.zeros(len(minimizers) + 1, bool)
            is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
            is_boundary[bounds[:-1]] = is_boundary[start_limits] = True
            boundaries = np.flatnonzero(is_boundary)
            rows = np.searchsorted(bounds, boundaries[:-1], side="right") - 1
            is_valid = boundaries[:-1] < start_limits[rows]
            rows = rows[is_valid]
            starts = boundaries[:-1][is_valid]
            ends = boundaries[1:][is_valid]
            mixed = mix(minimizers[starts])
            seeds = (mixed >> HALF_BITS) * np.uint64(
                self.buckets
            ) & ~LOW_HALF_MASK | mixed & LOW_HALF_MASK
            runs.append(
                (
                    *np.array(
                        [
                            rows + row_slice.start,
                            starts - bounds[rows],
                            ends - bounds[rows],
                        ],
                        np.int32,
                    ),
                    seeds,
                )
            )
        return [np.concatenate(parts) for parts in zip(*runs)]


def _unpack_seeds(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(parcels["seeds"].combine_chunks())
    return data.view(np.uint64), bounds // 8


def _assign_anchors(parcels: pa.Table) -> pa.Table:
    """Filter a bucket's seed arrays to seeds found in multiple documents, and assign each its global minimum anchor."""
    packed, bounds = _unpack_seeds(parcels)
    order = np.argsort(packed)
    sorted_seeds = packed[order]
    group_bounds = run_bounds(sorted_seeds >> HALF_BITS)
    chunk_counts = np.diff(group_bounds)
    group_minimums = sorted_seeds[group_bounds[:-1]]
    assignments = np.empty_like(packed)
    assignments[order] = np.repeat(group_minimums | (chunk_counts > 1), chunk_counts)
    is_shared = (assignments & ONE).astype(bool)
    seeds = to_binary_array(
        assignments[is_shared], offsets_from_counts(is_shared)[bounds]
    )
    return pa.table(
        {"chunk": parcels["chunk"], "bucket": parcels["bucket"], "seeds": seeds}
    )
