"""Remove exact and near-duplicate paragraphs across documents using MinHash LSH.

Each paragraph's signature is split into bands tuned for a target recall. Paragraphs that collide in a band are
verified by the exact Jaccard similarity of their shingles, and each connected component of verified pairs is kept only
in the document with the lowest id.

Paragraph-level matching misses passages that are pasted into the middle of a paragraph or span several short ones.
To catch these, content-defined word windows (*excerpts*) are deduplicated as well. Any sufficiently long passage
contains the same excerpt regardless of its position, so excerpts are matched exactly, without banding. A matched
excerpt is then extended word by word into its left and right *contexts*, as far as it matches any earlier document.
A context is as long as a minimum-length passage can extend past its excerpt, so the extended excerpts cover every
duplicate passage in full.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.arrays import (
    to_binary_array,
    offsets_from_counts,
    flatten_bytes,
    group_sums,
    to_list_array,
    mix,
    random_odd_multipliers,
    group_indices,
    concat_ranges,
    run_bounds,
    running_totals,
    split_batches,
    sliding_reduce,
)
from aislecast.llm.components import with_component
from aislecast.llm.corpus import document_bytes, materialize_id_table, settle
from aislecast.llm.linking import (
    MAX_BLOCK_MEMBERS,
    LinkRule,
    link_components,
    shared_postings,
)
from aislecast.llm.minhash import (
    NUM_PERMUTATIONS,
    match_threshold,
    compute_signatures,
    tune_bands,
)
from aislecast.llm.spans import remove_spans
from aislecast.llm.words import (
    Words,
    shingle_hashes,
    split_lines,
    split_words,
    window_hashes,
)

# Two sums of shingle hashes that together form a 128-bit digest of a word span.
DIGEST_KEY = ["digest_a", "digest_b"]
SPAN_SCHEMA = "doc_id long, start long, end long, digest_a long, digest_b long"

# ``side`` is a context's direction from its excerpt; ``wording`` is an order-sensitive hash of the context's words.
LEFT, RIGHT = -1, 1
SIDE_KEY = [*DIGEST_KEY, "side"]
CONTEXT_KEY = [*SIDE_KEY, "wording"]
CONTEXT_SCHEMA = f"{SPAN_SCHEMA}, side int, wording long"
CONTEXT_STRUCT = "struct<start: long, end: long, wording: long>"
EXCERPT_SCHEMA = f"{SPAN_SCHEMA}, before {CONTEXT_STRUCT}, after {CONTEXT_STRUCT}"


def remove_repeated_paragraphs(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    excerpt_words: int = 32,
    passage_words: int | None = 50,
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return each document's ``doc_id``, original ``n_bytes``, ``removed`` byte ranges and deduplicated ``text``.

    A paragraph is any line containing a word. Two paragraphs match if the Jaccard similarity of their ``width``-word
    shingles is at least ``similarity``; a pair exactly at the threshold is found with probability ``recall``. A line
    with fewer words is a single shingle, so it only matches exact duplicates. A paragraph is removed, from its first
    word to its last, if its connected component also occurs in a document with a lower id. Any run of ``passage_words``
    or more words shared with such a document is removed in full, as is a shorter run in which both select the same
    excerpt of ``excerpt_words``; ``passage_words=None`` disables this. Duplicates within a single document are kept.

    Null text is returned as empty, and long text is not truncated. Rows with a null id are dropped, rows that share an
    id count once, other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not width <= excerpt_words <= (passage_words or excerpt_words):
        raise ValueError("width, excerpt_words and passage_words must ascend")
    # Allocate 90% of the false-negative budget to banding and the rest to the collision-count threshold.
    bands, rows = tune_bands(similarity, 0.9 * (1 - recall))
    rule = LinkRule(
        width,
        similarity,
        match_threshold(similarity, 0.1 * (1 - recall)),
        block_members,
    )
    texts = document_bytes(docs)
    minhash_fn = partial(
        _compute_paragraph_signatures, width=width, bands=bands, rows=rows
    )
    signatures = texts.mapInArrow(minhash_fn, f"{SPAN_SCHEMA}, keys array<long>")
    spans = settle(
        _find_duplicate_paragraphs(
            settle(signatures.withColumn("unit", F.monotonically_increasing_id())),
            texts,
            rule,
        )
    )
    if passage_words:
        spans = spans.unionByName(
            settle(_find_duplicate_passages(texts, width, excerpt_words, passage_words))
        )
    return remove_spans(texts, spans).select(
        "doc_id", "n_bytes", "removed", F.col("kept").cast("string").alias("text")
    )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, texts: DataFrame, rule: LinkRule
) -> DataFrame:
    # Collapse each group of exact duplicates into a single node before the similarity join.
    groups = paragraphs.groupBy(*DIGEST_KEY).agg(
        F.min("unit").alias("node"), F.count("*").alias("size")
    )
    grouped = paragraphs.join(settle(groups.filter(F.col("size") > 1)), DIGEST_KEY)
    duplicates = materialize_id_table(
        grouped.filter(F.col("unit") != F.col("node")).select("unit", "node")
    )
    nodes = paragraphs.withColumnRenamed("unit", "node")
    distinct_nodes = nodes.join(
        duplicates.select(F.col("unit").alias("node")), "node", "anti"
    )

    def fetch_candidates(candidate_ids: DataFrame) -> DataFrame:
        candidates_by_doc = nodes.join(candidate_ids, "node", "semi").groupBy("doc_id")
        spans = candidates_by_doc.agg(
            F.collect_list(F.struct("node", "start", "end")).alias("parts")
        )
        extract_fn = partial(_extract_candidate_paragraphs, width=rule.width)
        return texts.join(spans, "doc_id").mapInArrow(
            extract_fn, "node long, text binary, sketch binary"
        )

    components = link_components(
        shared_postings(distinct_nodes), fetch_candidates, rule
    )
    paragraph_nodes = paragraphs.join(duplicates, "unit", "left").withColumn(
        "node", F.coalesce("node", "unit")
    )
    clustered = settle(
        with_component(paragraph_nodes, components).select(
            "doc_id", "start", "end", "component"
        )
    )
    return _find_duplicate_spans(clustered, ["component"])


def _find_duplicate_passages(
    texts: DataFrame, width: int, excerpt_words: int, passage_words: int
) -> DataFrame:
    excerpt_fn = partial(
        _find_excerpts,
        width=width,
        excerpt_words=excerpt_words,
        passage_words=passage_words,
    )
    excerpts = settle(
        _filter_shared_spans(texts.mapInArrow(excerpt_fn, EXCERPT_SCHEMA), DIGEST_KEY)
    )
    both_sides = F.array(
        F.col("before").withField("side", F.lit(LEFT)),
        F.col("after").withField("side", F.lit(RIGHT)),
    )
    contexts = excerpts.select("doc_id", *DIGEST_KEY, F.inline(both_sides)).filter(
        F.col("start") < F.col("end")
    )

    # Within a passage, all contexts on a side are identical and are removed in full. Only where they diverge is the
    # first occurrence of each variant expanded into word prefixes, which avoids pairwise document comparisons.
    variants = settle(
        contexts.groupBy(*CONTEXT_KEY).agg(F.min("doc_id").alias("first"))
    )
    divergent_keys = settle(
        variants.groupBy(*SIDE_KEY).count().filter(F.col("count") > 1).select(*SIDE_KEY)
    )
    context_spans = settle(contexts.join(variants, CONTEXT_KEY).drop("wording"))
    divergent_by_doc = (
        context_spans.filter(F.col("doc_id") == F.col("first"))
        .join(divergent_keys, SIDE_KEY, "semi")
        .groupBy("doc_id")
    )
    doc_spans = settle(
        divergent_by_doc.agg(
            F.collect_list(F.struct("start", "end", *SIDE_KEY)).alias("parts")
        )
    )
    docs_to_expand = texts.join(
        materialize_id_table(doc_spans.select("doc_id")), "doc_id", "semi"
    ).join(doc_spans, "doc_id")
    prefixes = settle(
        docs_to_expand.mapInArrow(_expand_context_prefixes, CONTEXT_SCHEMA)
    )
    return (
        _exclude_first_document(excerpts)
        .unionByName(_exclude_first_document(context_spans))
        .unionByName(_find_duplicate_spans(prefixes, CONTEXT_KEY))
    )


def _find_duplicate_spans(spans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the spans whose key also occurs in a document with a lower id."""
    return _exclude_first_document(_filter_shared_spans(spans, key_cols))


def _filter_shared_spans(spans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep spans whose key occurs in multiple documents, adding the key's lowest ``doc_id`` as ``first``."""
    id_ranges = spans.groupBy(*key_cols).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return spans.join(
        settle(id_ranges.filter(F.col("first") < F.col("last")).drop("last")), key_cols
    )


def _exclude_first_document(spans: DataFrame) -> DataFrame:
    return spans.filter(F.col("doc_id") > F.col("first")).select(
        "doc_id", "start", "end"
    )


def _compute_paragraph_signatures(
    batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, text_bounds = flatten_bytes(batch["text"])
        words = split_words(data, text_bounds)
        # A blank line has the same word offset as the next line, so np.unique drops it.
        line_bounds = np.unique(
            np.searchsorted(words.starts, split_lines(data, text_bounds)[0])
        )
        shingles, bounds = shingle_hashes(words._replace(bounds=line_bounds), width)
        signatures = compute_signatures(shingles, bounds)
        band_keys = (
            signatures[:, : bands * rows]
            .reshape(len(signatures), bands, rows)
            .sum(axis=2)
        )
        yield pa.record_batch(
            {
                **_span_locations(
                    batch, text_bounds, words, line_bounds[:-1], line_bounds[1:]
                ),
                **dict(
                    zip(DIGEST_KEY, _span_digests(shingles, bounds[:-1], bounds[1:]))
                ),
                "keys": to_list_array(
                    band_keys.ravel().view(np.int64),
                    bands * np.arange(len(signatures) + 1),
                ),
            }
        )


def _find_excerpts(
    batches: Iterator[pa.RecordBatch],
    width: int,
    excerpt_words: int,
    passage_words: int,
) -> Iterator[pa.RecordBatch]:
    """Select excerpts by winnowing: in each passage, pick the one whose first shingle has the smallest hash."""
    window_size = passage_words - excerpt_words + 1
    for batch in split_batches(batches):
        data, text_bounds = flatten_bytes(batch["text"])
        words = split_words(data, text_bounds)
        shingles = window_hashes(words.hashes, width)
        passage_starts = concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - passage_words + 1, 0)
        )
        ranks = shingles | np.uint64(1)
        min_ranks = np.zeros(len(ranks) + window_size - 1, np.uint64)
        min_ranks[passage_starts + window_size - 1] = sliding_reduce(
            np.minimum, ranks, window_size
        )[passage_starts]
        start = np.flatnonzero(
            sliding_reduce(np.maximum, min_ranks, window_size) == ranks
        )
        digests = _span_digests(shingles, start, start + excerpt_words - width + 1)

        row_idx = group_indices(np.diff(words.bounds))[start]
        end = start + excerpt_words
        n_before = np.minimum(start - words.bounds[row_idx], window_size - 1)
        n_after = np.minimum(words.bounds[row_idx + 1] - end, window_size - 1)
        before_hashes = group_sums(
            _context_hash_terms(words, start - 1, LEFT, n_before)[1],
            offsets_from_counts(n_before),
        ).view(np.int64)
        after_hashes = group_sums(
            _context_hash_terms(words, end, RIGHT, n_after)[1],
            offsets_from_counts(n_after),
        ).view(np.int64)

        # Periodic text produces runs of identical, overlapping excerpts; collapse each run into one row.
        runs = run_bounds(
            *digests,
            before_hashes,
            after_hashes,
            np.cumsum(np.diff(start, prepend=0) >= excerpt_words),
        )
        run_first, run_last = runs[:-1], runs[1:] - 1
        inner = _span_locations(
            batch, text_bounds, words, start[run_first], end[run_last]
        )
        outer = _span_locations(
            batch,
            text_bounds,
            words,
            (start - n_before)[run_first],
            (end + n_after)[run_last],
        )
        fields = ["start", "end", "wording"]
        yield pa.record_batch(
            {
                **inner,
                **{
                    name: digest[run_first] for name, digest in zip(DIGEST_KEY, digests)
                },
                "before": pa.StructArray.from_arrays(
                    [outer["start"], inner["start"], before_hashes[run_first]], fields
                ),
                "after": pa.StructArray.from_arrays(
                    [inner["end"], outer["end"], after_hashes[run_first]], fields
                ),
            }
        )


def _expand_context_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Expand each context in ``parts`` into one prefix per word, spanning from the excerpt through that word."""
    for batch in split_batches(batches):
        data, text_bounds = flatten_bytes(batch["text"])
        spans, row_idx = batch["parts"].flatten(), group_indices(
            batch["parts"].value_lengths().to_numpy()
        )
        start, end, side = (
            spans.field(name).to_numpy() for name in ("start", "end", "side")
        )
        bounds = offsets_from_counts(end - start)
        words = split_words(
            data[concat_ranges(text_bounds[row_idx] + start, end - start)], bounds
        )
        counts = np.diff(words.bounds)
        span_idx, nearest_idx = group_indices(counts), np.where(
            side == LEFT, words.bounds[1:] - 1, words.bounds[:-1]
        )
        word_idx, terms = _context_hash_terms(
            words, nearest_idx, side[span_idx], counts
        )
        prefix_sums = running_totals(terms)
        shift = (start - bounds[:-1])[span_idx]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx[span_idx]),
                "start": np.where(
                    side[span_idx] == LEFT,
                    words.starts[word_idx] + shift,
                    start[span_idx],
                ),
                "end": np.where(
                    side[span_idx] == LEFT, end[span_idx], words.ends[word_idx] + shift
                ),
                **{name: spans.field(name).take(span_idx) for name in SIDE_KEY},
                "wording": (prefix_sums[1:] - prefix_sums[words.bounds[span_idx]]).view(
                    np.int64
                ),
            }
        )


def _context_hash_terms(
    words: Words, nearest_idx: np.ndarray, side: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each context's word indices, from ``nearest_idx`` outwards, and the terms that sum to its hash."""
    distance = concat_ranges(0, counts)
    word_idx = np.repeat(nearest_idx, counts) + side * distance
    return (
        word_idx,
        words.hashes[word_idx]
        * random_odd_multipliers(counts.max(initial=0), seed=2)[distance],
    )


def _span_locations(
    batch: pa.RecordBatch,
    text_bounds: np.ndarray,
    words: Words,
    start: np.ndarray,
    end: np.ndarray,
) -> dict:
    """Return the document id and byte range of each word span."""
    row_idx = group_indices(np.diff(words.bounds))[start]
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "start": words.starts[start] - text_bounds[row_idx],
        "end": words.ends[end - 1] - text_bounds[row_idx],
    }


def _span_digests(
    shingles: np.ndarray, start: np.ndarray, end: np.ndarray
) -> list[np.ndarray]:
    return [
        (totals[end] - totals[start]).view(np.int64)
        for totals in map(running_totals, (shingles, mix(shingles)))
    ]


def _extract_candidate_paragraphs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Extract the LSH candidate paragraphs. Recomputing these few sketches is cheaper than storing all of them."""
    for batch in split_batches(batches):
        candidates = pa.RecordBatch.from_pylist(
            [
                {"node": span["node"], "text": text[span["start"] : span["end"]]}
                for text, spans in zip(
                    batch["text"].to_pylist(), batch["parts"].to_pylist()
                )
                for span in spans
            ]
        )
        signatures = compute_signatures(
            *shingle_hashes(split_words(*flatten_bytes(candidates["text"])), width)
        )
        sketches = to_binary_array(
            signatures.astype(np.uint8),
            NUM_PERMUTATIONS * np.arange(len(signatures) + 1),
        )
        yield candidates.append_column("sketch", sketches)
