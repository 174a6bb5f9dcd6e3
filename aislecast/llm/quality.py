"""Score document quality with a conditional random field (CRF) over lines.

Each line is labelled good or bad from its own features and those of its neighbours. A document's quality is the
length-weighted mean of its lines' probabilities of being good. The CRF is trained on document-level labels.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.llm.arrays import (
    offsets_from_counts,
    flatten_bytes,
    group_sums,
    to_list_array,
    mix,
    group_indices,
    concat_ranges,
    split_batches,
    text_slices,
)
from aislecast.llm.chain_field import LinearChainCRF, Chains, fit_crf
from aislecast.llm.corpus import doc_id, settle, text_bytes
from aislecast.llm.words import distinct_ratio, split_lines, split_words

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_LINES = 150_000

# Character classes for the per-line ratio features. The first match applies; non-ASCII bytes form one extra class.
CHARACTER_CLASSES = (
    string.whitespace,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "".join(map(chr, range(128))),
)
BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(CHARACTER_CLASSES)
                if chr(byte) in chars
            ),
            len(CHARACTER_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
NUM_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 1

# Character class ratios plus eight other features, for each of the current, previous and next lines.
NUM_FEATURES = 3 * (NUM_CHARACTER_CLASSES + 8)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LinearChainCRF:
    """Train the CRF on a sample of labelled documents. ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1.

    The sample is the first ``max_documents`` labels ordered by id hash, capped at a total of ``max_lines`` lines of
    text. Labels that are null or neither 0 nor 1 are ignored, and if an id has multiple labels the lowest is used.
    With no valid labels, the model gives every line a 0.5 probability of being good.
    """
    valid_labels = labels.filter(F.col("quality").cast("int").isin(0, 1)).groupBy(
        doc_id()
    )
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sample = (
        valid_labels.agg(F.min(F.col("quality").cast("int")).alias("quality"))
        .orderBy(*hash_order)
        .limit(max_documents)
    )
    # The limit bounds the size of both the broadcast and the unpartitioned window below.
    texts = docs.select(doc_id(), text_bytes()).join(F.broadcast(sample), "doc_id")
    featurized = settle(
        texts.mapInArrow(
            _featurize_batches,
            "doc_id long, quality int, sizes array<long>, shapes array<float>",
        )
    )
    line_counts = featurized.groupBy("doc_id").agg(
        F.sum(F.size("sizes")).alias("lines")
    )
    cumulative_lines = line_counts.filter(F.col("lines").between(1, max_lines)).select(
        "doc_id", F.sum("lines").over(Window.orderBy(*hash_order)).alias("lines")
    )
    training_set = featurized.join(
        F.broadcast(cumulative_lines.filter(F.col("lines") <= max_lines)),
        "doc_id",
        "semi",
    )
    examples = training_set.toArrow().sort_by("doc_id")
    if not examples.num_rows:
        return LinearChainCRF(np.zeros(NUM_FEATURES))
    sizes, line_features = (
        examples[name].combine_chunks() for name in ("sizes", "shapes")
    )
    chains = Chains(
        offsets_from_counts(sizes.value_lengths().to_numpy()),
        sizes.flatten().to_numpy(),
    )
    features = _add_neighbour_features(
        line_features.flatten().to_numpy().reshape(len(chains.chain), -1), chains
    )
    return fit_crf(features, chains, examples["quality"].to_numpy())


def quality_score(model: LinearChainCRF) -> Column:
    """Return a quality score from 0 to 1 that depends only on the ``text`` column. Text without words scores 0."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row_slice in text_slices(texts):
            line_features, sizes, bounds = extract_line_features(texts[row_slice])
            chains = Chains(bounds, sizes)
            scores[row_slice] = model.good_shares(
                _add_neighbour_features(line_features, chains), chains
            )
        return pa.array(scores)

    return score(text_bytes())


def classify_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for each row; ``predicted`` is 1 if ``score >= threshold``, otherwise 0.

    Null, empty or blank text scores 0, and long text is not truncated. Every row is scored, including those with a
    null or duplicate id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    scored = docs.select(doc_id(), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def label_lines(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each line's ``doc_id``, zero-based ``line``, ``size`` in non-whitespace bytes and ``good`` probability."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            line_features, sizes, bounds = extract_line_features(batch["text"])
            chains = Chains(bounds, sizes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(chains.chain),
                    "line": concat_ranges(0, np.diff(bounds)),
                    "size": sizes,
                    "good": model.marginals(
                        _add_neighbour_features(line_features, chains), chains
                    ),
                }
            )

    return docs.select(doc_id(), text_bytes()).mapInArrow(
        label_partition, "doc_id long, line long, size long, good double"
    )


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-line feature matrix, each line's size in non-whitespace bytes, and each text's line offsets."""
    data, text_bounds = flatten_bytes(texts)
    line_bounds, bounds = split_lines(data, text_bounds)
    words = split_words(data, line_bounds)
    lengths = np.diff(line_bounds)
    word_counts = np.diff(words.bounds)
    sizes = group_sums(words.ends - words.starts, words.bounds)
    class_counts = np.bincount(
        group_indices(lengths) * NUM_CHARACTER_CLASSES + BYTE_TO_CLASS[data],
        minlength=len(lengths) * NUM_CHARACTER_CLASSES,
    )

    first_byte, last_byte = np.zeros((2, len(lengths)), np.uint8)
    first_byte[word_counts > 0] = data[words.starts[words.bounds[:-1][word_counts > 0]]]
    last_byte[word_counts > 0] = data[
        words.ends[words.bounds[1:][word_counts > 0] - 1] - 1
    ]
    prev_hashes = np.roll(words.hashes, 1) * (concat_ranges(0, word_counts) > 0)
    bigram_hashes = mix(prev_hashes) + words.hashes
    # Lines with the same words in the same document get the same hash.
    line_hashes = group_sums(mix(bigram_hashes), words.bounds) + mix(
        group_indices(np.diff(bounds))
    )
    _, unique_idx, occurrences = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )

    line_features = np.column_stack(
        [
            np.sqrt(class_counts.reshape(-1, NUM_CHARACTER_CLASSES) / lengths[:, None]),
            np.log1p(word_counts),
            np.log1p(sizes / np.maximum(word_counts, 1)),
            1 - distinct_ratio(words.hashes, words.bounds),
            1 - distinct_ratio(bigram_hashes, words.bounds),
            group_sums(prev_hashes == words.hashes, words.bounds)
            / np.maximum(word_counts, 1),
            (1 - 1 / occurrences[unique_idx]) * (word_counts > 0),
            (first_byte >= ord("a")) & (first_byte <= ord("z")),
            last_byte == ord("."),
        ]
    )
    return line_features.astype(np.float32), sizes, bounds


def _add_neighbour_features(line_features: np.ndarray, chains: Chains) -> np.ndarray:
    """Append the previous and next lines' features to each line, reusing its own at document boundaries."""
    prev_idx = np.arange(len(line_features))
    next_idx = np.arange(len(line_features))
    prev_idx[chains.followers] -= 1
    next_idx[chains.followers - 1] += 1
    return np.hstack(
        [line_features, line_features[prev_idx], line_features[next_idx]], dtype=float
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        line_features, sizes, bounds = extract_line_features(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "quality": batch["quality"],
                "sizes": to_list_array(sizes, bounds),
                "shapes": to_list_array(
                    line_features.ravel(), bounds * line_features.shape[1]
                ),
            }
        )
