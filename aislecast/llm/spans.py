"""Merge byte spans and remove them from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.arrays import offsets_from_counts, split_batches

REMOVAL_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans (``doc_id, start, end``) from each document's ``text`` bytes.

    Returns ``doc_id``, the original size ``n_bytes``, the merged ``removed`` spans and the ``kept`` bytes.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, REMOVAL_SCHEMA
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    empty = np.zeros(0, np.int64)
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        merged_spans = [
            (
                merge_spans(starts.values.to_numpy(), ends.values.to_numpy())
                if starts.is_valid
                else (empty, empty)
            )
            for starts, ends in zip(batch["starts"], batch["ends"])
        ]
        cleaned_texts = [
            b"".join(
                text[start:end]
                for start, end in zip(
                    [0, *ends.tolist()], [*starts.tolist(), len(text)]
                )
            )
            for text, (starts, ends) in zip(texts, merged_spans)
        ]
        removed_spans = pa.StructArray.from_arrays(
            [np.concatenate(endpoints) for endpoints in zip(*merged_spans)],
            ["start", "end"],
        )
        bounds = pa.array(
            offsets_from_counts(np.array([len(starts) for starts, _ in merged_spans])),
            pa.int32(),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.ListArray.from_arrays(bounds, removed_spans),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
