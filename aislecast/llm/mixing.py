"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document gets an
exponential random key divided by its quality weight, and documents are selected in key order until their cumulative
size reaches the remainder.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.llm.arrays import flatten_bytes, split_batches
from aislecast.llm.corpus import (
    doc_id,
    materialize_id_table,
    deduplicate_by_id,
    settle,
    text_bytes,
)
from aislecast.llm.words import distinct_ratio, shingle_hashes, split_words
from aislecast.operators.keys import join_key_aggregates
from aislecast.operators.ordering import add_row_numbers

WEIGHT_CYCLE = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2.0
UNIFORM_BITS = 52


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float] = WEIGHT_CYCLE,
    budget_share: float = BUDGET_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source`` for each document, with sizes in words.

    ``weights`` is either a table of ``source`` and ``weight``, or a sequence assigned round-robin to the sorted
    sources. Documents are never split, so a source deviates from its target by at most half a document.

    A null source is treated as a separate source and sorts last. Null or empty text has size 0. Rows with a null id
    are dropped, duplicate ids count once, other columns are ignored, and empty input returns an empty result. Sampling
    key ties are broken by smallest id, so a given seed produces the same mix regardless of partitioning.
    """
    doc_stats = settle(measure_documents(docs))
    sources = settle(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = allocate_budget(
        settle(_with_weights(sources, weights)), budget_share, max_epochs
    )
    return sample_to_targets(doc_stats, targets, seed)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size`` in words and ``quality`` (distinct word bigram ratio)."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(*flatten_bytes(batch["text"]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "source": batch["source"],
                    "size": np.diff(words.bounds),
                    "quality": distinct_ratio(*shingle_hashes(words, 2)),
                }
            )

    deduplicated = deduplicate_by_id(
        docs.select(doc_id(), F.col("source").cast("string"), text_bytes())
    )
    return deduplicated.mapInArrow(
        compute_stats, "doc_id long, source string, size long, quality double"
    )


def allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` by splitting ``budget_share`` times the total size in proportion to ``weight``.

    Targets are capped at ``max_epochs`` times ``source_size``. Any excess is redistributed among the uncapped sources,
    or left unallocated once every source is capped.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    budget_per_weight = 0.0
    while True:
        is_capped = weight * budget_per_weight >= cap
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(budget_share)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= budget_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * budget_per_weight, cap)
            )
        budget_per_weight = remaining_budget / uncapped_weight


def sample_to_targets(
    doc_stats: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample ``doc_id, source, size, quality`` rows up to each ``source``'s ``target``. Sizes may be in any unit.

    Documents with null, NaN or non-positive quality are sampled last.
    """
    random_bits = F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(seed)), 64 - UNIFORM_BITS
    )
    quality = F.when((F.col("quality") > 0) & ~F.isnan("quality"), F.col("quality"))
    sampling_key = F.coalesce(
        -F.log((random_bits + 0.5) / 2.0**UNIFORM_BITS) / quality, F.lit(float("inf"))
    )
    ranked = _with_cumulative_size(
        doc_stats.select("doc_id", _source_key(), "size", sampling_key.alias("key"))
    )

    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    full_epochs = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
    is_sampled = F.col("size_before") + size / 2 < target - full_epochs * source_size
    copies = full_epochs + is_sampled.cast("long")
    return ranked.join(
        targets.select(_source_key(), "source", "source_size", "target"), "source_key"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * size).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and repeat each row according to its ``copies`` in ``mix``."""
    repeated_ids = mix.select(
        "doc_id", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    )
    return (
        deduplicate_by_id(docs)
        .join(materialize_id_table(repeated_ids.select("doc_id")), "doc_id")
        .to(docs.schema)
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    """Add each source's ``weight``, defaulting to 0 for sources missing from a weights table."""
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.max(F.col("weight").cast("double")).alias("weight")
        )
        weighted = sources.select("*", _source_key()).join(
            source_weights, "source_key", "left"
        )
    else:
        numbered = add_row_numbers(
            sources, [F.asc_nulls_last("source")], "place", start=0
        )
        weight_idx = (F.col("place") % len(weights)).cast("int")
        weighted = numbered.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
        )
    return weighted.select(
        "source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
    )


def _with_cumulative_size(df: DataFrame) -> DataFrame:
    """Add ``size_before``, the total size of the same source's preceding documents in key order.

    A source can span many range partitions. Each partition computes its own running total, offset by the totals of
    earlier partitions. Materializing the partitions first keeps their sampled range boundaries stable.
    """
    ranged = settle(
        df.repartitionByRange("source_key", "key", "doc_id").withColumn(
            "part", F.spark_partition_id()
        )
    )
    partition_window = Window.partitionBy("source_key").orderBy("part")
    offsets = (
        ranged.groupBy("source_key", "part")
        .agg(F.sum("size").alias("size"))
        .select(
            "source_key",
            "part",
            (F.sum("size").over(partition_window) - F.col("size")).alias("shift"),
        )
    )
    row_window = Window.partitionBy("source_key", "part").orderBy("key", "doc_id")
    size_before = F.col("shift") + F.sum("size").over(row_window) - F.col("size")
    return join_key_aggregates(ranged, offsets, ["source_key", "part"]).withColumn(
        "size_before", size_before
    )
