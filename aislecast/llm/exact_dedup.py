"""Exact deduplication using an extendible hash index on shared storage, built only from DataFrame operations.

A text's *key* is a prefix of its SHA-256 digest. The *directory* maps the leading bits of a key to a *bucket*. An
overflowing bucket splits on its next bit, and the directory doubles first if that bucket is already at the global
depth. Each range of buckets is handled by one task, which resolves hash collisions by *chaining*. Equality is always
checked byte for byte, but only texts whose key occurs more than once are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.llm.corpus import document_bytes, materialize_id_table, settle
from aislecast.operators.keys import join_key_aggregates

KEY_BITS = 60
BUCKET_CAPACITY = 1024


@dataclass(frozen=True)
class Directory:
    """Hash directory of ``2 ** depth`` slots, each with a bucket (identified by its first slot) and ``local_depth``."""

    slots: DataFrame
    depth: int
    key_bits: int

    def route(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` and ``local_depth`` for each row's ``key``."""
        slot = F.shiftright("key", self.key_bits - self.depth)
        return df.withColumn("slot", slot).join(self.slots, "slot").drop("slot")

    def doubled(self) -> "Directory":
        """Return a directory one bit deeper, where each slot becomes two that point to the same bucket."""
        child_slots = F.explode(F.array(F.col("slot") * 2, F.col("slot") * 2 + 1))
        slots = self.slots.select(
            child_slots.alias("slot"),
            (F.col("bucket") * 2).alias("bucket"),
            "local_depth",
        )
        return Directory(slots, self.depth + 1, self.key_bits)

    def split(self, buckets: DataFrame) -> "Directory":
        """Return a directory with each of the given buckets split on its next bit."""
        flagged = self.slots.join(
            buckets.select("bucket", F.lit(1).alias("deeper")), "bucket", "left"
        )
        local_depth = F.col("local_depth") + F.coalesce("deeper", F.lit(0))
        slots_per_bucket = F.pow(F.lit(2), self.depth - local_depth).cast("long")
        bucket = F.col("slot") - F.col("slot") % slots_per_bucket
        slots = flagged.select(
            "slot", bucket.alias("bucket"), local_depth.alias("local_depth")
        )
        return Directory(settle(slots), self.depth, self.key_bits)


def build_hash_directory(
    keys: DataFrame, capacity: int = BUCKET_CAPACITY, key_bits: int = KEY_BITS
) -> Directory:
    """Build a directory in which no bucket holds more than ``capacity`` of the distinct ``keys``."""
    depth = int(math.log2(max(keys.count() / capacity, 1)))
    slots = keys.sparkSession.range(2**depth).select(
        F.col("id").alias("slot"),
        F.col("id").alias("bucket"),
        F.lit(depth).alias("local_depth"),
    )
    directory = Directory(slots, depth, key_bits)
    while True:
        bucket_sizes = directory.route(keys).groupBy("bucket", "local_depth").count()
        overflowing = bucket_sizes.filter(F.col("count") > capacity)
        max_local_depth = overflowing.agg(F.max("local_depth")).first()[0]
        if max_local_depth is None:
            return directory
        if max_local_depth == directory.depth:
            directory = directory.doubled()
            overflowing = overflowing.withColumn("bucket", F.col("bucket") * 2)
        directory = directory.split(overflowing)


def find_exact_duplicates(
    docs: DataFrame, capacity: int = BUCKET_CAPACITY, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each document.

    The largest id in each group of identical texts is kept. Null text is treated as empty, and texts are compared in
    full regardless of length. Rows with a null id are dropped, duplicate ids count once, other columns are ignored,
    and empty input returns an empty result. The result does not depend on ``capacity`` or ``key_bits``.
    """
    if capacity < 1 or not 1 <= key_bits <= KEY_BITS:
        raise ValueError(
            f"capacity must be positive and key_bits between 1 and {KEY_BITS}"
        )
    texts = document_bytes(docs)
    digests = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    entries = settle(
        digests.withColumn("key", _hash_prefix_key(F.col("text_sha256"), key_bits))
    )
    keys = settle(entries.groupBy("key").agg(*_duplicate_group_aggregates()))

    def fetch_texts(key_df: DataFrame) -> DataFrame:
        return texts.join(
            materialize_id_table(
                entries.join(key_df, "key", "semi").select("doc_id", "key")
            ),
            "doc_id",
        )

    # Map-side aggregation collapses byte-identical texts first, so large duplicate groups do not skew the shuffle.
    is_singleton = F.col("group_size") == 1
    distinct_texts = (
        fetch_texts(keys.filter(~is_singleton))
        .groupBy("key", "text")
        .agg(*_duplicate_group_aggregates())
    )
    chain_entries = distinct_texts.unionByName(
        keys.filter(is_singleton), allowMissingColumns=True
    )
    index = settle(
        _build_chained_index(
            build_hash_directory(keys, capacity, key_bits).route(chain_entries)
        )
    )

    collisions = index.filter(F.col("chain_length") > 1)
    output_cols = [
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
    ]
    matched_by_key = entries.join(
        index.filter(F.col("chain_length") == 1), "key"
    ).select(*output_cols, "text_sha256")
    if collisions.isEmpty():
        return matched_by_key
    matched_by_text = join_key_aggregates(
        fetch_texts(collisions), collisions, ["key", "text"]
    )
    return matched_by_key.unionByName(
        matched_by_text.select(*output_cols, F.sha2("text", 256).alias("text_sha256"))
    )


def _hash_prefix_key(sha256: Column, key_bits: int) -> Column:
    prefix = F.conv(F.substring(sha256, 1, KEY_BITS // 4), 16, 10).cast("long")
    return F.shiftright(prefix, KEY_BITS - key_bits)


def _duplicate_group_aggregates() -> list[Column]:
    return [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]


def _build_chained_index(chain_entries: DataFrame) -> DataFrame:
    """Build the index in key order, with chains sorted by text bytes. Text is retained only for colliding keys."""
    chain_window = Window.partitionBy("bucket", "key").orderBy("text")
    chain_length = F.count("*").over(
        chain_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return chain_entries.repartitionByRange("bucket").select(
        "bucket",
        "key",
        "keep_id",
        "group_size",
        chain_length.alias("chain_length"),
        F.when(chain_length > 1, F.col("text")).alias("text"),
    )
