"""Shared helpers for corpus operators: document identification and materialization of intermediate tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from aislecast.operators.keys import top_n_per_key
from aislecast.schemas import quoted
from aislecast.session import MAX_TASKS, setting
from aislecast.sources.scratch import materialize

SHUFFLE_CLEANUP = ("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")

# Arrow batches sent to Python are buffered several times off-heap, and text columns fill the default 64 MB limit.
SMALL_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

GROUPS_PER_TASK = 4

# This many rows of one or two numeric columns take about 50 MB as a hash table.
MAX_BROADCAST_IDS = 1_000_000


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, dropping rows with a null id.

    For duplicate ids, the row with the greatest text is kept, with ties broken by the other atomic columns in
    descending order. Only ids are shuffled unless there are duplicates.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return valid_docs
    atomic_cols = [
        quoted(field.name)
        for field in docs.schema
        if isinstance(field.dataType, AtomicType)
    ]
    order_by = [F.desc(name) for name in ("text", *atomic_cols)]
    rank_col = "_" * (max(map(len, docs.columns)) + 1)
    duplicates = valid_docs.join(duplicate_ids, "doc_id", "semi")
    deduplicated = top_n_per_key(duplicates, ["doc_id"], order_by, 1, rank_col).drop(
        rank_col
    )
    return (
        valid_docs.join(duplicate_ids, "doc_id", "anti")
        .unionByName(deduplicated)
        .to(docs.schema)
    )


def document_bytes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` as UTF-8 bytes, deduplicated by id."""
    return deduplicate_by_id(docs.select(doc_id(), text_bytes()))


def settle(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its shuffle files immediately.

    Spark otherwise keeps shuffle files until the next garbage collection, so a multi-stage job would need enough
    disk space for all of its shuffles at once.
    """
    with setting(rows.sparkSession, *SHUFFLE_CLEANUP), setting(
        rows.sparkSession, *SMALL_BATCHES
    ):
        return materialize(rows)


def materialize_id_table(rows: DataFrame) -> DataFrame:
    """Materialize an id table that will be joined to document texts.

    Tables of up to ``MAX_BROADCAST_IDS`` rows are broadcast to avoid shuffling text. Larger ones use a shuffle join.
    """
    materialized = settle(rows)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_IDS
        else materialized
    )


def total(rows: DataFrame, column: Column) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_group_count(spark: SparkSession, total_size: float, target_size: int) -> int:
    """Return enough groups to average at most ``target_size`` each, and at least one per shuffle partition."""
    return max(math.ceil(total_size / target_size), shuffle_partitions(spark))


def hash_bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to a bucket in ``[0, num_buckets)``. The assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def repartition_by_group(rows: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Repartition by ``group_col``, scaling the number of partitions with the number of groups."""
    num_partitions = min(
        choose_group_count(rows.sparkSession, num_groups, GROUPS_PER_TASK), MAX_TASKS
    )
    return rows.repartition(num_partitions, group_col)


def drop_rejected_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and drop documents whose ``kept`` flag is false in ``filter_results``."""
    rejected_ids = materialize_id_table(
        filter_results.filter(~F.col("kept")).select("doc_id")
    )
    return deduplicate_by_id(docs).join(rejected_ids, "doc_id", "anti").to(docs.schema)
