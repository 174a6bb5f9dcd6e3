"""Helpers to read incoming files as a stream and run a function on each micro-batch.

Every streaming job here is idempotent per batch, and recovery from a checkpoint replays at most the batch that was
running. Results are therefore independent of batch boundaries, arrival order, redelivery and restarts. No job uses a
watermark, because late rows must never be dropped.
"""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislecast.schemas import Schema, to_ddl
from aislecast.sources.scratch import scratch_path
from aislecast.sources.warehouse import Warehouse

MIN_FILES_PER_BATCH = 4
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with an explicit schema."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_as_stream(df: DataFrame, schema: Schema, num_batches: int = 3) -> DataFrame:
    """Replay a static table as a stream of several batches to backfill a streaming job. Rows are left unchanged."""
    spark = df.sparkSession
    staging_dir = scratch_path(df.sparkSession, "deliveries")
    rows_per_file = math.ceil(df.count() / (num_batches * MIN_FILES_PER_BATCH))
    df.select(*schema).write.option("maxRecordsPerFile", rows_per_file).parquet(
        staging_dir
    )
    num_files = spark.read.load(staging_dir, "binaryFile").count()
    return read_parquet_stream(
        spark, staging_dir, schema, math.ceil(num_files / num_batches)
    )


def start(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame], object],
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume the named job; ``on_batch`` receives the new or updated rows of each batch.

    If ``every`` sets a trigger interval, such as '5 minutes', the job keeps running. Otherwise it processes the
    available data and stops. ``state_partitions`` is fixed permanently at the job's first start and defaults to the
    session's shuffle partitions.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: on_batch(batch_df)
    )
    with (
        _override_shuffle_partitions(stream_df.sparkSession, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=warehouse.path(f"checkpoints/{job_name}")
        )


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    A streaming query copies the session config when it starts, so the original value can be restored right after.
    """
    with _start_lock:
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)
