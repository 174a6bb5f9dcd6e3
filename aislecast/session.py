"""SparkSession setup for the CLI, and general session utilities."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislecast.schemas import Schema, to_ddl

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted, so it would outgrow the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tables have a few hundred weekly partitions; one listing task per directory is not worth the overhead.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Iterative jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

# Smaller tasks are not worth the scheduling overhead; larger ones cannot sort in memory.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000

# Above this task count, tracking shuffle blocks costs more than letting larger tasks spill to disk.
MAX_TASKS = 200_000

_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive skew join handling. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("aislecast").config(
        map={**SESSION_DEFAULTS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Other threads see the override, so it must only affect performance."""
    with _settings_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            with _settings_lock:
                spark.conf.set(name, previous_value)


def task_count(
    spark: SparkSession, rows: float, rows_per_task: int = MAX_ROWS_PER_TASK
) -> int:
    """Return the number of tasks for a row count: a few for small tables, otherwise a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(rows / (num_cores * rows_per_task))
    return max(
        min(num_waves * num_cores, math.ceil(rows / MIN_ROWS_PER_TASK), MAX_TASKS), 1
    )


def with_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitions.

    Spark fuses adjacent operators into one method, and the JVM does not JIT-compile methods over 8,000 bytes.
    """
    return rows.coalesce(MAX_TASKS)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve executor utilisation.

    Results are returned in input order. Each action inherits the caller's job group and can be cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: list[dict[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow so that later actions do not need a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(to_ddl(schema))))
    )
