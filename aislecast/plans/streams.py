"""Queries that backfill a streaming job from a stored table and return the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislecast.operators.scorers import formula_scorer
from aislecast.plans.inputs import Inputs
from aislecast.schemas import INPUT_TABLES
from aislecast.sources.warehouse import Warehouse
from aislecast.streaming import derived, latest
from aislecast.streaming.runner import replay_as_stream


def stream_extract_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and upsert transactions from incoming workbooks, with later deliveries taking precedence."""
    return (
        _backfill_stateful(Inputs(spark, data_dir), "workbooks", latest.load_workbooks)
        .live("transactions")
        .read()
    )


def stream_upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid record per key from a feed with duplicate and out-of-order messages."""
    return (
        _backfill_stateful(Inputs(spark, data_dir), "tx_feed", latest.upsert_feed)
        .live("feed")
        .read()
    )


def stream_resolve_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the deduplicated store table as lookup rows arrive."""
    return (
        _backfill_stateful(
            Inputs(spark, data_dir), "store_lookup", latest.keep_stores_resolved
        )
        .live("stores")
        .read()
    )


def stream_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain demand lag features from transactions that may arrive out of order."""
    warehouse = _backfill(
        Inputs(spark, data_dir), "weekly_tx", derived.keep_history_features
    )
    return warehouse.live("history").read().drop("src_row")


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sales totals by week, category and promotion pattern. Corrections replace the original records."""
    inputs = Inputs(spark, data_dir)
    warehouse = _backfill(
        inputs, "tx_feed", derived.keep_weekly_totals, products=inputs.products
    )
    return warehouse.live("weekly_totals").read()


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly forecast error as actuals arrive, using the panel's latest trailing mean as the forecast."""
    inputs = Inputs(spark, data_dir)
    return (
        _backfill(inputs, "tx_feed", derived.track_forecast_error, panel=inputs.panel)
        .live("forecast_error")
        .read()
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' next recommended price and promotion with the formula scorer as sales arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = _backfill(
        inputs,
        "tx_feed",
        derived.keep_recommendations,
        panel=inputs.panel,
        scorer=formula_scorer,
    )
    return warehouse.live("recommendations").read()


def _backfill(
    inputs: Inputs, table: str, job: Callable[..., StreamingQuery], **job_kwargs
) -> Warehouse:
    """Replay the full table through a streaming job and return the scratch warehouse containing its output."""
    warehouse = Warehouse.scratch(inputs.spark)
    job(
        warehouse,
        replay_as_stream(inputs.table(table), INPUT_TABLES[table]),
        **job_kwargs
    ).awaitTermination()
    return warehouse


def _backfill_stateful(
    inputs: Inputs, table: str, job: Callable[..., StreamingQuery]
) -> Warehouse:
    """Backfill a stateful job, using one state partition per input partition and at least one per core."""
    num_partitions = max(
        inputs.table(table).rdd.getNumPartitions(),
        inputs.spark.sparkContext.defaultParallelism,
    )
    return _backfill(inputs, table, job, state_partitions=num_partitions)
