"""Skew-tolerant helpers for size estimation, ranking and joining by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys with more rows than this are skewed. Without duplicates, a weekly series would take 75 years to reach it.
SKEW_THRESHOLD_ROWS = 4000

# Expected number of sampled rows for a key at the skew threshold.
SAMPLE_ROWS_PER_HOT_KEY = 20


def estimate_key_sizes(
    rows: DataFrame, key: Sequence[str], skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return ``estimated_rows`` per key, accurate enough to size a shuffle and detect skewed keys.

    The estimates only select between equivalent plans, so a small random sample is enough. The probability of
    missing a key with five times ``skew_threshold`` rows is below one in 10**20.
    """
    rate = min(SAMPLE_ROWS_PER_HOT_KEY / skew_threshold, 1.0)
    return (
        rows.select(*key)
        .sample(rate, seed=0)
        .groupBy(*key)
        .agg((F.count("*") / rate).alias("estimated_rows"))
    )


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def keep_first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in the given order."""
    return top_n_per_key(rows, key, order, 1, "_place").drop("_place")


def keep_last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire last row in the given order."""
    return keep_first_per_key(rows, key, [F.desc(name) for name in order])


def join_key_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    on: Column | str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame that was just aggregated by the join key.

    Spark broadcasts ``aggregates`` if it is small, and otherwise splits hot keys across tasks. Skew join optimization
    requires both sides to come directly from a shuffle, so a rebalance hint replaces the aggregation's partitioning.
    """
    return rows.join(aggregates.hint("rebalance"), on, how)


def require_unique(rows: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that fails at execution time on duplicate keys.

    Directly after a deduplication by the same key, the check reuses its partitioning and adds no shuffle.
    """
    counted = rows.withColumn("_copies", F.count("*").over(Window.partitionBy(*key)))
    error_message = F.concat_ws(" ", F.lit(f"{table_name} repeats the key"), *key)
    return counted.filter(
        F.assert_true(F.col("_copies") == 1, error_message).isNull()
    ).drop("_copies")
