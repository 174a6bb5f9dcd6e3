"""Global sorting, row numbering and limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.schemas import SERIES, WEEK
from aislecast.sources.scratch import checkpoint

# Limits up to this size use a top-k and number rows in a single task; larger limits use distributed numbering.
MAX_TOP_K = 100_000


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_no",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers in the given total order without moving all rows to a single partition.

    Each range partition is sorted and numbered locally, then offset by the row count of the preceding partitions.
    Checkpointing pins the sampled range boundaries, so recomputed tasks stay consistent with those counts.
    The result preserves the order within and across partitions.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_local": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition keeps both the unpartitioned window and the broadcast small.
    partition_sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_local").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_range")) - F.col("rows")
    offsets = partition_sizes.select(
        "_range", (preceding_rows - F.col("first") + start).alias("_shift")
    )
    numbered = partitioned.join(F.broadcast(offsets), "_range").select(
        (F.col("_local") + F.col("_shift")).alias(name), "*"
    )
    return numbered.drop("_range", "_local", "_shift")


def with_source_position(scan_df: DataFrame) -> DataFrame:
    """Add ``src_row`` if missing, ordered by file path and row index. The input must be a direct Parquet scan."""
    if "src_row" in map(str.lower, scan_df.columns):
        return scan_df
    position_cols = {
        "_file": F.col("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    }
    return add_row_numbers(
        scan_df.withColumns(position_cols), list(position_cols), "src_row"
    ).drop(*position_cols)


def limit_rows(rows: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows in the given total order, numbered from 1 in ``row_no``."""
    if n > MAX_TOP_K:
        return add_row_numbers(rows, order_by).filter(F.col("row_no") <= n)
    row_no = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return rows.orderBy(*order_by).limit(n).select(row_no.alias("row_no"), "*")


def sort_panel(
    transactions: DataFrame, source_order: Sequence[str] = ("src_row",)
) -> DataFrame:
    """Sort and number transactions by store, product, week (nulls last) and source position."""
    return add_row_numbers(
        transactions, [*SERIES, F.asc_nulls_last(WEEK), *source_order]
    )
