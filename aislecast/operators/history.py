"""Lag and rolling features per series. Offsets count rows, not weeks: calendar gaps are not filled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aislecast.functions.numbers import zero_if_null
from aislecast.operators.keys import SKEW_THRESHOLD_ROWS, estimate_key_sizes
from aislecast.operators.landing import is_valid
from aislecast.operators.ordering import sort_panel
from aislecast.schemas import DEMAND_HISTORY, HISTORY, KEY, SERIES, WEEK
from aislecast.sources.scratch import materialize

# Number of preceding rows used by the history features.
LOOKBACK_ROWS = 4

LAG_SOURCES = {
    "price_lag_1": "price",
    "discount_lag_1": "discount_pct",
    "visits_lag_1": "visits",
    "hhs_lag_1": "hhs",
}


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by week."""
    return Window.partitionBy(*SERIES).orderBy(WEEK)


def demand_lags(
    window: WindowSpec, offsets: Sequence[int] = (1, LOOKBACK_ROWS)
) -> dict[str, Column]:
    """Return lagged ``units`` for each row offset, keyed by column name."""
    return {
        f"units_lag_{offset}": F.lag("units", offset).over(window) for offset in offsets
    }


def trailing_mean(window: WindowSpec, n: int = LOOKBACK_ROWS) -> dict[str, Column]:
    """Return the rolling mean of non-null ``units`` over up to ``n`` preceding rows, keyed by column name."""
    return {f"units_roll_{n}": F.avg("units").over(window.rowsBetween(-n, -1))}


def context_lags(window: WindowSpec) -> dict[str, Column]:
    """Return the previous row's price, discount, visits and households, keyed by column name."""
    return {name: F.lag(source).over(window) for name, source in LAG_SOURCES.items()}


def fill_history_nulls(rows: DataFrame, columns: Sequence[str] = HISTORY) -> DataFrame:
    """Cast history columns to double, filling with 0 where the earlier row or its value is missing."""
    return rows.withColumns({name: zero_if_null(F.col(name)) for name in columns})


def add_history(panel: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add the seven history columns using one shuffle and one sort. ``panel`` must include ``discount_pct``."""
    window = window or series_window()
    return fill_history_nulls(
        panel.withColumns(
            demand_lags(window) | trailing_mean(window) | context_lags(window)
        )
    )


def add_history_with_duplicates(
    transactions: DataFrame,
    source_order: Sequence[str] = ("src_row",),
    block_size: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add history columns to rows that may have duplicate weeks, ordered by date (nulls last) and source position.

    With duplicates, series size is unbounded. Skewed series are split into blocks that are distributed across the
    cluster; all other series use a regular window.
    """
    window = Window.partitionBy(*SERIES).orderBy(F.asc_nulls_last(WEEK), *source_order)
    sizes = estimate_key_sizes(transactions, SERIES, block_size)
    skewed_keys = sizes.filter(F.col("estimated_rows") > block_size).select(*SERIES)
    if skewed_keys.isEmpty():
        return add_history(transactions, window)
    skewed_keys = materialize(skewed_keys)
    non_skewed = add_history(
        transactions.join(skewed_keys, list(SERIES), "left_anti"), window
    )
    skewed = _add_history_in_blocks(
        transactions.join(skewed_keys, list(SERIES), "left_semi"),
        source_order,
        block_size,
    )
    return non_skewed.unionByName(skewed)


def _add_history_in_blocks(
    transactions: DataFrame, source_order: Sequence[str], block_size: int
) -> DataFrame:
    """Add history per block, replicating rows into later blocks for lookback and dropping the copies afterwards."""
    source_block = F.expr(f"row_no DIV {block_size}")
    last_block = F.expr(f"(row_no + {LOOKBACK_ROWS}) DIV {block_size}")
    replicated = sort_panel(transactions, source_order).withColumn(
        "_block", F.explode(F.sequence(source_block, last_block))
    )
    block_window = Window.partitionBy(*SERIES, "_block").orderBy("row_no")
    return (
        add_history(replicated, block_window)
        .filter(F.col("_block") == source_block)
        .drop("row_no", "_block")
    )


def demand_history_columns(recent_units: Column) -> dict[str, Column]:
    """Compute the next row's three demand features from an array of up to four recent values, oldest first."""
    total = F.aggregate(recent_units, F.lit(0.0), lambda acc, units: acc + units)
    return {
        "units_lag_1": zero_if_null(F.try_element_at(recent_units, F.lit(-1))),
        "units_lag_4": zero_if_null(
            F.try_element_at(recent_units, F.lit(-LOOKBACK_ROWS))
        ),
        "units_roll_4": zero_if_null(F.try_divide(total, F.size(recent_units))),
    }


def append_recent_units(recent_units: Column, units: Column) -> Column:
    """Append ``units`` to the array, keeping at most the last four values."""
    start = F.when(F.size(recent_units) < LOOKBACK_ROWS, 1).otherwise(2)
    return F.slice(F.concat(recent_units, F.array(units)), start, F.lit(LOOKBACK_ROWS))


def build_point_in_time_history(transactions: DataFrame) -> DataFrame:
    """Compute each week's demand history using only rows loaded before the start of that week's last day.

    To avoid a self-join against all earlier rows, each series is scanned once in arrival order. Four cascading
    running maxima track the four latest dates: a value evicted from or too old for one rank is passed to the next.
    Rows are first deduplicated to one per date and arrival day, so the date range bounds the size of each series.
    """
    events = _build_version_and_query_events(transactions)
    event_window = Window.partitionBy(*SERIES).orderBy("day", "is_question", WEEK)
    preceding_window = event_window.rowsBetween(Window.unboundedPreceding, -1)
    max_cols = [f"_place_{rank}" for rank in range(LOOKBACK_ROWS)]
    candidate = F.col("offer")
    for name in max_cols:
        running_max = F.col(name)
        next_candidate = F.when(
            candidate[WEEK] != running_max[WEEK], F.least(candidate, running_max)
        )
        events = events.withColumn(
            name, F.max(candidate).over(preceding_window)
        ).withColumn("offer", next_candidate)
    known_weeks = F.count_if(F.col("is_first") & ~F.col("is_question")).over(
        preceding_window
    )
    recent_units = F.array_compact(
        F.array(*[F.col(name)["units"] for name in reversed(max_cols)])
    )
    query_results = events.withColumn("known_weeks", known_weeks).filter("is_question")
    return query_results.withColumns(demand_history_columns(recent_units)).select(
        *KEY, "known_weeks", *DEMAND_HISTORY
    )


def _build_version_and_query_events(transactions: DataFrame) -> DataFrame:
    """Emit an event on each version's effective date, and an as-of query event on each week's own date."""
    effective_date = F.date_add(F.greatest(F.col(WEEK), F.to_date("loaded_at")), 1)
    versions = (
        transactions.filter(is_valid())
        .groupBy(*SERIES, WEEK, effective_date.alias("counts_from"))
        .agg(
            F.max("src_row").alias("src_row"),
            F.max_by("units", "src_row").alias("units"),
        )
        .repartition(*SERIES)
        .withColumn(
            "is_first",
            F.row_number().over(
                Window.partitionBy(*SERIES, WEEK).orderBy("counts_from")
            )
            == 1,
        )
    )
    events = versions.withColumn(
        "is_question",
        F.explode(F.expr("IF(is_first, array(false, true), array(false))")),
    )
    is_query = F.col("is_question")
    return events.select(
        *KEY,
        "is_first",
        "is_question",
        F.when(is_query, F.col(WEEK)).otherwise(F.col("counts_from")).alias("day"),
        F.when(~is_query, F.struct(WEEK, "src_row", "units")).alias("offer"),
    )
