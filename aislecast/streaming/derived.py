"""Streaming jobs that maintain tables derived from the latest records: lags, totals, errors and recommendations.

A correction has to retract the original record's contribution, which a streaming aggregation cannot do. These jobs
therefore store the latest records in partitioned tables and use the batch operators to recompute only the stores or
weeks affected by each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislecast.functions.literals import date_literal
from aislecast.functions.numbers import zero_if_null
from aislecast.operators.accuracy import weekly_errors
from aislecast.operators.actions import ActionSpace, select_best_candidates, bid
from aislecast.operators.features import (
    following_week_contexts,
    add_promo_flags,
    recent_rows,
)
from aislecast.operators.history import (
    LOOKBACK_ROWS,
    demand_lags,
    fill_history_nulls,
    series_window,
    trailing_mean,
)
from aislecast.operators.keys import keep_last_per_key
from aislecast.operators.landing import nullify_non_finite_amounts, is_valid
from aislecast.operators.lookups import join_products
from aislecast.operators.merging import FEED_ORDER, of_same_series
from aislecast.operators.patterns import profile_history
from aislecast.operators.scorers import Scorer
from aislecast.operators.split import max_epoch_day
from aislecast.schemas import (
    ACTION,
    DEMAND_HISTORY,
    KEY,
    PATTERN,
    SERIES,
    SERIES_KEY,
    WEEK,
)
from aislecast.settings import STANDARD_POLICY, PolicySettings
from aislecast.sources.scratch import materialize
from aislecast.sources.warehouse import Warehouse
from aislecast.streaming.runner import start

# Columns required from a series' most recent rows to build the next week's context.
RECENT_COLUMNS = (*KEY, "units", "visits", "hhs", "price", "base_price")


def keep_history_features(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain 'live/history': units and demand lags per key, updated when a late row or correction arrives.

    A batch updates its own keys and the four rows after each, whose lags depend on them. The table is the job's
    only state: it stores the latest ``src_row`` per key, and a batch reads only the buckets of its own stores.
    """
    history_table = warehouse.live("history")

    def upsert_history(batch_df: DataFrame) -> None:
        incoming = batch_df.filter(is_valid()).select(*KEY, "units", "src_row")
        existing = history_table.read_near(incoming).select(*incoming.columns)
        versions = existing.withColumn("arrived", F.lit(False)).unionByName(
            incoming.withColumn("arrived", F.lit(True))
        )
        latest = versions.groupBy(*SERIES_KEY).agg(
            F.max_by("units", "src_row").alias("units"),
            F.max("src_row").alias("src_row"),
            F.bool_or("arrived").alias("arrived"),
        )
        window = series_window()
        affected_flag = {
            "in_reach": F.bool_or("arrived").over(window.rowsBetween(-LOOKBACK_ROWS, 0))
        }
        updates = latest.withColumns(
            demand_lags(window) | trailing_mean(window) | affected_flag
        ).filter("in_reach")
        history_table.upsert(
            fill_history_nulls(updates, DEMAND_HISTORY).select(
                *KEY, "units", *DEMAND_HISTORY, "src_row"
            )
        )

    return start(warehouse, "history", transactions, upsert_history, every)


def keep_weekly_totals(
    warehouse: Warehouse, feed: DataFrame, products: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain 'live/weekly_totals': row count, units and revenue per week, category and pattern.

    A correction replaces the original record in the totals.
    """

    def upsert_totals(batch_df: DataFrame) -> None:
        messages = add_promo_flags(
            nullify_non_finite_amounts(batch_df.filter(is_valid()))
        ).select(*KEY, *PATTERN, "units", "price", "feed_id")
        latest = join_products(
            _upsert_and_read_affected_weeks(warehouse, "weekly_totals", messages),
            products,
        )
        warehouse.live("weekly_totals").upsert(
            latest.groupBy(WEEK, "category", *PATTERN).agg(
                F.count("*").alias("n_rows"),
                F.sum("units").alias("units_sold"),
                zero_if_null(F.sum(F.col("units") * F.col("price"))).alias("revenue"),
            )
        )

    return start(warehouse, "weekly_totals", feed, upsert_totals, every)


def track_forecast_error(
    warehouse: Warehouse, feed: DataFrame, panel: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain 'live/forecast_error': the error of the panel's last trailing mean for each week after the panel."""
    forecasts = materialize(
        recent_rows(panel)
        .groupBy(*SERIES)
        .agg(F.avg("units").alias("units_pred"), F.max(WEEK).alias(WEEK))
    )
    panel_end = max_epoch_day(forecasts)
    is_after_panel = (
        F.lit(True) if panel_end is None else F.col(WEEK) > date_literal(panel_end)
    )

    def upsert_errors(batch_df: DataFrame) -> None:
        messages = batch_df.filter(is_valid() & is_after_panel).select(
            *KEY, "units", "feed_id"
        )
        latest = _upsert_and_read_affected_weeks(warehouse, "forecast_error", messages)
        scored = latest.join(forecasts.drop(WEEK), list(SERIES), "left").fillna(
            {"units_pred": 0.0}
        )
        warehouse.live("forecast_error").upsert(weekly_errors(scored))

    return start(warehouse, "forecast_error", feed, upsert_errors, every)


def keep_recommendations(
    warehouse: Warehouse,
    feed: DataFrame,
    panel: DataFrame,
    scorer: Scorer,
    settings: PolicySettings = STANDARD_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain 'live/recommendations': the penalised policy's next action for each series updated by the feed.

    Rows are never deleted from a series, so its last four rows are the only state required. The scorer
    receives the numeric model inputs, the store and the product.
    """
    action_space = ActionSpace.of(profile_history(panel).patterns, settings)
    recent_table = warehouse.live("recent_rows")
    if not recent_table.exists():
        recent_table.replace(
            recent_rows(panel).select(
                *RECENT_COLUMNS, F.lit(None).cast("bigint").alias("feed_id")
            )
        )

    def upsert_recommendations(batch_df: DataFrame) -> None:
        messages = nullify_non_finite_amounts(batch_df.filter(is_valid())).select(
            *RECENT_COLUMNS, "feed_id"
        )
        versions = of_same_series(
            recent_table.read_near(messages), messages
        ).unionByName(messages)
        recent_table.upsert(
            recent_rows(keep_last_per_key(versions, SERIES_KEY, FEED_ORDER)).drop("age")
        )
        scored = action_space.score_candidates(
            following_week_contexts(recent_table.last_written()), scorer
        )
        actions = action_space.spell_out(
            select_best_candidates(scored, bid=bid("score_penalised")), "bid"
        )
        warehouse.live("recommendations").upsert(actions.select(*KEY, *ACTION))

    return start(warehouse, "recommendations", feed, upsert_recommendations, every)


def _upsert_and_read_affected_weeks(
    warehouse: Warehouse, job_name: str, messages: DataFrame
) -> DataFrame:
    """Upsert messages into the job's latest-record table and return all rows of the rewritten week partitions."""
    latest_table = warehouse.table(f"winners/{job_name}", (WEEK,))
    latest_table.upsert(
        keep_last_per_key(
            latest_table.read_near(messages).unionByName(messages),
            SERIES_KEY,
            FEED_ORDER,
        )
    )
    return latest_table.last_written()
