"""Build training features, and scoring contexts for future weeks that have no sales data yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.functions.literals import date_literal
from aislecast.functions.numbers import safe_divide, zero_if_null
from aislecast.functions.pricing import any_promo, observed_discount
from aislecast.operators.history import (
    LAG_SOURCES,
    LOOKBACK_ROWS,
    add_history,
    demand_history_columns,
    append_recent_units,
    series_window,
)
from aislecast.operators.keys import top_n_per_key
from aislecast.operators.lookups import join_lookups
from aislecast.schemas import (
    CALENDAR,
    CONTEXT_HISTORY,
    FLAGS,
    HISTORY,
    KEY,
    PATTERN,
    SERIES,
    WEEK,
)


def add_calendar_features(rows: DataFrame, date_col: str = WEEK) -> DataFrame:
    """Add the calendar year, month and ISO week. The year is not the ISO year, so 2021-01-02 is week 53 of 2021."""
    return rows.withColumns(
        {
            "year": F.year(date_col).cast("smallint"),
            "weekofyear": F.weekofyear(date_col).cast("smallint"),
            "month": F.month(date_col).cast("tinyint"),
        }
    )


def add_offer_features(rows: DataFrame) -> DataFrame:
    """Add the observed ``discount_pct`` and ``is_promo``."""
    return rows.withColumns(
        {
            "discount_pct": observed_discount(F.col("base_price"), F.col("price")),
            "is_promo": any_promo(*FLAGS),
        }
    )


def add_promo_flags(panel: DataFrame) -> DataFrame:
    """Copy the three promotion flags into the pattern columns, which a candidate action may later overwrite."""
    return panel.withColumns(
        {name: F.col(flag).cast("tinyint") for name, flag in zip(PATTERN, FLAGS)}
    )


def add_quality_ratios(rows: DataFrame) -> DataFrame:
    """Add units per visit and visits per household. These are data quality metrics, not model inputs."""
    return rows.withColumns(
        {
            "units_per_visit": safe_divide(F.col("units"), F.col("visits")),
            "visits_per_hh": safe_divide(F.col("visits"), F.col("hhs")),
        }
    )


def add_row_features(transactions: DataFrame) -> DataFrame:
    """Add all row-level derived columns. The input may contain invalid rows."""
    return add_quality_ratios(add_offer_features(add_calendar_features(transactions)))


def add_panel_features(panel: DataFrame) -> DataFrame:
    """Add all 17 derived columns. Columns that the window does not need are added after its shuffle."""
    return add_quality_ratios(
        add_promo_flags(add_calendar_features(add_history(add_offer_features(panel))))
    )


def build_feature_frame(
    panel: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add derived, store and product columns to the panel. String attributes are joined after the window's shuffle."""
    return join_lookups(add_panel_features(panel), stores, products)


def recent_rows(panel: DataFrame) -> DataFrame:
    """Return the last four rows per series, the full lookback needed for future weeks. ``age`` 1 is the latest."""
    return top_n_per_key(panel, SERIES, [F.desc(WEEK)], LOOKBACK_ROWS, "age")


def following_week_contexts(panel: DataFrame) -> DataFrame:
    """Build calendar and history features for the week after each series' last row.

    ``recent_units`` holds the latest unit sales, oldest first, so that ``advance_week`` can roll the context forward.
    """
    last_units = F.collect_list(F.col("units").cast("double")).over(
        series_window().rowsBetween(1 - LOOKBACK_ROWS, 0)
    )
    latest = (
        recent_rows(panel)
        .withColumn("recent_units", last_units)
        .filter(F.col("age") == 1)
    )
    with_discount = latest.withColumn(
        "discount_pct", observed_discount(F.col("base_price"), F.col("price"))
    )
    return _shift_one_week(with_discount, CONTEXT_HISTORY).select(
        *KEY, *CALENDAR, "base_price", *HISTORY, "recent_units"
    )


def next_week_contexts(panel: DataFrame, latest_day: int | None) -> DataFrame:
    """Build next week's contexts for active series, meaning those with a row on the panel's latest date."""
    return following_week_contexts(panel).filter(
        F.col(WEEK) == F.date_add(date_literal(latest_day), 7)
    )


def advance_week(scored_contexts: DataFrame) -> DataFrame:
    """Advance contexts one week, treating ``units_pred`` as sold at ``price``. Visits and households are unchanged."""
    updated = scored_contexts.withColumn(
        "recent_units", append_recent_units(F.col("recent_units"), F.col("units_pred"))
    )
    return _shift_one_week(updated, ("price_lag_1", "discount_lag_1"))


def _shift_one_week(rows: DataFrame, lag_cols: Sequence[str]) -> DataFrame:
    return add_calendar_features(
        rows.withColumns(
            {
                WEEK: F.date_add(WEEK, 7),
                **demand_history_columns(F.col("recent_units")),
                **{name: zero_if_null(F.col(LAG_SOURCES[name])) for name in lag_cols},
            }
        )
    )
