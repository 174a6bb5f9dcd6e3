"""DuckDB SQL definitions of the streaming jobs' expected output tables."""

from aislecast.plans.decisions_sql import (
    ACTION,
    PATTERNS,
    DEFAULT_SETTINGS,
    best_candidates,
    scored_candidates,
)
from aislecast.plans.inputs_sql import (
    ERRORS,
    FEATURES,
    FEED_WINNERS,
    KEY,
    MERGED,
    PANEL,
    PRODUCTS,
    STORES,
    TRANSACTION,
)

_LATEST_TRAILING_MEAN = "list_avg(list(units ORDER BY week_end_date DESC)[:4])"

LATEST_FEED_VERSIONS = (
    f"WITH {FEED_WINNERS} SELECT {TRANSACTION}, feed_id, versions FROM winners"
)

STORES_WITH_LISTING_COUNTS = f"WITH {STORES} SELECT * FROM stores"

DEMAND_HISTORY = f"WITH {FEATURES} SELECT {KEY}, units, units_lag_1, units_lag_4, units_roll_4 FROM features"

WEEKLY_TOTALS = f"""
WITH {FEED_WINNERS}, {PRODUCTS}
SELECT week_end_date, category, feature::TINYINT AS promo_feature, display::TINYINT AS promo_display,
    tpr_only::TINYINT AS promo_tpr_only, count(*) AS n_rows, sum(units)::BIGINT AS units_sold,
    coalesce(sum(units * price), 0) AS revenue
FROM winners LEFT JOIN products USING (upc) GROUP BY ALL"""

WEEKLY_FORECAST_ERRORS = f"""
WITH {PANEL}, {FEED_WINNERS},
forecasts AS (SELECT store_num, upc, {_LATEST_TRAILING_MEAN} AS forecast FROM panel GROUP BY ALL)
SELECT week_end_date, count(*) AS test_rows, {ERRORS}
FROM (SELECT *, coalesce(forecast, 0) AS units_pred FROM winners LEFT JOIN forecasts USING (store_num, upc))
WHERE week_end_date > ALL (SELECT DISTINCT week_end_date FROM panel) GROUP BY ALL"""

NEXT_ACTIONS = f"""
WITH {PATTERNS}, {MERGED},
series AS (
    SELECT max(week_end_date) + 7 AS week_end_date, store_num, upc,
        last(base_price ORDER BY week_end_date) AS base_price, {_LATEST_TRAILING_MEAN} AS units_roll_4
    FROM merged GROUP BY ALL HAVING bool_or(origin != 'kept')),
scored AS ({scored_candidates(f"(SELECT *, {DEFAULT_SETTINGS} FROM series)")})
SELECT {KEY}, {ACTION} FROM ({best_candidates("scored", "score_penalised")})"""
