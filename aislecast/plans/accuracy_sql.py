"""DuckDB reference SQL for the accuracy and demand response queries."""

from aislecast.plans.inputs_sql import (
    ERRORS,
    FEATURES,
    FRAME,
    PANEL,
    PATTERN,
    SERIES_WINDOW,
    formula_units,
)

FORMULA_HOLDOUT_METRICS = f"""
WITH {FEATURES}
SELECT {ERRORS}, count(*) AS test_rows
FROM (SELECT units, {formula_units("coalesce(discount_pct, 0)")} AS units_pred FROM holdout)"""

BASELINE_ERRORS = f"""
WITH {FEATURES},
lagged AS (
    SELECT *, lag(units, 1) OVER series AS lag_1, lag(units, 4) OVER series AS lag_4,
        avg(units) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_4
    FROM features {SERIES_WINDOW}),
year_ago AS (SELECT week_end_date + 364 AS week_end_date, store_num, upc, units AS last_year FROM panel),
forecasts AS (
    SELECT units, unnest(['lag_1', 'lag_4', 'roll_4', 'last_year']) AS method,
        unnest([lag_1, lag_4, roll_4, last_year]) AS forecast
    FROM lagged LEFT JOIN year_ago USING (week_end_date, store_num, upc) WHERE side = 'holdout')
SELECT method, count(units) AS test_rows, count(units) - count(forecast) AS missing_rows, {ERRORS}
FROM (VALUES ('lag_1'), ('lag_4'), ('roll_4'), ('last_year')) AS methods (method)
LEFT JOIN (SELECT *, coalesce(forecast, 0) AS units_pred FROM forecasts) USING (method)
GROUP BY ALL"""

ERROR_ROLLUP = f"""
WITH {FRAME},
grouped AS (
    SELECT units, units_roll_4 AS units_pred, unnest(['all', 'seg', 'category', 'seg_category']) AS breakdown,
        unnest([NULL, seg_value_name, NULL, seg_value_name]) AS seg,
        unnest([NULL, NULL, category, category]) AS category
    FROM frame WHERE side = 'holdout')
SELECT breakdown, seg, category, count(*) AS test_rows, {ERRORS},
    sum(units)::BIGINT AS units_actual, sum(units_pred) AS units_forecast
FROM grouped GROUP BY ALL"""

WORST_SERIES = f"""
WITH {FRAME},
series AS (
    SELECT category, store_num, upc, count(*) AS test_rows, round(sum(abs(units_roll_4 - units)), 4) AS abs_error
    FROM frame WHERE side = 'holdout' GROUP BY ALL)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY abs_error DESC, store_num, upc))::INT AS error_rank,
    store_num, upc, test_rows, abs_error
FROM series QUALIFY error_rank <= 10"""

_LIFT = """count(DISTINCT store_num) AS stores, sum(units)::BIGINT AS units_sold, sum(baseline) AS baseline_units,
    sum(units) / nullif(sum(baseline), 0) AS lift"""

PROMO_LIFT = f"""
WITH {FEATURES},
baselines AS (SELECT store_num, upc, avg(units) AS baseline FROM features WHERE is_promo = 0 GROUP BY ALL)
SELECT upc, {PATTERN}, count(*) AS promo_rows, {_LIFT}
FROM features JOIN baselines USING (store_num, upc) WHERE is_promo = 1 GROUP BY ALL"""

POST_PROMO_DIP = f"""
WITH {FEATURES},
plain AS (
    SELECT store_num, upc, units, (
        SELECT min(greatest((week.week_end_date - week_end_date + 3) // 7, 1))::INT FROM features
        WHERE store_num = week.store_num AND upc = week.upc AND week_end_date < week.week_end_date AND is_promo = 1
    ) AS weeks_after
    FROM features AS week WHERE is_promo = 0),
baselines AS (
    SELECT store_num, upc, avg(units) AS baseline FROM plain WHERE weeks_after IS NULL OR weeks_after > 4 GROUP BY ALL)
SELECT upc, weeks_after, count(*) AS n_rows, {_LIFT}
FROM plain JOIN baselines USING (store_num, upc) WHERE weeks_after <= 4 GROUP BY ALL"""

PROMO_CANNIBALISATION = f"""
WITH {FRAME},
plain AS (
    SELECT store_num, upc, units, EXISTS (
        FROM frame WHERE is_promo = 1
            AND store_num = own.store_num AND week_end_date = own.week_end_date AND category = own.category
    ) AS contested
    FROM frame AS own WHERE is_promo = 0 AND category IS NOT NULL),
baselines AS (SELECT store_num, upc, avg(units) AS baseline FROM plain WHERE NOT contested GROUP BY ALL)
SELECT upc, count(*) AS n_rows, {_LIFT} FROM plain JOIN baselines USING (store_num, upc) WHERE contested GROUP BY ALL"""

PRICE_ELASTICITY = f"""
WITH {PANEL},
centred AS (
    SELECT store_num, upc, ln(price) - avg(ln(price)) OVER series AS x,
        ln(1e0 + units) - avg(ln(1e0 + units)) OVER series AS y, count(DISTINCT price) OVER series AS prices
    FROM panel WHERE price > 0 AND feature = 0 AND display = 0
    WINDOW series AS (PARTITION BY store_num, upc))
SELECT upc, count(*) AS n_rows, count(DISTINCT store_num) AS stores,
    CASE WHEN max(prices) > 1 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY ALL"""

_SWEEPS = ",".join(
    f"""
stores_{iteration} AS (
    SELECT store_num, count(*) AS history_rows, avg(y - effect) AS effect
    FROM centred JOIN products_{iteration - 1} USING (upc) GROUP BY ALL),
products_{iteration} AS (
    SELECT upc, count(*) AS history_rows, avg(y - effect) AS effect
    FROM centred JOIN stores_{iteration} USING (store_num) GROUP BY ALL)"""
    for iteration in range(1, 11)
)

STORE_PRODUCT_EFFECTS = f"""
WITH {FEATURES},
centred AS MATERIALIZED (
    SELECT store_num, upc, ln(1e0 + units) - avg(ln(1e0 + units)) OVER () AS y FROM features WHERE side = 'history'),
products_0 AS (SELECT DISTINCT upc, 0e0 AS effect FROM centred), {_SWEEPS}
SELECT 'store' AS kind, store_num AS id, history_rows, effect FROM stores_10
UNION ALL SELECT 'product', * FROM products_10"""

# Row-level values summarised by the approximate quantile and bootstrap queries.
PAST_DISCOUNTS = f"""
WITH {PANEL}
SELECT upc, least((base_price - price) / base_price, 1) AS discount
FROM panel WHERE base_price > 0 AND price < base_price"""

TRAILING_MEAN_ERRORS = f"""
WITH {FEATURES}
SELECT week_end_date, {ERRORS} FROM (SELECT *, units_roll_4 AS units_pred FROM holdout)
GROUP BY week_end_date, store_num, upc"""
