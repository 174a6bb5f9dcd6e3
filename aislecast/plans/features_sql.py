"""DuckDB SQL definitions of the feature queries."""

from aislecast.plans.inputs_sql import (
    CALENDAR,
    DISCOUNT,
    FEATURES,
    FINITE_MONEY,
    FRAME,
    HISTORY,
    IS_PROMO,
    KEY,
    LAGS,
    MERGED,
    PANEL,
    PATTERN,
    QUALITY_RATIOS,
    SERIES_WINDOW,
    TRANSACTION,
    VALID,
)
from aislecast.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS

_NUMERIC_VALUES = "[" + ", ".join(f"{name}::DOUBLE" for name in NUMERIC_INPUTS) + "]"

_CATEGORIES = f"""{FRAME},
categories AS (
    SELECT {KEY}, side, units, unnest(range(9)) AS place, unnest({list(CATEGORICAL_INPUTS)}) AS input_name,
        unnest([{", ".join(f"{name}::VARCHAR" for name in CATEGORICAL_INPUTS)}]) AS input_value
    FROM frame),
vocabulary AS (
    SELECT row_number() OVER (ORDER BY place,
            CASE WHEN input_name IN ('store_num', 'upc', 'msa_code') THEN input_value::BIGINT END NULLS LAST,
            input_value NULLS LAST) - 1 AS slot,
        input_name, input_value, count(*) AS history_rows
    FROM categories WHERE side = 'history' GROUP BY place, input_name, input_value)"""

FEATURE_FRAME = f"""
WITH {FRAME}
SELECT {TRANSACTION}, store_id, store_name, address_state_prov_code, msa_code, seg_value_name,
    description, manufacturer, category, sub_category, product_size,
    year, weekofyear, month, discount_pct, is_promo, {PATTERN}, {HISTORY}, units_per_visit, visits_per_hh
FROM frame"""

REFRESHED_FEATURES = f"""
WITH {FEATURES}, {MERGED},
rebuilt AS (SELECT {KEY}, origin, units, {LAGS} FROM merged {SERIES_WINDOW})
SELECT {KEY}, CASE WHEN origin = 'kept' THEN 'shifted' ELSE origin END AS reason, units, {HISTORY}
FROM rebuilt LEFT JOIN (SELECT {KEY}, [{HISTORY}] AS earlier FROM features) USING ({KEY})
WHERE origin != 'kept' OR earlier != [{HISTORY}]"""

ROW_FEATURES = f"""
SELECT src_row, {CALENDAR}, {DISCOUNT} AS discount_pct, {IS_PROMO} AS is_promo, {QUALITY_RATIOS},
    CASE WHEN units >= 0 THEN ln(1e0 + units) END AS log_units
FROM (SELECT {FINITE_MONEY} FROM weekly_tx)"""

UNCHECKED_HISTORY = f"""
SELECT src_row, {KEY}, {LAGS} FROM (SELECT {FINITE_MONEY} FROM weekly_tx)
WINDOW series AS (PARTITION BY store_num, upc ORDER BY week_end_date NULLS LAST, src_row)"""

HISTORY_AS_KNOWN = f"""
WITH valid AS (SELECT * FROM weekly_tx WHERE {VALID}),
weeks AS (SELECT DISTINCT {KEY} FROM valid),
known AS (
    SELECT weeks.*, past.week_end_date AS past_week, arg_max(units, src_row) AS units
    FROM weeks JOIN valid AS past USING (store_num, upc)
    WHERE past.week_end_date < weeks.week_end_date AND past.loaded_at < weeks.week_end_date::TIMESTAMP
    GROUP BY ALL),
pasts AS (SELECT {KEY}, list(units ORDER BY past_week DESC) AS newest_first FROM known GROUP BY ALL)
SELECT {KEY}, coalesce(len(newest_first), 0) AS known_weeks,
    coalesce(newest_first[1], 0)::DOUBLE AS units_lag_1, coalesce(newest_first[4], 0)::DOUBLE AS units_lag_4,
    coalesce(list_avg(newest_first[:4]), 0) AS units_roll_4
FROM weeks LEFT JOIN pasts USING ({KEY})"""

NEXT_WEEK_CONTEXTS = f"""
WITH {PANEL},
extended AS (
    SELECT * FROM panel
    UNION ALL BY NAME
    SELECT week_end_date + 7 AS week_end_date, store_num, upc, base_price, true AS coming
    FROM panel WHERE panel.week_end_date = (SELECT max(week_end_date) FROM panel))
SELECT {KEY}, {CALENDAR}, base_price, {LAGS} FROM extended {SERIES_WINDOW} QUALIFY coming"""

TIME_SPLIT = f"WITH {FEATURES} SELECT {KEY}, side, cut_day FROM features"

CATEGORY_VOCABULARY = f"WITH {_CATEGORIES} SELECT * FROM vocabulary"

ASSEMBLED_FEATURES = f"""
WITH {_CATEGORIES},
slots AS (
    SELECT {KEY}, list(slot ORDER BY slot) AS hot_slots
    FROM categories JOIN vocabulary ON categories.input_name = vocabulary.input_name
        AND categories.input_value IS NOT DISTINCT FROM vocabulary.input_value
    GROUP BY ALL)
SELECT {KEY}, side, ln(1e0 + units) AS label, coalesce(hot_slots, []) AS hot_slots,
    {_NUMERIC_VALUES} AS numeric_inputs, (SELECT count(*) FROM vocabulary) + 17 AS width
FROM frame LEFT JOIN slots USING ({KEY})"""

UNSEEN_CATEGORIES = f"""
WITH {_CATEGORIES}
SELECT input_name, input_value, count(*) AS holdout_rows, sum(units)::BIGINT AS units_sold,
    min(week_end_date) AS first_week
FROM categories GROUP BY ALL HAVING bool_and(side = 'holdout')"""

FEATURE_DRIFT = f"""
WITH {FEATURES},
inputs AS (SELECT side, unnest({list(NUMERIC_INPUTS)}) AS input_name, unnest({_NUMERIC_VALUES}) AS value FROM features)
SELECT input_name, side, count(*) AS n_rows, count(*) - count(value) AS null_rows, avg(value) AS mean_value,
    stddev_pop(value) AS sd_value, min(value) AS min_value, max(value) AS max_value
FROM inputs GROUP BY ALL"""
