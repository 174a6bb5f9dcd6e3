"""DuckDB SQL definitions of the data quality checks."""

from aislecast.plans.inputs_sql import (
    FINITE_MONEY,
    KEY,
    PANEL,
    QUALITY_RATIOS,
    SERIES_WINDOW,
)

CONTROL_TOTALS = """
SELECT count(*) AS tx_rows,
    (SELECT count(DISTINCT store_id) FROM store_lookup) AS stores,
    (SELECT count(DISTINCT upc) FROM product_lookup) AS products,
    count(DISTINCT store_num) AS tx_stores, count(DISTINCT upc) AS tx_products,
    count(DISTINCT (store_num, upc)) AS tx_series,
    min(week_end_date) AS first_week, max(week_end_date) AS last_week
FROM weekly_tx"""

DUPLICATE_KEYS = f"""
SELECT {KEY}, count(*) AS copies,
    count(DISTINCT (units, visits, hhs, spend, price, base_price, feature, display, tpr_only)) AS versions,
    min(src_row) AS first_src_row, max(src_row) AS last_src_row
FROM (SELECT {FINITE_MONEY} FROM weekly_tx) WHERE week_end_date IS NOT NULL
GROUP BY ALL HAVING copies > 1"""

CONFLICTING_LABELS = """
WITH listed AS (
    SELECT 'store' AS kind, store_id AS id,
        unnest(['seg_value_name', 'address_state_prov_code', 'msa_code']) AS attribute,
        unnest([seg_value_name, address_state_prov_code, msa_code::VARCHAR]) AS label
    FROM store_lookup
    UNION ALL
    SELECT 'product', upc, unnest(['category', 'sub_category', 'manufacturer', 'product_size']),
        unnest([category, sub_category, manufacturer, product_size])
    FROM product_lookup)
SELECT kind, id, attribute, count(DISTINCT label) AS n_labels, list_sort(list(DISTINCT label)) AS labels
FROM listed WHERE id IS NOT NULL AND label IS NOT NULL
GROUP BY ALL HAVING n_labels > 1"""

UNMATCHED_KEYS = """
WITH ids AS (
    SELECT 'store' AS kind, store_num AS id, true AS sold FROM weekly_tx
    UNION ALL SELECT 'store', store_id, false FROM store_lookup
    UNION ALL SELECT 'product', upc, true FROM weekly_tx
    UNION ALL SELECT 'product', upc, false FROM product_lookup)
SELECT kind, id, CASE WHEN bool_or(sold) THEN 'unlisted' ELSE 'unsold' END AS problem,
    count(*) FILTER (sold) AS tx_rows, count(*) FILTER (NOT sold) AS lookup_rows
FROM ids WHERE id IS NOT NULL
GROUP BY kind, id HAVING count(DISTINCT sold) = 1"""

SERIES_COVERAGE = f"""
WITH {PANEL},
steps AS (SELECT {KEY}, week_end_date - lag(week_end_date) OVER series AS step FROM panel {SERIES_WINDOW}),
runs AS (SELECT *, count(*) FILTER (step > 7) OVER series AS run FROM steps {SERIES_WINDOW}),
sized AS (SELECT *, count(*) OVER (PARTITION BY store_num, upc, run) AS run_rows FROM runs)
SELECT store_num, upc, count(*) AS n_rows, min(week_end_date) AS first_week, max(week_end_date) AS last_week,
    max(run) AS gaps, max(step)::INT AS longest_step, max(run_rows) AS longest_run
FROM sized GROUP BY ALL"""

STORE_QUALITY_RATIOS = f"""
WITH {PANEL}
SELECT store_num, count(*) AS n_rows, avg(units_per_visit) AS mean_units_per_visit,
    avg(visits_per_hh) AS mean_visits_per_hh,
    count(*) FILTER (coalesce(visits, 0) <= 0 OR coalesce(hhs, 0) <= 0) AS no_divisor,
    count(*) FILTER (visits > units) AS visits_over_units, count(*) FILTER (hhs > visits) AS hhs_over_visits
FROM (SELECT *, {QUALITY_RATIOS} FROM panel) GROUP BY ALL"""

SUSPECT_PRICES = f"""
WITH {PANEL},
usual AS (SELECT store_num, upc, median(base_price) AS usual_price FROM panel WHERE base_price > 0 GROUP BY ALL),
amounts AS (
    SELECT {KEY}, unnest(['price', 'base_price']) AS price_column, unnest([price, base_price]) AS amount FROM panel)
SELECT *, CASE
    WHEN amount <= 0 THEN 'not_positive'
    WHEN amount > 3 * usual_price THEN 'too_high'
    WHEN 3 * amount < usual_price THEN 'too_low'
END AS problem
FROM amounts LEFT JOIN usual USING (store_num, upc) WHERE problem IS NOT NULL"""

# Exact reference counts for the estimates from approx_weekly_coverage.
EXACT_WEEKLY_COVERAGE = """
SELECT week_end_date, count(*) AS n_rows, count(DISTINCT store_num) AS stores, count(DISTINCT upc) AS products,
    (SELECT count(DISTINCT store_num) FROM weekly_tx WHERE week_end_date <= week.week_end_date) AS stores_so_far,
    (SELECT count(DISTINCT (store_num, upc)) FROM weekly_tx WHERE week_end_date <= week.week_end_date) AS series_so_far
FROM weekly_tx AS week WHERE week_end_date IS NOT NULL GROUP BY week_end_date"""
