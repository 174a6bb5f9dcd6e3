"""Shared DuckDB SQL fragments: column lists, expressions and CTEs for use in a WITH clause.

The definitions favour clarity over performance because they serve as an independent reference for validating the
Spark plans.
"""

KEY = "week_end_date, store_num, upc"
TRANSACTION = (
    f"{KEY}, units, visits, hhs, spend, price, base_price, feature, display, tpr_only"
)
PATTERN = "promo_feature, promo_display, promo_tpr_only"
HISTORY = "units_lag_1, units_lag_4, units_roll_4, price_lag_1, discount_lag_1, visits_lag_1, hhs_lag_1"
VALID = "week_end_date IS NOT NULL AND units >= 0 AND feature IN (0, 1) AND display IN (0, 1) AND tpr_only IN (0, 1)"
FINITE_MONEY = """* REPLACE (
    CASE WHEN isfinite(spend) THEN spend END AS spend,
    CASE WHEN isfinite(price) THEN price END AS price,
    CASE WHEN isfinite(base_price) THEN base_price END AS base_price)"""
DISCOUNT = """CASE WHEN base_price > 0 AND price IS NULL THEN NULL
    WHEN base_price > 0 THEN least(greatest((base_price - price) / base_price, -1), 1) ELSE 0 END"""
CALENDAR = """year(week_end_date)::SMALLINT AS year, weekofyear(week_end_date)::SMALLINT AS weekofyear,
    month(week_end_date)::TINYINT AS month"""
IS_PROMO = (
    "(CASE WHEN feature = 1 OR display = 1 OR tpr_only = 1 THEN 1 ELSE 0 END)::TINYINT"
)
QUALITY_RATIOS = """CASE WHEN visits > 0 THEN units / visits ELSE 0 END AS units_per_visit,
    CASE WHEN hhs > 0 THEN visits / hhs ELSE 0 END AS visits_per_hh"""
ERRORS = """avg(abs(units_pred - units)) AS mae,
    avg(2 * abs(units_pred - units) / (units + units_pred + 1e-6)) AS smape"""

# The seven lag and rolling features. Requires a window named "series".
LAGS = f"""coalesce(lag(units, 1) OVER series, 0)::DOUBLE AS units_lag_1,
    coalesce(lag(units, 4) OVER series, 0)::DOUBLE AS units_lag_4,
    coalesce(avg(units) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS units_roll_4,
    coalesce(lag(price) OVER series, 0) AS price_lag_1,
    coalesce(lag({DISCOUNT}) OVER series, 0) AS discount_lag_1,
    coalesce(lag(visits) OVER series, 0)::DOUBLE AS visits_lag_1,
    coalesce(lag(hhs) OVER series, 0)::DOUBLE AS hhs_lag_1"""
SERIES_WINDOW = "WINDOW series AS (PARTITION BY store_num, upc ORDER BY week_end_date)"

STORES = """stores AS (
    SELECT src_row, store_id, store_name, address_state_prov_code, msa_code,
        CASE WHEN count(DISTINCT seg_value_name) OVER store > 1 THEN 'AMBIGUOUS' ELSE seg_value_name END
            AS seg_value_name,
        count(*) OVER store AS listings
    FROM store_lookup WHERE store_id IS NOT NULL
    WINDOW store AS (PARTITION BY store_id)
    QUALIFY src_row = min(src_row) OVER store)"""

PRODUCTS = """products AS (
    SELECT * EXCLUDE (src_row) FROM product_lookup WHERE upc IS NOT NULL
    QUALIFY src_row = min(src_row) OVER (PARTITION BY upc))"""

PANEL = f"""panel AS (
    SELECT {FINITE_MONEY} FROM weekly_tx WHERE {VALID}
    QUALIFY src_row = max(src_row) OVER (PARTITION BY {KEY}))"""

FEED_WINNERS = f"""winners AS (
    SELECT {FINITE_MONEY}, count(DISTINCT feed_id) OVER (PARTITION BY {KEY}) AS versions
    FROM tx_feed WHERE {VALID}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY feed_id DESC) = 1)"""

# Requires a preceding CTE named "panel".
MERGED = f"""{FEED_WINNERS},
merged AS (
    SELECT {TRANSACTION}, 'kept' AS origin, NULL::BIGINT AS feed_id FROM panel ANTI JOIN winners USING ({KEY})
    UNION ALL SELECT {TRANSACTION}, 'updated', feed_id FROM winners SEMI JOIN panel USING ({KEY})
    UNION ALL SELECT {TRANSACTION}, 'inserted', feed_id FROM winners ANTI JOIN panel USING ({KEY}))"""

FEATURES = f"""{PANEL},
dated AS (
    SELECT *, week_end_date - DATE '1970-01-01' AS day,
        (SELECT quantile_cont(week_end_date - DATE '1970-01-01', 0.8e0) FROM panel) AS cut_day
    FROM panel),
features AS (
    SELECT {TRANSACTION}, {CALENDAR}, {DISCOUNT} AS discount_pct, {IS_PROMO} AS is_promo,
        feature::TINYINT AS promo_feature, display::TINYINT AS promo_display, tpr_only::TINYINT AS promo_tpr_only,
        {LAGS}, {QUALITY_RATIOS}, cut_day, CASE WHEN day <= cut_day THEN 'history' ELSE 'holdout' END AS side
    FROM dated {SERIES_WINDOW}),
holdout AS (SELECT * FROM features WHERE side = 'holdout')"""

FRAME = f"""{FEATURES}, {STORES}, {PRODUCTS},
frame AS (SELECT * FROM features LEFT JOIN stores ON store_num = store_id LEFT JOIN products USING (upc))"""


def formula_units(discount_expr: str) -> str:
    """Return the SQL expression for the formula scorer's predicted units at the given discount."""
    lift = f"1 + 2 * {discount_expr} + 0.10e0 * promo_feature + 0.06e0 * promo_display + 0.02e0 * promo_tpr_only"
    return f"greatest((1 + units_roll_4) * ({lift}), 0)"
