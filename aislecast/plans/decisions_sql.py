"""DuckDB reference SQL for the decision queries."""

from aislecast.plans.accuracy_sql import FORMULA_HOLDOUT_METRICS
from aislecast.plans.inputs_sql import (
    FEATURES,
    KEY,
    MERGED,
    PANEL,
    PATTERN,
    PRODUCTS,
    STORES,
    formula_units,
)

ACTION = f"price_rec, discount_rec, price_mult, {PATTERN}, is_promo, units_pred, revenue_pred, score_penalised"
DEFAULT_SETTINGS = """[1.0e0, 0.95e0, 0.90e0, 0.85e0] AS price_multipliers, 0.30e0 AS max_discount_pct,
    25 AS promo_combo_cap, 75e0 AS lambda_discount, 25e0 AS lambda_promo"""

PATTERNS = f"""{FEATURES},
patterns AS (
    SELECT {PATTERN}, count(*) AS n, (row_number() OVER (ORDER BY n DESC, {PATTERN}))::INT AS pattern_rank
    FROM features WHERE side = 'history' GROUP BY {PATTERN})"""

_IS_ELIGIBLE_PATTERN = f"""(pattern_rank <= promo_combo_cap
    OR pattern_rank = (SELECT min(pattern_rank) FROM patterns WHERE greatest({PATTERN}) = 1))"""
_RATES = """count(*) AS decisions, avg((is_promo > 0)::INT) AS promo_rate,
    avg((round_even(discount_rec * 100, 0) = 0)::INT) AS full_price_share"""
_BUCKET = "(round_even(discount_rec * 100, 0)::INT / 100)::VARCHAR"
_SAMPLE = f"SELECT * FROM holdout ORDER BY md5(concat_ws('|', 42, {KEY})) LIMIT 200"


def allowed_prices(contexts_table: str) -> str:
    """Build SQL for the candidate prices within the discount cap. The input must include the settings as columns."""
    return f"""
    SELECT *, base_price * price_mult AS price_rec,
        CASE WHEN base_price > 0 THEN (base_price - price_rec) / base_price ELSE 0 END AS discount_rec
    FROM (SELECT *, unnest(price_multipliers) AS price_mult, generate_subscripts(price_multipliers, 1)::INT AS mult_rank
        FROM {contexts_table})
    WHERE discount_rec <= max_discount_pct"""


def scored_candidates(contexts_table: str) -> str:
    """Build SQL that scores every combination of allowed price and eligible pattern with the formula."""
    return f"""
    SELECT *, greatest({PATTERN}) AS is_promo, {formula_units("discount_rec")} AS units_pred,
        units_pred * price_rec AS revenue_pred,
        revenue_pred - lambda_discount * discount_rec - lambda_promo * is_promo AS score_penalised
    FROM ({allowed_prices(contexts_table)}) JOIN patterns ON {_IS_ELIGIBLE_PATTERN}"""


def best_candidates(
    scored_table: str, objective: str, partition_cols: str = KEY
) -> str:
    """Build SQL that selects the candidate with the highest objective value for each context."""
    return f"""
    SELECT * FROM {scored_table} QUALIFY row_number() OVER (
        PARTITION BY {partition_cols} ORDER BY {objective} DESC NULLS LAST, mult_rank, pattern_rank) = 1"""


def _decisions_cte(partition_cols: str) -> str:
    return f"""decisions AS (
    SELECT 'revenue_only' AS policy, * FROM ({best_candidates("scored", "revenue_pred", partition_cols)})
    UNION ALL SELECT 'penalised', * FROM ({best_candidates("scored", "score_penalised", partition_cols)}))"""


_DEFAULT_DECISION_CTES = f"""{PATTERNS},
contexts AS (SELECT {KEY}, base_price, units_roll_4, {DEFAULT_SETTINGS} FROM holdout),
scored AS ({scored_candidates("contexts")}), {_decisions_cte(KEY)}"""

_RECOMMENDATION_CTES = f"""{_DEFAULT_DECISION_CTES}, {STORES},
recommendations AS (
    SELECT policy, {KEY}, seg_value_name AS seg, address_state_prov_code AS state, {ACTION}
    FROM decisions LEFT JOIN stores ON store_num = store_id)"""

_SCENARIO_CTES = f"""{PATTERNS},
settings AS (
    SELECT config_id, coalesce(price_multipliers, [1.0e0, 0.95e0, 0.90e0, 0.85e0]) AS price_multipliers,
        CASE WHEN isfinite(max_discount_pct) THEN max_discount_pct ELSE 0.30e0 END AS max_discount_pct,
        coalesce(promo_combo_cap, 25) AS promo_combo_cap,
        CASE WHEN isfinite(lambda_discount) THEN lambda_discount ELSE 0 END AS lambda_discount,
        CASE WHEN isfinite(lambda_promo) THEN lambda_promo ELSE 0 END AS lambda_promo
    FROM policy_configs),
configs AS (
    SELECT *, len(price_multipliers) > 0
        AND len(price_multipliers) = len([mult FOR mult IN price_multipliers IF isfinite(mult)]) AS valid
    FROM settings),
offered AS (SELECT * FROM configs JOIN patterns ON {_IS_ELIGIBLE_PATTERN}),
contexts AS (SELECT configs.*, {KEY}, base_price, units_roll_4 FROM holdout JOIN configs ON valid),
prices AS ({allowed_prices("contexts")}),
scored AS ({scored_candidates("contexts")}), {_decisions_cte(f"config_id, {KEY}")}"""

PROMO_PATTERN_COUNTS = f"WITH {PATTERNS} SELECT * FROM patterns"

SAMPLED_CONTEXTS = f"""
WITH {FEATURES} SELECT {KEY}, units, price, base_price, feature, display, tpr_only FROM ({_SAMPLE})"""

SCORED_CANDIDATES = (
    f"WITH {_DEFAULT_DECISION_CTES} SELECT {KEY}, pattern_rank, {ACTION} FROM scored"
)

FORMULA_RECOMMENDATIONS = f"WITH {_RECOMMENDATION_CTES} SELECT * FROM recommendations"

NAMED_RECOMMENDATIONS = f"""
WITH {_RECOMMENDATION_CTES}, {PRODUCTS}
SELECT recommendations.*, store_name, description
FROM recommendations LEFT JOIN stores ON store_num = store_id LEFT JOIN products USING (upc)"""

POLICY_REPORT = f"""
WITH {_DEFAULT_DECISION_CTES},
bucketed AS (SELECT policy, {_BUCKET} AS bucket FROM decisions)
SELECT 'metrics' AS report, 'all' AS policy, unnest(['mae', 'smape']) AS item, unnest([mae, smape]) AS figure
FROM ({FORMULA_HOLDOUT_METRICS})
UNION ALL SELECT 'promo_rate', policy, 'all', avg(is_promo) FROM decisions GROUP BY policy
UNION ALL SELECT 'discount_share', policy, item, avg((bucket = item)::INT)
FROM (SELECT *, unnest((SELECT list(DISTINCT bucket) FROM bucketed)) AS item FROM bucketed) GROUP BY policy, item"""

POLICY_RATES = f"""
WITH {_RECOMMENDATION_CTES}
SELECT policy, breakdown, member, {_RATES}
FROM (SELECT *, unnest(['all', 'seg', 'state']) AS breakdown, unnest([NULL, seg, state]) AS member FROM recommendations)
GROUP BY ALL"""

SAMPLED_POLICY_RATES = f"""
WITH {_DEFAULT_DECISION_CTES} SELECT policy, {_RATES} FROM decisions SEMI JOIN ({_SAMPLE}) USING ({KEY}) GROUP BY ALL"""

DISCOUNT_DISTRIBUTIONS = f"""
WITH {_DEFAULT_DECISION_CTES},
discounts AS (
    SELECT policy, discount_rec FROM decisions
    UNION ALL SELECT 'observed', discount_pct FROM holdout WHERE discount_pct IS NOT NULL),
shares AS (
    SELECT policy, {_BUCKET} AS discount_bucket, count(*) / sum(count(*)) OVER (PARTITION BY policy) AS share
    FROM discounts GROUP BY policy, discount_bucket)
SELECT discount_bucket, (row_number() OVER (ORDER BY discount_bucket))::INT AS row_no,
    coalesce(max(share) FILTER (policy = 'revenue_only'), 0) AS revenue_only,
    coalesce(max(share) FILTER (policy = 'penalised'), 0) AS penalised,
    coalesce(max(share) FILTER (policy = 'observed'), 0) AS observed
FROM shares GROUP BY discount_bucket"""

POLICY_DISAGREEMENT = f"""
WITH {_DEFAULT_DECISION_CTES}
SELECT greedy.price_mult AS revenue_mult, greedy.is_promo AS revenue_promo,
    careful.price_mult AS penalised_mult, careful.is_promo AS penalised_promo,
    count(*) AS contexts, sum(coalesce(greedy.revenue_pred - careful.revenue_pred, 0)) AS revenue_given_up
FROM decisions AS greedy JOIN decisions AS careful USING ({KEY})
WHERE greedy.policy = 'revenue_only' AND careful.policy = 'penalised' GROUP BY ALL"""

RECOMMENDATION_GAIN = f"""
WITH {_DEFAULT_DECISION_CTES}, {PRODUCTS},
observed AS (
    SELECT {KEY}, is_promo AS was_promo, price * {formula_units("discount_pct")} AS unchanged, price * units AS actual
    FROM holdout WHERE price > 0 AND base_price > 0)
SELECT policy, category, count(*) AS decisions, count(*) FILTER (is_promo != was_promo) AS promo_switches,
    sum(revenue_pred) AS revenue_recommended, sum(unchanged) AS revenue_unchanged, sum(actual) AS revenue_actual
FROM decisions JOIN observed USING ({KEY}) LEFT JOIN products USING (upc) GROUP BY ALL"""

ACTION_PRECEDENTS = f"""
WITH {_DEFAULT_DECISION_CTES},
chosen AS (
    SELECT policy, upc, {PATTERN}, 5 * round_even(discount_rec * 20, 0)::INT AS discount_points, count(*) AS decisions
    FROM decisions WHERE base_price > 0 GROUP BY ALL),
observed AS (
    SELECT upc, {PATTERN}, 5 * round_even(discount_pct * 20, 0)::INT AS discount_points, week_end_date
    FROM features WHERE side = 'history' AND base_price > 0)
SELECT chosen.*, count(week_end_date) AS history_rows, max(week_end_date) AS last_seen
FROM chosen LEFT JOIN observed USING (upc, {PATTERN}, discount_points) GROUP BY ALL"""

PROMO_ACTION_SETS = f"""
WITH {_SCENARIO_CTES} SELECT config_id, pattern_rank, {PATTERN}, pattern_rank > promo_combo_cap AS forced FROM offered"""

ALLOWED_PRICES = f"""
WITH {_SCENARIO_CTES} SELECT config_id, {KEY}, mult_rank, price_mult, price_rec, discount_rec FROM prices"""

CANDIDATE_COUNTS = f"""
WITH {_SCENARIO_CTES}
SELECT config_id, 'ok' AS status, (SELECT count(*) FROM holdout) AS contexts, len(price_multipliers) AS multipliers,
    (SELECT count(*) FROM offered WHERE config_id = configs.config_id) AS patterns,
    (SELECT count(*) FROM scored WHERE config_id = configs.config_id) AS candidates,
    (SELECT count(*) FROM decisions WHERE config_id = configs.config_id) AS recommendations
FROM configs WHERE valid
UNION ALL BY NAME SELECT config_id, 'invalid' AS status FROM configs WHERE NOT valid"""

POLICY_SCENARIOS = f"""
WITH {_SCENARIO_CTES}
SELECT config_id, policy, {_RATES}, avg(price_mult) AS mean_price_mult, sum(revenue_pred) AS revenue_pred
FROM decisions GROUP BY ALL"""

PROMO_SLOTS = f"""
WITH {_DEFAULT_DECISION_CTES},
promoted AS ({best_candidates("(FROM scored WHERE is_promo = 1)", "revenue_pred")}),
plain AS (SELECT {KEY}, max(revenue_pred) AS plain_revenue FROM scored WHERE is_promo = 0 GROUP BY ALL),
bids AS (SELECT *, revenue_pred - plain_revenue AS gain FROM promoted JOIN plain USING ({KEY}))
SELECT week_end_date, store_num,
    (row_number() OVER (PARTITION BY week_end_date, store_num ORDER BY gain DESC, upc))::INT AS slot,
    upc, price_mult, {PATTERN}, revenue_pred, gain
FROM bids WHERE gain > 0 QUALIFY slot <= 2"""


def _promo_counts_at_penalty(penalties_table: str) -> str:
    """Build SQL that counts contexts and promotions per week, using the week's ``tried`` column as the penalty."""
    objective = "revenue_pred - 75 * discount_rec - tried * is_promo"
    best_candidates_sql = best_candidates(
        f"scored JOIN {penalties_table} USING (week_end_date)", objective
    )
    return f"""SELECT week_end_date, low, high, tried, count(*) AS contexts, count(*) FILTER (is_promo = 1) AS promoted
    FROM ({best_candidates_sql}) GROUP BY ALL"""


# Binary search for each week's penalty from 0 to 100,001; the upper bound is a sentinel for "no penalty is sufficient".
_BISECTION = ",".join(
    f"""
bounds_{step} AS (
    SELECT week_end_date, if(promoted * 10 <= contexts, low, least(tried + 1, high)) AS low,
        if(promoted * 10 <= contexts, tried, high) AS high
    FROM ({_promo_counts_at_penalty(f"(SELECT *, (low + high) // 2 AS tried FROM bounds_{step - 1})")}))"""
    for step in range(1, 18)
)

CALIBRATED_PROMO_PENALTIES = f"""
WITH {_DEFAULT_DECISION_CTES},
bounds_0 AS (SELECT DISTINCT week_end_date, 0 AS low, 100001 AS high FROM holdout), {_BISECTION}
SELECT week_end_date, contexts, if(tried <= 100000, tried, NULL) AS lambda_promo,
    if(tried <= 100000, promoted, NULL) AS promoted
FROM ({_promo_counts_at_penalty("(SELECT *, low AS tried FROM bounds_17)")})"""

_PLAN_STEPS = ",".join(
    f"""
week_{step} AS (
    SELECT week_end_date + 7 AS week_end_date, store_num, upc, base_price, sold AS sold_before, {step} AS step,
        list_reduce(sold[-4:], lambda total, units: total + units) / len(sold[-4:]) AS units_roll_4,
        {DEFAULT_SETTINGS}
    FROM plan_{step - 1}),
plan_{step} AS MATERIALIZED (
    SELECT *, list_append(sold_before, units_pred) AS sold
    FROM ({best_candidates("(" + scored_candidates(f"week_{step}") + ")", "score_penalised")}))"""
    for step in range(1, 9)
)

EIGHT_WEEK_PLAN = f"""
WITH {PATTERNS},
plan_0 AS (
    SELECT max(week_end_date) AS week_end_date, store_num, upc, last(base_price ORDER BY week_end_date) AS base_price,
        list(units::DOUBLE ORDER BY week_end_date) AS sold
    FROM panel GROUP BY ALL HAVING max(week_end_date) = (SELECT max(week_end_date) FROM panel)), {_PLAN_STEPS}
SELECT {KEY}, step, units_roll_4, {ACTION}
FROM ({" UNION ALL ".join(f"FROM plan_{step}" for step in range(1, 9))})"""

MARGIN_RECOMMENDATIONS = f"""
WITH {_DEFAULT_DECISION_CTES},
costs AS (
    SELECT upc, week_end_date, arg_max(unit_cost, src_row) AS unit_cost FROM unit_costs
    WHERE week_end_date IS NOT NULL AND isfinite(unit_cost) AND unit_cost > 0 GROUP BY ALL),
margins AS (
    SELECT *, units_pred * (price_rec - unit_cost) AS margin_pred, margin_pred - lambda_promo * is_promo AS score_margin
    FROM scored ASOF LEFT JOIN costs USING (upc, week_end_date))
SELECT policy, {KEY}, price_rec, discount_rec, price_mult, {PATTERN}, is_promo, units_pred, revenue_pred,
    unit_cost, margin_pred, score_margin
FROM (SELECT 'margin_only' AS policy, * FROM ({best_candidates("margins", "margin_pred")})
    UNION ALL SELECT 'margin_penalised', * FROM ({best_candidates("margins", "score_margin")}))"""

PLAN_OUTCOMES = f"""
WITH {PANEL}, {MERGED}
SELECT week_end_date, store_num,
    CASE WHEN week_end_date > (SELECT max(week_end_date) FROM merged) THEN 'pending'
        WHEN origin IS NULL THEN 'no_sales_row'
        WHEN coalesce(price, 0) <= 0 OR coalesce(price_rec, 0) <= 0 THEN 'unpriced'
        WHEN feature <> promo_feature OR display <> promo_display OR tpr_only <> promo_tpr_only THEN 'other_promo'
        WHEN abs(price - price_rec) > 0.025e0 * price_rec THEN 'other_price'
        ELSE 'followed' END AS status,
    count(*) AS decisions, sum(units_pred) AS units_pred, sum(revenue_pred) AS revenue_pred,
    sum(units)::BIGINT AS units_actual, sum(units * price) AS revenue_actual
FROM ({EIGHT_WEEK_PLAN}) LEFT JOIN merged USING ({KEY}) GROUP BY 1, 2, 3"""
