"""Test analysis and planning operators on small synthetic datasets against hand-calculated results."""

import math
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from aislecast import PolicySettings
from aislecast.operators import planning, response
from aislecast.operators.actions import ActionSpace
from aislecast.operators.decisions import select_best_actions
from aislecast.operators.features import following_week_contexts, add_panel_features
from aislecast.operators.history import build_point_in_time_history
from aislecast.operators.patterns import Pattern
from aislecast.operators.quality import find_price_outliers
from aislecast.operators.reports import count_historical_support
from aislecast.schemas import INPUT_TABLES
from tests.support import (
    add_row_numbers,
    make_product_listings_df,
    make_sale,
    table,
    transactions,
    values,
    week,
)

PATTERNS = [Pattern(1, 0, 0, 0), Pattern(2, 1, 0, 0)]


def make_scorer(expression):
    return lambda df: df.withColumn("units_pred", F.expr(expression).cast("double"))


def test_flags_prices_beyond_factor_of_three_from_median_base_price(spark):
    prices = [(6.0, 2.0), (0.5, 2.0), (2.0, 20.0), (0.0, 2.0), (None, -2.0)]
    panel_df = transactions(
        spark,
        [
            make_sale(i, price=price, base_price=base_price)
            for i, (price, base_price) in enumerate(prices)
        ],
    )
    assert values(find_price_outliers(panel_df).drop("store_num", "upc")) == [
        (week(1), "price", 0.5, 2.0, "too_low"),
        (week(2), "base_price", 20.0, 2.0, "too_high"),
        (week(3), "price", 0.0, 2.0, "not_positive"),
        (week(4), "base_price", -2.0, 2.0, "not_positive"),
    ]


def test_post_promo_dip_uses_other_non_promo_weeks_as_baseline(spark):
    units_by_week = {0: 8, 1: 99, 2: 5, 4: 9, 6: 12}
    panel_df = transactions(
        spark,
        [
            make_sale(i, units=units, display=int(i == 1))
            for i, units in units_by_week.items()
        ],
    )
    assert values(
        response.post_promo_dip(panel_df),
        "weeks_after",
        "units_sold",
        "baseline_units",
        "lift",
    ) == [
        (1, 5, 10.0, 0.5),
        (3, 9, 10.0, 0.9),
    ]


def test_cannibalisation_counts_only_promos_in_same_category(spark):
    products_df = make_product_listings_df(
        spark,
        [
            {"upc": upc, "category": category}
            for upc, category in enumerate("AAB", start=1)
        ],
    )
    panel_df = transactions(
        spark,
        [
            make_sale(0, units=6),
            make_sale(0, upc=2, feature=1),
            make_sale(1, units=10),
            make_sale(1, upc=3, feature=1),
            make_sale(2, units=14),
        ],
    )
    assert values(response.promo_cannibalisation(panel_df, products_df)) == [
        (1, 1, 1, 6, 12.0, 0.5)
    ]


def test_elasticity_controls_for_store_effects_and_excludes_promo_weeks(spark):
    # In both stores, doubling the price divides (1 + units) by 4.
    panel_df = transactions(
        spark,
        [
            make_sale(0, price=1.0, units=15),
            make_sale(1, price=2.0, units=3),
            make_sale(2, price=9.0, units=500, feature=1),
            make_sale(0, store_num=2, price=5.0, units=399),
            make_sale(1, store_num=2, price=10.0, units=99),
            make_sale(0, upc=2),
        ],
    )
    assert values(response.price_elasticity(panel_df)) == [
        (1, 4, 2, pytest.approx(-2)),
        (2, 1, 1, None),
    ]


def test_store_and_product_effects_recover_multiplicative_factors(spark):
    # Store 2 multiplies (1 + units) by 4; product 2 multiplies it by 9.
    units_by_series = {(1, 1): 0, (2, 1): 3, (1, 2): 8, (2, 2): 35}
    panel_df = transactions(
        spark,
        [
            make_sale(store_num=store, upc=upc, units=units)
            for (store, upc), units in units_by_series.items()
        ],
    )
    effects = [
        effect
        for *_, effect in values(response.fit_store_product_effects(panel_df, sweeps=2))
    ]
    assert effects == pytest.approx(
        [-math.log(3), math.log(3), -math.log(2), math.log(2)]
    )


def test_point_in_time_history_excludes_late_rows_and_corrections_until_loaded(spark):
    def make_load_timestamp(week_index, delay_days):
        return datetime.combine(week(week_index), time()) + timedelta(days=delay_days)

    sales_df = table(
        spark,
        add_row_numbers(
            [
                make_sale(0, units=10, loaded_at=make_load_timestamp(0, 2)),
                make_sale(1, units=20, loaded_at=make_load_timestamp(2, 0)),
                make_sale(2, units=30, loaded_at=make_load_timestamp(2, 2)),
                make_sale(0, units=40, loaded_at=make_load_timestamp(2, 3)),
                make_sale(3, units=50, loaded_at=make_load_timestamp(3, 2)),
            ]
        ),
        {**INPUT_TABLES["weekly_tx"], "loaded_at": "timestamp_ntz"},
    )
    assert values(
        build_point_in_time_history(sales_df),
        "week_end_date",
        "known_weeks",
        "units_lag_1",
        "units_roll_4",
    ) == [
        (week(0), 0, 0.0, 0.0),
        (week(1), 1, 10.0, 10.0),
        (week(2), 1, 10.0, 10.0),
        (week(3), 3, 30.0, 30.0),
    ]


def test_historical_support_matches_on_product_pattern_and_rounded_discount(spark):
    history_df = add_panel_features(
        transactions(
            spark,
            [
                make_sale(0, price=1.5, feature=1),
                make_sale(1, price=1.52, feature=1),
                make_sale(2, price=1.5),
                make_sale(3, feature=1),
            ],
        )
    )
    contexts_df = transactions(spark, [make_sale(4), make_sale(5), make_sale(4, upc=2)])
    action_space = ActionSpace.of(PATTERNS, PolicySettings((0.75,)))
    best_actions_df = select_best_actions(
        contexts_df, action_space, make_scorer("1 + is_promo")
    ).filter("policy = 'penalised'")
    columns = (
        "upc",
        "promo_feature",
        "discount_points",
        "decisions",
        "history_rows",
        "last_seen",
    )
    assert values(count_historical_support(best_actions_df, history_df), *columns) == [
        (1, 1, 25, 2, 2, week(1)),
        (2, 1, 25, 1, 0, None),
    ]


def test_promo_slots_rank_by_gain_and_break_ties_by_lowest_upc(spark):
    # A promotion sells 5 more units, so the revenue gain is 5 times the base price.
    candidates = [(1, 1, 2.0), (1, 2, 8.0), (1, 3, 2.0), (2, 1, 0.0), (2, 2, 1.0)]
    contexts_df = transactions(
        spark,
        [
            make_sale(store_num=store, upc=upc, base_price=base_price)
            for store, upc, base_price in candidates
        ],
    )
    action_space = ActionSpace.of(PATTERNS, PolicySettings((1.0,)))
    allocated_df = planning.limit_promos_per_store(
        contexts_df, action_space, make_scorer("10 + 5 * is_promo")
    )
    assert values(allocated_df, "store_num", "slot", "upc", "revenue_pred", "gain") == [
        (1, 1, 2, 120.0, 40.0),
        (1, 2, 1, 30.0, 10.0),
        (2, 1, 2, 15.0, 5.0),
    ]


def test_multi_week_plan_promotes_once_recursive_forecast_gain_exceeds_penalty(spark):
    # A promotion sells twice the rolling mean. At price 2, the gain exceeds the penalty of 30 once the mean is above 15.
    panel_df = transactions(
        spark,
        [
            make_sale(week_index, units=units)
            for week_index, units in enumerate([0, 8, 16, 32])
        ],
    )
    action_space = ActionSpace.of(PATTERNS, PolicySettings((1.0,), lambda_promo=30.0))
    plan_df = planning.build_multi_week_plan(
        following_week_contexts(panel_df),
        action_space,
        make_scorer("units_roll_4 * (1 + is_promo)"),
        3,
    )
    assert values(
        plan_df,
        "week_end_date",
        "units_roll_4",
        "is_promo",
        "units_pred",
        "score_penalised",
    ) == [
        (week(4), 14.0, 0, 14.0, 28.0),
        (week(5), 17.5, 1, 35.0, 40.0),
        (week(6), 24.25, 1, 48.5, 67.0),
    ]
