"""Tests that compare promotion plans and calibrated penalties with brute-force search."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from aislecast import PolicySettings
from aislecast.operators.actions import ActionSpace
from aislecast.operators.features import following_week_contexts
from aislecast.operators.patterns import Pattern
from aislecast.operators.planning import (
    calibrate_promo_penalty,
    multi_week_forecast,
    optimize_promo_calendar,
)
from aislecast.plans import decisions
from tests.support import make_sale, transactions, values, week

# Halves and small integers are exactly representable as doubles, which makes ties common.
SETTINGS = PolicySettings(
    (1.0, 0.5), max_discount_pct=0.5, lambda_discount=4.0, lambda_promo=3.0
)
PATTERN_SETS = {
    "plain_first": [Pattern(1, 0, 0, 0), Pattern(2, 1, 0, 0)],
    "promotion_first": [Pattern(1, 0, 1, 0), Pattern(2, 0, 0, 0)],
    "only_promotions": [Pattern(1, 0, 1, 0)],
    "only_plain": [Pattern(1, 0, 0, 0)],
}


def erratic_scorer(rows):
    units = F.pmod(
        F.hash("week_end_date", "upc", "price_mult", "is_promo"), F.lit(5)
    ) + 2 * F.col("is_promo")
    return rows.withColumn("units_pred", units.cast("double"))


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


@pytest.fixture(scope="module")
def contexts(spark):
    rng = random.Random(3)
    return transactions(
        spark,
        [
            make_sale(
                week_index,
                upc=upc,
                base_price=rng.choice((2.0, 2.0, 3.0, 8.0, 0.0, -2.0, None)),
            )
            for upc in range(40)
            for week_index in rng.sample(range(8), 1 + upc % 6)
        ],
    )


@pytest.fixture(params=PATTERN_SETS)
def space(spark, request):
    return ActionSpace.of(PATTERN_SETS[request.param], SETTINGS)


def test_promo_calendar_is_optimal_among_feasible_plans(contexts, space):
    def is_feasible(plan):
        return not any(
            previous.is_promo and current.is_promo
            for previous, current in pairwise(plan)
        )

    def get_action(row):
        return (
            row.week_end_date,
            row.price_mult,
            row.pattern_rank,
            row.is_promo,
            row.score_penalised,
        )

    all_candidates = (
        space.score_candidates(contexts, erratic_scorer)
        .dropna(subset="score_penalised")
        .collect()
    )
    calendars = group_rows(
        optimize_promo_calendar(contexts, space, erratic_scorer)
        .orderBy("week_end_date")
        .collect(),
        "upc",
    )
    for series_key, candidates in group_rows(all_candidates, "upc").items():
        weekly_options = [
            options
            for _, options in sorted(group_rows(candidates, "week_end_date").items())
        ]
        plan_scores = [
            sum(row.score_penalised for row in plan)
            for plan in product(*weekly_options)
            if is_feasible(plan)
        ]
        plan = calendars.pop(series_key, [])
        assert len(plan) == (len(weekly_options) if plan_scores else 0)
        if plan_scores:
            assert is_feasible(plan) and set(map(get_action, plan)) <= set(
                map(get_action, candidates)
            )
            assert (
                {row.plan_score for row in plan}
                == {max(plan_scores)}
                == {sum(row.score_penalised for row in plan)}
            )
    assert not calendars


def test_promo_calendar_covers_every_scored_holdout_row(spark, messy_dir, empty_dir):
    scored_df = decisions.score_candidates(spark, messy_dir).dropna(
        subset="score_penalised"
    )
    key = ("week_end_date", "store_num", "upc")
    assert values(decisions.promo_calendar(spark, messy_dir), *key) == values(
        scored_df.select(*key).distinct()
    )
    assert decisions.promo_calendar(spark, empty_dir).isEmpty()


def test_calibration_finds_minimum_penalty_that_meets_promo_cap(contexts, space):
    def is_promoted(candidates, penalty):
        def ranking_key(row):
            score = (
                0
                if row.revenue_pred is None
                else row.revenue_pred - 4 * row.discount_rec - penalty * row.is_promo
            )
            return score, -row.mult_rank, -row.pattern_rank

        return max(candidates, key=ranking_key).is_promo

    expected = []
    for (week_end,), rows in group_rows(
        space.score_candidates(contexts, erratic_scorer).collect(), "week_end_date"
    ).items():
        upc_groups = group_rows(rows, "upc").values()
        promo_counts = [
            (penalty, sum(is_promoted(group, penalty) for group in upc_groups))
            for penalty in range(7)
        ]
        within_cap = [
            (penalty, count)
            for penalty, count in promo_counts
            if 4 * count <= len(upc_groups)
        ]
        expected.append(
            (
                week_end,
                len(upc_groups),
                *(within_cap[0] if within_cap else (None, None)),
            )
        )
    calibrated_df = calibrate_promo_penalty(
        contexts, space, erratic_scorer, Fraction(1, 4), max_penalty=6
    )
    assert values(calibrated_df) == sorted(expected)


def test_multi_week_forecast_feeds_predictions_into_lag_features(spark):
    def scorer(rows):
        return rows.withColumn(
            "units_pred",
            F.expr("units_lag_1 + price_lag_1 + discount_lag_1 + weekofyear"),
        )

    panel_df = transactions(
        spark, [make_sale(0, units=4), make_sale(1, units=8, price=1.0, base_price=2.0)]
    )
    assert values(multi_week_forecast(following_week_contexts(panel_df), scorer)) == [
        (week(2), 1, 1, 1, 8.0, 0.0, 6.0, 11.5),
        (week(3), 1, 1, 2, 11.5, 0.0, 23.5 / 3, 16.5),
        (week(4), 1, 1, 3, 16.5, 4.0, 10.0, 22.5),
        (week(5), 1, 1, 4, 22.5, 8.0, 14.625, 29.5),
    ]
