"""Tests for the demand model: accuracy, data leakage and downstream uses of its predictions."""

import math
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislecast import QUICK_MODEL, ModelSettings, PolicySettings
from aislecast.model.demand import fit_demand_model, training_examples
from aislecast.model.explanation import (
    BASELINE_ACTION,
    explain_recommendations,
    permutation_importance,
)
from aislecast.model.inputs import LabelTotals
from aislecast.model.intervals import (
    PRIOR_ROWS,
    calibrate_margins,
    prediction_intervals,
)
from aislecast.model.registry import (
    load_model,
    save_model,
    set_serving_model,
    get_serving_model_name,
)
from aislecast.operators.actions import ActionSpace
from aislecast.operators.decisions import POLICIES, select_best_actions
from aislecast.operators.patterns import Pattern, profile_history
from aislecast.operators.reports import response_curves
from aislecast.operators.split import time_cutoff, time_split
from aislecast.plans.inputs import Inputs
from aislecast.schemas import KEY
from aislecast.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    run_cases_in_parallel,
    make_sale,
    transactions,
    values,
)

TINY_MODEL = ModelSettings(trees=3, rate=0.5, leaves=7)


@pytest.fixture(scope="module")
def frame(spark, medium_dir):
    return materialize(Inputs(spark, medium_dir).frame)


@pytest.fixture(scope="module")
def history(frame):
    return time_split(frame)[0]


@pytest.fixture(scope="module")
def holdout(frame):
    return time_split(frame)[1]


@pytest.fixture(scope="module")
def model(frame):
    return fit_demand_model(frame, time_cutoff(frame), QUICK_MODEL)


@pytest.fixture(scope="module")
def space(frame):
    return ActionSpace.of(profile_history(frame).patterns)


@pytest.fixture(scope="module")
def median_mae(history, holdout):
    median = history.agg(F.median("units")).first()[0]
    return holdout.agg(F.avg(F.abs(F.col("units") - median))).first()[0]


def collect_predictions(model, rows):
    return values(model.predict_units(rows), *KEY, "units_pred")


def test_prediction_handles_null_prices_and_unseen_categories(model, holdout):
    edge_case_df = holdout.withColumns(
        {
            **dict.fromkeys(
                ("price", "base_price", "discount_pct"), F.lit(None).cast("double")
            ),
            "store_num": F.lit(-1),
            "category": F.lit("never seen"),
            "manufacturer": F.lit(None).cast("string"),
        }
    )
    units = model.predict_units(edge_case_df).toArrow()["units_pred"].to_numpy()
    assert (
        len(units) == holdout.count()
        and np.isfinite(units).all()
        and (units >= 0).all()
    )


def test_imputation_is_robust_to_price_outliers(history):
    price = (
        F.when(F.col("units") == 100, -1e15)
        .when(F.col("units") == 101, 1e15)
        .otherwise(2.0)
    )
    df = history.withColumns({"price": price, "base_price": F.lit(None).cast("double")})
    fill_values = LabelTotals.gather(df, F.col("units")).encoding().fills
    assert (fill_values["price"], fill_values["base_price"]) == (
        pytest.approx(2.0, rel=0.1),
        0.0,
    )


def test_model_round_trips_through_save_and_load(warehouse, model, holdout):
    set_serving_model(warehouse, save_model(warehouse, model))
    loaded = load_model(warehouse)
    assert (loaded.settings, loaded.cut, loaded.train_rows) == (
        model.settings,
        model.cut,
        model.train_rows,
    )
    assert all(
        warehouse.root in path for path in loaded.encoding.effects.rows.inputFiles()
    )
    assert collect_predictions(loaded, holdout) == collect_predictions(model, holdout)

    with pytest.raises(FileNotFoundError):
        set_serving_model(warehouse, "v00000009")
    assert get_serving_model_name(warehouse) == "v00000001"


def test_fit_is_independent_of_holdout_data_and_partitioning(spark, small_dir):
    frame = materialize(Inputs(spark, small_dir).frame)
    cutoff = time_cutoff(frame)
    history, holdout = cutoff.split(frame)
    modified_df = history.unionByName(
        holdout.withColumns({"units": F.lit(5000), "price": F.lit(99.0)})
    ).repartition(3)
    model_a, model_b = run_cases_in_parallel(
        spark,
        lambda rows: fit_demand_model(rows, cutoff, TINY_MODEL),
        [frame, modified_df],
    )
    assert collect_predictions(model_a, holdout) == collect_predictions(
        model_b, holdout
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_row_label_does_not_leak_into_its_feature_vector(
    history, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "aislecast.operators.encoding.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    row_key = tuple(history.select(*KEY).first())
    matches_key = F.concat_ws(" ", *KEY) == " ".join(map(str, row_key))
    modified_df = history.withColumn(
        "units", F.when(matches_key, 10**6).otherwise(F.col("units"))
    )

    def collect_feature_vectors(rows):
        examples_df = training_examples(
            rows, LabelTotals.gather(rows, F.log1p("units"))
        ).where(F.col("upc") == row_key[2])
        return {row[:3]: row["_features"] for row in examples_df.collect()}

    before, after = run_cases_in_parallel(
        history.sparkSession, collect_feature_vectors, [history, modified_df]
    )
    assert before[row_key] == after[row_key] and before != after


def test_each_policy_selects_its_highest_scoring_candidate(model, holdout, space):
    contexts_df = model.encode(holdout)
    columns = [*KEY, "price_mult", "pattern_rank", "units_pred"]
    candidates_df = space.score_candidates(contexts_df, model.score).select(
        *columns, "mult_rank", *POLICIES.values()
    )
    scored = candidates_df.toArrow().to_pandas()
    best_actions = (
        select_best_actions(contexts_df, space, model.score).toArrow().to_pandas()
    )
    for policy, objective in POLICIES.items():
        ranked = scored.sort_values(
            [objective, "mult_rank", "pattern_rank"], ascending=[False, True, True]
        )
        expected = ranked.drop_duplicates(list(KEY))
        actual = best_actions[best_actions.policy == policy]
        assert sorted(actual[columns].values.tolist()) == sorted(
            expected[columns].values.tolist()
        )


def test_predicted_demand_rises_as_price_falls(model, holdout, space):
    curves_df = response_curves(
        space.score_candidates(model.encode(holdout), model.score)
    )
    demand = dict(
        curves_df.groupBy("price_mult")
        .agg(F.sum(F.col("contexts") * F.col("mean_units")))
        .collect()
    )
    assert demand[0.85] > demand[0.95] > demand[1.0]


def test_prediction_intervals_are_narrow_with_about_80_percent_coverage(
    history, holdout
):
    intervals = (
        prediction_intervals(history, holdout, QUICK_MODEL).toArrow().to_pandas()
    )
    p10, p90 = history.agg(F.percentile("units", [0.1, 0.9])).first()[0]
    assert (intervals.units_low >= 0).all() and intervals.units_pred.between(
        intervals.units_low, intervals.units_high
    ).all()
    assert (
        0.75
        <= intervals.units.between(intervals.units_low, intervals.units_high).mean()
        <= 0.85
    )
    assert (intervals.units_high - intervals.units_low).mean() < (p90 - p10) / 2


@pytest.mark.parametrize("count", [1, 199, 200])
def test_per_level_margins_shrink_toward_prior_at_any_sample_size(spark, count):
    df = spark.createDataFrame(
        [(0, 0.5)] * 5000 + [(0, 11.5)] * count, "units long, log_pred double"
    )
    margins = calibrate_margins(df, 0.8)
    assert margins[11] == pytest.approx(
        ((count * -11.5 + PRIOR_ROWS * -0.5) / (count + PRIOR_ROWS), 0.0)
    )
    assert margins[0] == margins[5] == margins[-1] == (-0.5, 0.0)


def test_effects_sum_to_uplift_over_full_price_baseline(model, holdout, space):
    contexts_df = model.encode(holdout)
    key = ["policy", *KEY]
    baseline_space = ActionSpace.of(
        [Pattern(1, 0, 0, 0)], PolicySettings(price_multipliers=(1.0,))
    )
    baseline_df = baseline_space.score_candidates(contexts_df, model.score).select(
        *KEY, F.col("units_pred").alias("baseline")
    )
    uplift_df = (
        select_best_actions(contexts_df, space, model.score)
        .join(baseline_df, list(KEY))
        .select(*key, (F.col("units_pred") - F.col("baseline")).alias("units"))
    )
    effects_df = explain_recommendations(contexts_df, space, model.score)
    assert_same_rows(
        effects_df.groupBy(*key).agg(F.sum("units_effect").alias("units")), uplift_df
    )


def test_effects_match_brute_force_shapley_values(spark):
    def predict_demand(inputs):
        feature = inputs["promo_feature"]
        display = inputs["promo_display"]
        return (10 + 3 * feature + 7 * feature * display) / inputs["price_mult"] ** 2

    recommended = {"price_mult": 0.75, "promo_feature": 1, "promo_display": 1}
    expected = dict.fromkeys(recommended, 0.0)
    for order in permutations(recommended):
        action = dict(BASELINE_ACTION)
        for name in order:
            previous_demand, action[name] = predict_demand(action), recommended[name]
            expected[name] += (
                predict_demand(action) - previous_demand
            ) / math.factorial(len(order))

    settings = replace(
        PolicySettings((1.0, 0.75)), lambda_discount=1e6, lambda_promo=1e6
    )
    space = ActionSpace.of([Pattern(1, 0, 0, 0), Pattern(2, 1, 1, 0)], settings)
    rows = explain_recommendations(
        transactions(spark, [make_sale()]),
        space,
        lambda df: df.withColumn("units_pred", predict_demand(df)),
    ).collect()
    assert {
        row.input_name: row.units_effect for row in rows if row.policy == "revenue_only"
    } == pytest.approx(expected)
    assert [
        (row.input_name, row.units_effect) for row in rows if row.policy == "penalised"
    ] == [("none", 0.0)]
