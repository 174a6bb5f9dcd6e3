"""Tests that every model-training query returns correct rows on messy data and handles an empty test set.

These tests use a tiny model because they check model-independent invariants. Accuracy is tested elsewhere.
"""

from datetime import timedelta

import numpy as np
import pytest

from aislecast import ModelSettings
from aislecast.plans import models
from aislecast.plans.decisions_sql import SAMPLED_CONTEXTS
from aislecast.plans.features_sql import NEXT_WEEK_CONTEXTS, TIME_SPLIT
from aislecast.plans.landing_sql import MERGED_TRANSACTIONS
from aislecast.schemas import DEMAND_HISTORY, KEY
from aislecast.sources.warehouse import Warehouse
from tests.generated import FEED_MONDAY
from tests.support import run_cases_in_parallel, run_sql, values

TINY_MODEL = ModelSettings(trees=2, rate=0.5, leaves=4)

# Maps each query to its expected row count when the input tables are empty.
QUERIES = {
    models.train_and_evaluate: 1,
    models.recommend_actions: 0,
    models.trial_policy_report: 2,
    models.predict_units: 0,
    models.recommend_next_week: 0,
    models.run_weekly_cycle: 0,
    models.retrain_after_feed: 2,
    models.tune_demand_model: 4,
    models.rolling_origin_backtest: 3,
    models.per_category_models: 0,
    models.input_importance: 0,
    models.prediction_intervals: 0,
    models.multi_week_forecast: 0,
    models.model_response_curves: 0,
    models.explain_recommendations: 0,
    models.run_all_stages: 0,
}


def run_queries(spark, data_dir):
    outputs = run_cases_in_parallel(
        spark,
        lambda query: query(spark, data_dir, TINY_MODEL).toArrow().to_pandas(),
        QUERIES,
    )
    return dict(zip(QUERIES, outputs))


def to_sorted_rows(rows, columns=KEY):
    return sorted(rows[list(columns)].values.tolist())


@pytest.fixture(scope="module")
def results(spark, messy_dir):
    return run_queries(spark, messy_dir)


@pytest.fixture(scope="module")
def panel(messy_dir):
    return run_sql(TIME_SPLIT, messy_dir).to_pandas()


@pytest.fixture(scope="module")
def holdout(panel):
    return panel[panel.side == "holdout"]


@pytest.fixture(scope="module")
def next_week(messy_dir):
    return run_sql(NEXT_WEEK_CONTEXTS, messy_dir).to_pandas()


def days(rows):
    return np.array([day.toordinal() for day in rows.week_end_date])


def test_queries_handle_empty_input_tables(spark, empty_dir):
    results = run_queries(spark, empty_dir)
    assert {query: len(rows) for query, rows in results.items()} == QUERIES
    assert results[models.tune_demand_model].query("chosen")[
        ["leaves", "rate"]
    ].values.tolist() == [[15, 0.03]]
    assert results[models.retrain_after_feed].query("serving").model.tolist() == [
        "current"
    ]


def test_training_on_single_week_returns_null_metrics(spark, one_week_dir):
    assert models.train_and_evaluate(spark, one_week_dir, TINY_MODEL).collect() == [
        (None, None, 0)
    ]


def test_metrics_match_saved_model_forecasts(results, holdout):
    forecasts = results[models.predict_units]
    assert to_sorted_rows(forecasts) == to_sorted_rows(holdout)
    assert (forecasts.units_pred == forecasts.units_pred_unsaved).all()
    assert np.allclose(
        forecasts.units_pred, np.maximum(np.expm1(forecasts.log_pred), 0)
    )
    abs_error = (forecasts.units_pred - forecasts.units).abs()
    expected = [
        abs_error.mean(),
        (2 * abs_error / (forecasts.units + forecasts.units_pred + 1e-6)).mean(),
        len(holdout),
    ]
    assert results[models.train_and_evaluate].iloc[0].tolist() == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("query", "contexts"),
    [(models.recommend_actions, "holdout"), (models.recommend_next_week, "next_week")],
)
def test_each_policy_matches_or_beats_the_other_on_its_own_objective(
    request, results, query, contexts
):
    recs = results[query].sort_values(list(KEY))
    revenue_only, penalised = (
        recs[recs.policy == policy].reset_index()
        for policy in ("revenue_only", "penalised")
    )
    assert (
        to_sorted_rows(revenue_only)
        == to_sorted_rows(penalised)
        == to_sorted_rows(request.getfixturevalue(contexts))
    )
    assert np.isfinite(recs.units_pred).all() and (recs.discount_rec <= 0.30).all()
    assert np.allclose(
        recs.revenue_pred, recs.units_pred * recs.price_rec, equal_nan=True
    )
    penalties = 75 * recs.discount_rec + 25 * recs.is_promo
    assert np.allclose(
        recs.score_penalised, recs.revenue_pred - penalties, equal_nan=True
    )
    assert not (revenue_only.revenue_pred < penalised.revenue_pred).any()
    assert not (penalised.score_penalised < revenue_only.score_penalised).any()


def test_trial_report_discount_shares_sum_to_one(results):
    shares = (
        results[models.trial_policy_report]
        .query("report == 'discount_share'")
        .groupby("policy")
        .figure.sum()
    )
    assert shares.to_dict() == pytest.approx({"revenue_only": 1, "penalised": 1})


def test_trial_recommendations_cover_exactly_the_200_sampled_contexts(
    spark, small_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(Warehouse, "scratch", lambda session: warehouse)
    report_df = models.trial_policy_report(spark, small_dir, TINY_MODEL)
    recs = (
        warehouse.recommendations.read()
        .where("policy = 'penalised'")
        .toArrow()
        .to_pandas()
    )
    assert len(recs) == 200 and to_sorted_rows(recs) == to_sorted_rows(
        run_sql(SAMPLED_CONTEXTS, small_dir).to_pandas()
    )
    promo_rate_df = report_df.where("report = 'promo_rate' AND policy = 'penalised'")
    assert values(promo_rate_df, "figure") == [(recs.is_promo.sum() / 200,)]


def test_last_weekly_run_recommends_for_week_after_latest_merged_week(
    results, messy_dir
):
    runs = results[models.run_weekly_cycle]
    merged = run_sql(MERGED_TRANSACTIONS, messy_dir).to_pandas()
    assert set(runs.feed_week) == {
        FEED_MONDAY.date() - timedelta(weeks=1),
        FEED_MONDAY.date(),
    }
    last_run = runs[
        (runs.feed_week == FEED_MONDAY.date()) & (runs.policy == "penalised")
    ]
    active = merged[merged.week_end_date == merged.week_end_date.max()]
    assert to_sorted_rows(
        last_run, ("store_num", "upc", "units_lag_1")
    ) == to_sorted_rows(active, ("store_num", "upc", "units"))
    assert set(last_run.week_end_date) == {
        merged.week_end_date.max() + timedelta(weeks=1)
    }


def test_multi_week_forecast_starts_from_next_week_contexts(results, next_week):
    forecasts = results[models.multi_week_forecast]
    columns = (*KEY, *DEMAND_HISTORY)
    assert to_sorted_rows(forecasts[forecasts.step == 1], columns) == to_sorted_rows(
        next_week, columns
    )
    assert len(forecasts) == 4 * len(next_week)
    assert forecasts.week_end_date.max() == next_week.week_end_date.max() + timedelta(
        weeks=3
    )


def test_tuning_selects_hyperparameters_on_validation_split_of_history(results, panel):
    trials = results[models.tune_demand_model]
    history_days = days(panel[panel.side == "history"])
    fit_rows = (history_days <= np.quantile(history_days, 0.8)).sum()
    assert to_sorted_rows(trials, ("leaves", "rate", "fit_rows", "valid_rows")) == [
        [leaves, rate, fit_rows, len(history_days) - fit_rows]
        for leaves in (15, 63)
        for rate in (0.03, 0.1)
    ]
    assert trials.sort_values(["valid_mae", "leaves", "rate"]).chosen.tolist() == [
        True,
        False,
        False,
        False,
    ]
    assert (trials.holdout_mae.notna() == trials.chosen).all()


def test_each_backtest_fold_evaluates_rows_up_to_next_cutoff(results, panel):
    folds = results[models.rolling_origin_backtest].sort_values("fold")
    train_sets = [
        panel[days(panel) <= np.quantile(days(panel), quantile)]
        for quantile in (0.7, 0.8, 0.9)
    ]
    assert folds.train_rows.tolist() == list(map(len, train_sets))
    assert (
        folds.test_rows.tolist()
        == np.diff([*map(len, train_sets), len(panel)]).tolist()
    )
    assert folds.last_train_week.tolist() == [
        rows.week_end_date.max() for rows in train_sets
    ]


def test_retraining_compares_models_on_rows_held_out_from_both(
    results, panel, messy_dir
):
    merged_days = days(run_sql(MERGED_TRANSACTIONS, messy_dir).to_pandas())
    old_cutoff = np.quantile(days(panel), 0.8)
    new_cutoff = np.quantile(merged_days, 0.8)
    current, retrained = (
        results[models.retrain_after_feed].sort_values("model").itertuples()
    )
    assert (current.train_rows, retrained.train_rows) == (
        (days(panel) <= old_cutoff).sum(),
        (merged_days <= new_cutoff).sum(),
    )
    assert (
        current.test_rows
        == retrained.test_rows
        == (merged_days > max(old_cutoff, new_cutoff)).sum()
    )
    assert retrained.serving == (retrained.mae < current.mae) != current.serving


def test_analysis_queries_cover_entire_holdout(results, holdout):
    intervals = results[models.prediction_intervals]
    assert to_sorted_rows(intervals) == to_sorted_rows(holdout)
    assert intervals.units_pred.between(intervals.units_low, intervals.units_high).all()
    assert to_sorted_rows(
        results[models.explain_recommendations].query("effect_rank == 1")
    ) == sorted(2 * to_sorted_rows(holdout))
    assert results[models.per_category_models].test_rows.sum() == len(holdout)
    assert sorted(results[models.input_importance].importance_rank) == list(
        range(1, 27)
    )
    assert (
        results[models.model_response_curves].groupby("upc").contexts.nunique() == 1
    ).all()
