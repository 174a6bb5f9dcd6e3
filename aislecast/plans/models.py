"""Queries that train, evaluate and apply the demand model.

Settings default to ``QUICK_MODEL``, or the longer-running ``TUNING_MODEL`` for tuning. Use ``FULL_MODEL`` for serving.
"""

from pyspark.sql import DataFrame, SparkSession

from aislecast.jobs import (
    features,
    landing,
    recommend,
    report,
    stages,
    training,
    weekly,
)
from aislecast.model import explanation, intervals, selection
from aislecast.model.demand import DemandModel, fit_demand_model
from aislecast.model.registry import save_model, set_serving_model
from aislecast.operators import planning
from aislecast.operators.actions import ActionSpace, repartition_contexts
from aislecast.operators.encoding import select_model_inputs, select_store_inputs
from aislecast.operators.features import build_feature_frame, next_week_contexts
from aislecast.operators.lookups import join_lookups
from aislecast.operators.patterns import HistoryProfile, profile_history
from aislecast.operators.reports import response_curves
from aislecast.operators.split import max_epoch_day, time_cutoff, time_split
from aislecast.plans.inputs import Inputs, max_default_candidates
from aislecast.plans.landing import land_inputs
from aislecast.schemas import FLAGS, KEY
from aislecast.settings import (
    QUICK_MODEL,
    STANDARD_POLICY,
    TRIAL_POLICY,
    TUNING_MODEL,
    ModelSettings,
)
from aislecast.sources.warehouse import Warehouse


def train_and_evaluate(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Run the training job and return its holdout metrics."""
    warehouse = _create_frame_warehouse(Inputs(spark, data_dir))
    training.train_and_evaluate(warehouse, settings)
    return warehouse.metrics.read()


def recommend_actions(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Train and save a model, run the recommendation job, and return both policies' actions per holdout row."""
    warehouse = _create_frame_warehouse(Inputs(spark, data_dir))
    training.train_and_evaluate(warehouse, settings)
    recommend.recommend_for_holdout(warehouse, STANDARD_POLICY)
    return warehouse.recommendations.read()


def trial_policy_report(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Train a model, recommend actions for a seeded sample of 200 holdout rows, and return the combined report."""
    warehouse = _create_frame_warehouse(Inputs(spark, data_dir))
    training.train_and_evaluate(warehouse, settings)
    recommend.recommend_for_holdout(warehouse, TRIAL_POLICY)
    report.policy_report(warehouse)
    return report.build_combined_report(warehouse)


def run_all_stages(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Run the full pipeline from workbook ingestion to reporting, and return the recommendations."""
    warehouse = Warehouse.scratch(spark)
    source_path = Inputs(spark, data_dir).path("workbooks")
    stages.run_all_stages(
        warehouse, source_path, STANDARD_POLICY, settings, source_format="parquet"
    )
    return warehouse.recommendations.read()


def predict_units(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Forecast each holdout row with both the in-memory model and its saved and reloaded copy."""
    warehouse = _create_frame_warehouse(Inputs(spark, data_dir))
    features_df = warehouse.frame.read()
    model = fit_demand_model(features_df, time_cutoff(features_df), settings)
    set_serving_model(warehouse, save_model(warehouse, model))
    training.forecast_holdout(warehouse, as_fitted=model)
    return warehouse.forecasts.read()


def recommend_next_week(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Recommend next week's price and promotion for each active series under both policies."""
    warehouse = _create_trained_warehouse(Inputs(spark, data_dir), settings)
    recommend.recommend_next_week(warehouse, STANDARD_POLICY)
    return warehouse.weekly_recommendations.read()


def run_weekly_cycle(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Train a model, process each feed week in order, and return every run's decisions and recorded penalties."""
    inputs = Inputs(spark, data_dir)
    warehouse = _create_trained_warehouse(inputs, settings, by_week=True)
    feed_df = inputs.table("tx_feed")
    for (week_start,) in sorted(
        feed_df.select(weekly.sent_in_week()).dropna().distinct().collect()
    ):
        weekly.run_week(warehouse, feed_df, week_start, STANDARD_POLICY)
    runs_df = weekly.run_records(warehouse).select(
        "feed_week", "lambda_discount", "lambda_promo", "candidates"
    )
    return weekly.run_decisions(warehouse).join(runs_df, "feed_week")


def retrain_after_feed(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Train a model, merge the feed and retrain. Return both models' error metrics and which one is serving."""
    inputs = Inputs(spark, data_dir)
    warehouse = _create_trained_warehouse(inputs, settings)
    landing.merge_feed(warehouse, inputs.table("tx_feed"))
    features.build_features(warehouse, by_week=False)
    training.retrain(warehouse)
    return warehouse.report("retraining").read().drop("saved_as")


def tune_demand_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = TUNING_MODEL
) -> DataFrame:
    """Compare four tree size and learning rate settings within the training split, then refit and save the best."""
    warehouse = _create_frame_warehouse(Inputs(spark, data_dir))
    training.tune_and_evaluate(warehouse, settings)
    return warehouse.report("tuning").read()


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Refit and evaluate the model at three cutoff dates to check whether its accuracy is stable over time."""
    return selection.rolling_origin_backtest(
        _materialize_frame(Inputs(spark, data_dir)), settings
    )


def per_category_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Compare each category's holdout error under a category-specific model and the global model."""
    return selection.per_category_models(
        _materialize_frame(Inputs(spark, data_dir)), settings
    )


def input_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Rank the 26 input features by permutation importance on the holdout set."""
    model, holdout_df, _ = _fit_on_history(Inputs(spark, data_dir), settings)
    return explanation.permutation_importance(model, holdout_df)


def prediction_intervals(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Return the forecast and 80% prediction interval for each holdout row."""
    history_df, holdout_df = time_split(_materialize_frame(Inputs(spark, data_dir)))
    intervals_df = intervals.prediction_intervals(history_df, holdout_df, settings)
    return intervals_df.select(*KEY, "units", "units_pred", "units_low", "units_high")


def multi_week_forecast(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Recursively forecast four weeks of regular-price demand per active series, using earlier forecasts as lags."""
    inputs = Inputs(spark, data_dir)
    features_df = _materialize_frame(inputs, "visits", "hhs")
    model = fit_demand_model(features_df, profile_history(features_df).cut, settings)
    contexts_df = join_lookups(
        next_week_contexts(features_df, max_epoch_day(features_df)),
        inputs.stores,
        inputs.products,
    )
    return planning.multi_week_forecast(model.encode(contexts_df), model.score)


def model_response_curves(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Predict each product's demand and revenue across the price grid and promotion patterns for model review."""
    model, contexts_df, action_space = _prepare_decision_inputs(
        Inputs(spark, data_dir), settings
    )
    return response_curves(action_space.score_candidates(contexts_df, model.score))


def explain_recommendations(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODEL
) -> DataFrame:
    """Attribute each recommendation's uplift over a full-price, no-promotion baseline to price and promotion flags."""
    model, contexts_df, action_space = _prepare_decision_inputs(
        Inputs(spark, data_dir), settings
    )
    return explanation.explain_recommendations(contexts_df, action_space, model.score)


def _create_frame_warehouse(inputs: Inputs, *extra_cols: str) -> Warehouse:
    """Create a scratch warehouse with only the columns needed for training and recommendation, plus ``extra_cols``."""
    warehouse = Warehouse.scratch(inputs.spark)
    features_df = build_feature_frame(
        inputs.panel, select_store_inputs(inputs.stores), inputs.products
    )
    warehouse.frame.replace(
        select_model_inputs(features_df, "units", *FLAGS, *extra_cols),
        partitioned=False,
    )
    return warehouse


def _materialize_frame(inputs: Inputs, *extra_cols: str) -> DataFrame:
    return _create_frame_warehouse(inputs, *extra_cols).frame.read()


def _create_trained_warehouse(
    inputs: Inputs, settings: ModelSettings, by_week: bool = False
) -> Warehouse:
    warehouse = land_inputs(inputs)
    features.build_features(warehouse, by_week)
    training.train_and_evaluate(warehouse, settings)
    return warehouse


def _fit_on_history(
    inputs: Inputs, settings: ModelSettings
) -> tuple[DemandModel, DataFrame, HistoryProfile]:
    """Fit a model on the training split and return it with the holdout rows and the history profile."""
    features_df = _materialize_frame(inputs)
    profile = profile_history(features_df)
    model = fit_demand_model(features_df, profile.cut, settings)
    return model, features_df.filter(profile.cut.is_holdout), profile


def _prepare_decision_inputs(
    inputs: Inputs, settings: ModelSettings
) -> tuple[DemandModel, DataFrame, ActionSpace]:
    """Return a fitted model, the encoded holdout repartitioned for its candidate count, and the default actions."""
    model, holdout_df, profile = _fit_on_history(inputs, settings)
    return (
        model,
        repartition_contexts(model.encode(holdout_df), max_default_candidates(profile)),
        ActionSpace.of(profile.patterns),
    )
