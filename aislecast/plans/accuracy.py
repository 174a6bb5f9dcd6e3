"""Queries for baseline forecast accuracy and observed demand response."""

from pyspark.sql import DataFrame, SparkSession

from aislecast.operators import accuracy, response
from aislecast.operators.scorers import formula_scorer, trailing_mean_scorer
from aislecast.plans.inputs import Inputs


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error metrics for the formula scorer's unit sales predictions."""
    inputs = Inputs(spark, data_dir)
    return accuracy.holdout_metrics(
        formula_scorer(inputs.features.filter(inputs.cut.is_holdout))
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for the previous-week, previous-month, previous-year and trailing mean baselines."""
    inputs = Inputs(spark, data_dir)
    return accuracy.baseline_backtest(inputs.panel, inputs.cut)


def error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trailing mean's holdout error overall, by store segment, by product category and by both."""
    inputs = Inputs(spark, data_dir)
    return accuracy.error_rollup(
        _trailing_mean_forecasts(inputs), inputs.stores, inputs.products
    )


def worst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series per category with the largest trailing mean forecast error."""
    inputs = Inputs(spark, data_dir)
    return accuracy.worst_series(_trailing_mean_forecasts(inputs), inputs.products)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate central and tail quantiles of the trailing mean's error for each holdout week."""
    return accuracy.error_quantiles(_trailing_mean_forecasts(Inputs(spark, data_dir)))


def metric_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the trailing mean's two holdout error metrics."""
    return accuracy.metric_confidence_interval(
        _trailing_mean_forecasts(Inputs(spark, data_dir))
    )


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales lift per product and promotion pattern, relative to non-promoted weeks in the same stores."""
    return response.promo_lift(Inputs(spark, data_dir).panel)


def post_promo_dip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's sales in the four weeks after a promotion to detect demand pull-forward."""
    return response.post_promo_dip(Inputs(spark, data_dir).panel)


def promo_cannibalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's non-promoted sales while another product in the same store and category is promoted."""
    inputs = Inputs(spark, data_dir)
    return response.promo_cannibalisation(inputs.panel, inputs.products)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's within-store price elasticity as a sanity check on the price grid and the model."""
    return response.price_elasticity(Inputs(spark, data_dir).panel)


def approx_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each product's historical discount depth."""
    return response.discount_quantiles(Inputs(spark, data_dir).panel)


def store_product_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit store and product fixed effects on historical demand."""
    inputs = Inputs(spark, data_dir)
    return response.fit_store_product_effects(
        inputs.panel.filter(inputs.cut.is_history)
    )


def _trailing_mean_forecasts(inputs: Inputs) -> DataFrame:
    return trailing_mean_scorer(inputs.features.filter(inputs.cut.is_holdout))
