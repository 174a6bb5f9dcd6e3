"""Forecast accuracy metrics. Unless stated otherwise, inputs must have ``units`` and a scorer's ``units_pred``."""

import math
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions.errors import absolute_error, mae, smape, symmetric_error
from aislecast.functions.numbers import zero_if_null
from aislecast.operators.history import demand_lags, trailing_mean
from aislecast.operators.keys import top_n_per_key
from aislecast.operators.lookups import join_lookups, join_products
from aislecast.operators.split import TimeCutoff
from aislecast.schemas import KEY, METRICS, SERIES, WEEK

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
DAYS_IN_52_WEEKS = 364


def error_metrics() -> list[Column]:
    """Return aggregate expressions for ``test_rows``, ``mae`` and ``smape``. The errors are null for empty input."""
    actual = F.col("units")
    forecast = F.col("units_pred")
    return [
        F.count("*").alias("test_rows"),
        mae(actual, forecast).alias("mae"),
        smape(actual, forecast).alias("smape"),
    ]


def tail_quantiles(value: Column) -> list[Column]:
    """Return aggregate expressions for ``p50``, ``p90`` and ``p99``, computed from one mergeable sketch."""
    estimates = F.percentile_approx(
        value, list(TAIL_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(TAIL_QUANTILES)]


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """Return a single row with the overall ``mae``, ``smape`` and ``test_rows``."""
    return scored.agg(*error_metrics()).select(*METRICS)


def weekly_errors(scored: DataFrame) -> DataFrame:
    """Compute ``test_rows``, ``mae`` and ``smape`` per week."""
    return scored.groupBy(WEEK).agg(*error_metrics())


def error_quantiles(scored: DataFrame) -> DataFrame:
    """Compute the median and tail quantiles of the absolute error per week, which the mean alone does not show."""
    error = absolute_error(F.col("units"), F.col("units_pred"))
    return scored.groupBy(WEEK).agg(
        F.count("*").alias("test_rows"), *tail_quantiles(error)
    )


def error_rollup(
    scored: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate errors overall, by store segment, by product category and by both. Nulls form their own group."""
    by_seg = F.grouping("seg") == 0
    by_category = F.grouping("category") == 0
    breakdown = (
        F.when(by_seg & by_category, "seg_category")
        .when(by_seg, "seg")
        .when(by_category, "category")
    )
    series = join_lookups(_series_totals(scored), stores, products).withColumnRenamed(
        "seg_value_name", "seg"
    )
    groups = series.cube("seg", "category").agg(
        F.sum("test_rows").alias("test_rows"),
        (F.sum("abs_error") / F.sum("test_rows")).alias("mae"),
        (F.sum("symmetric_error") / F.sum("test_rows")).alias("smape"),
        F.sum("units").alias("units_actual"),
        F.sum("units_pred").alias("units_forecast"),
        breakdown.otherwise("all").alias("breakdown"),
    )
    return groups.filter(F.col("test_rows") > 0).select(
        "breakdown", *groups.columns[:-1]
    )


def worst_series(scored: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` series per category by total absolute error, rounded to four decimals."""
    series = join_products(_series_totals(scored), products).withColumn(
        "abs_error", F.round("abs_error", 4)
    )
    worst = top_n_per_key(
        series, ["category"], [F.desc("abs_error"), *SERIES], n, "error_rank"
    )
    return worst.select("category", "error_rank", *SERIES, "test_rows", "abs_error")


def _series_totals(scored: DataFrame) -> DataFrame:
    """Pre-aggregate errors and units so that lookup joins process only one row per series."""
    actual = F.col("units")
    forecast = F.col("units_pred")
    return scored.groupBy(*SERIES).agg(
        F.count("*").alias("test_rows"),
        F.sum(absolute_error(actual, forecast)).alias("abs_error"),
        F.sum(symmetric_error(actual, forecast)).alias("symmetric_error"),
        F.sum(actual).alias("units"),
        F.sum(forecast).alias("units_pred"),
    )


def baseline_backtest(panel: DataFrame, cutoff: TimeCutoff) -> DataFrame:
    """Evaluate four baseline forecasts on the panel's holdout. Missing forecasts are treated as 0."""
    window = Window.partitionBy(*SERIES).orderBy("_day")
    row_based_forecasts = demand_lags(window) | trailing_mean(window)
    forecasts = {
        name.removeprefix("units_"): forecast
        for name, forecast in row_based_forecasts.items()
    }
    forecasts["last_year"] = F.max("units").over(
        window.rangeBetween(-DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS)
    )
    holdout = (
        panel.withColumn("_day", F.unix_date(WEEK))
        .withColumns(forecasts)
        .filter(cutoff.is_holdout)
    )

    def build_metrics(method: str) -> Column:
        forecast = zero_if_null(F.col(method))
        return F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("test_rows"),
            F.count_if(F.col(method).isNull()).alias("missing_rows"),
            mae(F.col("units"), forecast).alias("mae"),
            smape(F.col("units"), forecast).alias("smape"),
        )

    return holdout.agg(F.array(*map(build_metrics, forecasts)).alias("methods")).select(
        F.inline("methods")
    )


def metric_confidence_interval(
    scored: DataFrame, resamples: int = 200, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Compute bootstrap confidence intervals for ``mae`` and ``smape``.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight per resample, derived from a hash of its key. Input
    rows are not shuffled, each task emits one partial sum per resample, and weights are deterministic across retries.
    """
    error_exprs = {
        "mae": absolute_error(F.col("units"), F.col("units_pred")),
        "smape": symmetric_error(F.col("units"), F.col("units_pred")),
    }
    errors = scored.withColumns(error_exprs).select(
        *error_exprs, F.xxhash64(F.lit(seed), *KEY).alias("row_hash")
    )
    # Resample 0 is the original holdout, used for the point estimate.
    is_holdout = F.col("resample") == 0
    weight = F.when(is_holdout, 1).otherwise(_poisson_draw(F.col("draw")))
    means = (
        errors.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("draw", F.xxhash64("row_hash", "resample") / 2.0**64 + 0.5)
        .withColumn("weight", weight)
        .groupBy("resample")
        .agg(
            F.count("*").alias("test_rows"),
            *[
                F.try_divide(
                    F.sum(F.col(name) * F.col("weight")), F.sum("weight")
                ).alias(name)
                for name in error_exprs
            ],
        )
        .unpivot(["resample", "test_rows"], list(error_exprs), "metric", "mean")
    )
    resampled_mean = F.when(~is_holdout, F.col("mean"))
    tail_prob = (1 - confidence) / 2
    return means.groupBy("metric", "test_rows").agg(
        F.max(F.when(is_holdout, F.col("mean"))).alias("estimate"),
        F.percentile(resampled_mean, tail_prob).alias("ci_low"),
        F.percentile(resampled_mean, 1 - tail_prob).alias("ci_high"),
    )


def _poisson_draw(uniform: Column) -> Column:
    """Map a uniform value to a Poisson(1) sample using the inverse CDF, truncated at the limit of double precision."""
    pmf = takewhile(
        lambda prob: 1 + prob > 1, (math.exp(-1) / math.factorial(k) for k in count())
    )
    cdf = list(accumulate(pmf))
    sample = F.when(uniform < cdf[0], 0)
    for k, bound in enumerate(cdf[1:], start=1):
        sample = sample.when(uniform < bound, k)
    return sample.otherwise(len(cdf))
