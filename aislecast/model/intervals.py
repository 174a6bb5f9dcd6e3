"""Split conformal prediction intervals, calibrated on a held-out part of history."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.functions.literals import nested_literal
from aislecast.functions.numbers import floor_at_zero, log_target, units_from_log
from aislecast.model.demand import fit_demand_model
from aislecast.operators.split import time_cutoff
from aislecast.settings import ModelSettings

# Fraction of history used for training. Residuals on the remaining weeks calibrate the bounds.
TRAIN_FRACTION = 0.85

# Slow sellers have larger log-scale residuals, so margins are calibrated per demand level (the integer part of the
# log prediction). Each level's margins are shrunk towards the pooled margins, which are weighted as this many rows.
PRIOR_ROWS = 50


def prediction_intervals(
    history: DataFrame, rows: DataFrame, settings: ModelSettings, coverage: float = 0.8
) -> DataFrame:
    """Add ``units_pred`` and a central interval from ``units_low`` to ``units_high``, fitted on history only.

    Calibration never uses training rows. If history is too short for a calibration set, intervals have zero width.
    """
    model = fit_demand_model(history, time_cutoff(history, TRAIN_FRACTION), settings)
    margins = calibrate_margins(
        model.predict_units(history.filter(model.cut.is_holdout)), coverage
    )
    level = F.least(_demand_level(), F.lit(len(margins) - 1))
    margin = F.get(nested_literal(margins, "array<array<double>>"), level)
    return model.predict_units(rows).withColumns(
        {
            "units_low": units_from_log(F.col("log_pred") + margin[0]),
            "units_high": units_from_log(F.col("log_pred") + margin[1]),
        }
    )


def calibrate_margins(
    predictions_df: DataFrame, coverage: float
) -> list[tuple[float, float]]:
    """Return the lower and upper offsets from the log prediction for each demand level.

    The last entry covers all levels above those observed. Quantiles are computed from a histogram of rounded
    residuals, which stays small because of the log scale.
    """
    residual = log_target(F.col("units")) - F.col("log_pred")
    tail = (1 - coverage) / 2
    histogram_df = predictions_df.groupBy(
        _demand_level().alias("level"), F.round(residual, 3).alias("miss")
    ).count()
    stats_df = histogram_df.rollup("level").agg(
        F.sum("count"), F.percentile("miss", [tail, 1 - tail], F.col("count"))
    )
    stats_by_level = defaultdict(
        lambda: (0, (0.0, 0.0)), {level: stats for level, *stats in stats_df.collect()}
    )
    _, pooled_quantiles = stats_by_level.pop(None, (0, (0.0, 0.0)))

    def smooth_margins(level: int) -> tuple[float, float]:
        count, quantiles = stats_by_level[level]
        low, high = (
            (count * q + PRIOR_ROWS * pooled_q) / (count + PRIOR_ROWS)
            for q, pooled_q in zip(quantiles, pooled_quantiles)
        )
        return min(low, 0.0), max(high, 0.0)

    return [
        smooth_margins(level) for level in range(max(stats_by_level, default=-1) + 2)
    ]


def _demand_level() -> Column:
    return floor_at_zero(F.col("log_pred")).cast("int")
