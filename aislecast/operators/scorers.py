"""Demand scorers: callables that add a ``units_pred`` column to a DataFrame of model inputs.

A scorer receives the candidate action in ``price``, ``discount_pct``, ``is_promo`` and the three pattern flags,
along with the context columns. It must preserve every row and column, and return finite predictions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.functions.numbers import floor_at_zero, zero_if_null

Scorer = Callable[[DataFrame], DataFrame]

# Relative demand uplift per unit of discount and per promotion flag, used by the formula scorer.
DISCOUNT_UPLIFT = 2.0
FLAG_UPLIFTS = {"promo_feature": 0.10, "promo_display": 0.06, "promo_tpr_only": 0.02}


def formula_scorer(rows: DataFrame) -> DataFrame:
    """Predict demand from the trailing mean and fixed uplifts, so policies can be tested without a trained model."""
    demand_multiplier = 1 + DISCOUNT_UPLIFT * zero_if_null(F.col("discount_pct"))
    for flag, uplift in FLAG_UPLIFTS.items():
        demand_multiplier += uplift * F.col(flag)
    return rows.withColumn(
        "units_pred", floor_at_zero((1 + F.col("units_roll_4")) * demand_multiplier)
    )


def trailing_mean_scorer(rows: DataFrame) -> DataFrame:
    """Predict the mean of the previous four rows, ignoring the action. This is the baseline for model evaluation."""
    return rows.withColumn("units_pred", F.col("units_roll_4"))
