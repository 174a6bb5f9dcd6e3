"""Retail demand forecasting and price and promotion optimisation on Spark."""

from aislecast.settings import (
    FULL_MODEL,
    QUICK_MODEL,
    STANDARD_POLICY,
    TRIAL_POLICY,
    ModelSettings,
    PolicySettings,
)

__all__ = [
    "FULL_MODEL",
    "QUICK_MODEL",
    "STANDARD_POLICY",
    "TRIAL_POLICY",
    "ModelSettings",
    "PolicySettings",
]
