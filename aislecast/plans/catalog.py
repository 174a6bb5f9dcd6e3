"""Discover the named queries available to the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislecast.plans import (
    accuracy,
    decisions,
    deliveries,
    features,
    landing,
    models,
    quality,
    streams,
)

MODULES = (deliveries, landing, quality, features, accuracy, decisions, models, streams)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``MODULES`` whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
