"""Forecast error metrics, computed on unit sales rather than on the model's log scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Avoids division by zero when both the forecast and the actual value are 0.
SMAPE_EPSILON = 1e-6


def absolute_error(actual: Column, forecast: Column) -> Column:
    """Return the absolute forecast error in units."""
    return F.abs(forecast - actual)


def symmetric_error(actual: Column, forecast: Column) -> Column:
    """Return the absolute error divided by the mean magnitude of forecast and actual, ranging from 0 to 2."""
    return (
        2.0
        * absolute_error(actual, forecast)
        / (F.abs(actual) + F.abs(forecast) + SMAPE_EPSILON)
    )


def mae(actual: Column, forecast: Column) -> Column:
    """Aggregate function: return the mean absolute error."""
    return F.avg(absolute_error(actual, forecast))


def smape(actual: Column, forecast: Column) -> Column:
    """Aggregate function: return the symmetric mean absolute percentage error as a fraction."""
    return F.avg(symmetric_error(actual, forecast))
