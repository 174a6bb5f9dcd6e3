"""Numeric cleaning helpers and the log transform for the demand target."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide if the denominator is positive, else return 0. Null divided by a positive denominator is null."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def floor_at_zero(value: Column) -> Column:
    """Replace negative values with 0, preserving nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def zero_if_null(value: Column) -> Column:
    """Cast to double and replace nulls with 0."""
    return F.coalesce(value.cast("double"), F.lit(0.0))


def log_target(units: Column) -> Column:
    """Return the model's label, ln(1 + units), or null if units is null or negative."""
    return F.when(units >= 0, F.log1p(units))


def units_from_log(log_units: Column) -> Column:
    """Convert a log-scale value back to units, floored at 0."""
    return floor_at_zero(F.expm1(log_units))


def share(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows that meet the condition."""
    return F.avg(condition.cast("double"))
