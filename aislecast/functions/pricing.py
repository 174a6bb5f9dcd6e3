"""Column expressions for discounts, promotions and pricing objective functions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislecast.functions.numbers import clip, safe_divide


def candidate_discount(base_price: Column, price: Column) -> Column:
    """Return the discount as a fraction of a positive base price, else 0. A price increase gives a negative value."""
    return safe_divide(base_price - price, base_price)


def observed_discount(base_price: Column, price: Column) -> Column:
    """Return the actual discount, clipped to [-1, 1] to limit the impact of mistyped prices."""
    return clip(candidate_discount(base_price, price), -1.0, 1.0)


def any_promo(*flag_cols: str) -> Column:
    """Return 1 if any flag column equals 1, else 0. Null and out-of-range flags are ignored."""
    return (
        F.when(reduce(operator.or_, [F.col(name) == 1 for name in flag_cols]), 1)
        .otherwise(0)
        .cast("tinyint")
    )


def predicted_revenue(units: Column, price: Column) -> Column:
    """Return predicted units times price, or null if the price is null."""
    return units * price


def penalised_score(
    revenue: Column,
    discount: Column,
    is_promo: Column,
    lambda_discount: Column | float,
    lambda_promo: Column | float,
) -> Column:
    """Return revenue minus penalties for discount depth (margin pressure) and promotion (limited space)."""
    return revenue - discount * lambda_discount - is_promo * lambda_promo


def rounded_discount(discount: Column) -> Column:
    """Round the discount to the nearest whole percent, half to even. Adding 0.0 normalises -0.0 to 0.0."""
    return F.rint(discount * 100) / 100 + 0.0


def discount_bucket(discount: Column) -> Column:
    """Format the rounded discount as a report label, such as '0.0', '0.05' or '0.1'."""
    return rounded_discount(discount).cast("string")


def is_full_price(discount: Column) -> Column:
    """Return whether the discount rounds to zero percent."""
    return rounded_discount(discount) == 0
