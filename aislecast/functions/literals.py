"""Literal expressions for small constants, such as a date or a list of promotion patterns."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(epoch_day: int | None) -> Column:
    """Build a date literal from days since 1970-01-01. Unlike Python dates, epoch days cover Spark's full range."""
    return F.expr(f"date_from_unix_date({_sql(epoch_day)})")


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal of the given SQL type from nested lists and dictionaries of numbers."""
    return F.expr(_sql(value)).cast(data_type)


def _sql(value: Any) -> str:
    if isinstance(value, dict):
        return (
            "named_struct("
            + ", ".join(f"'{name}', {_sql(item)}" for name, item in value.items())
            + ")"
        )
    if isinstance(value, (list, tuple)):
        return "array(" + ", ".join(map(_sql, value)) + ")"
    return json.dumps(value) + ("D" if isinstance(value, float) else "")
