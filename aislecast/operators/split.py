"""Out-of-time split: earlier weeks form the training history and later weeks form the holdout."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.functions.literals import date_literal
from aislecast.schemas import WEEK

HISTORY_SHARE = 0.8


@dataclass(frozen=True)
class TimeCutoff:
    """A split cutoff in days since 1970-01-01. ``day`` may be fractional, and is None for an empty table.

    The predicates compare the week with a date literal, so they are pushed down to the Parquet scan.
    """

    day: float | None

    @property
    def is_history(self) -> Column:
        return F.col(WEEK) <= self._last_history_date()

    @property
    def is_holdout(self) -> Column:
        return F.col(WEEK) > self._last_history_date()

    @property
    def side(self) -> Column:
        return F.when(self.is_history, "history").otherwise("holdout")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into history and holdout. Compute lag features first, so early holdout rows can use earlier weeks."""
        return rows.filter(self.is_history), rows.filter(self.is_holdout)

    def _last_history_date(self) -> Column:
        return date_literal(None if self.day is None else math.floor(self.day))


def cut_day(quantile: float, row_count: Column) -> Column:
    """Return an aggregate for the exact, interpolated date quantile, weighted by the row count per date."""
    return F.percentile(F.unix_date(WEEK), quantile, row_count)


def time_cutoffs(panel: DataFrame, quantiles: Sequence[float]) -> list[TimeCutoff]:
    """Compute date quantiles over rows rather than distinct weeks. Each task shuffles only one count per date."""
    date_counts = panel.groupBy(WEEK).count()
    return [
        TimeCutoff(day)
        for day in date_counts.agg(
            *[cut_day(quantile, F.col("count")) for quantile in quantiles]
        ).first()
    ]


def time_cutoff(panel: DataFrame, quantile: float = HISTORY_SHARE) -> TimeCutoff:
    """Return the cutoff that assigns approximately the given fraction of rows to history."""
    return time_cutoffs(panel, [quantile])[0]


def time_split(
    df: DataFrame, quantile: float = HISTORY_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Split into history and holdout on a week boundary. A single-week table has an empty holdout."""
    return time_cutoff(df, quantile).split(df)


def max_epoch_day(rows: DataFrame) -> int | None:
    """Return the latest date as days since 1970-01-01, or None if the DataFrame is empty."""
    return rows.agg(F.unix_date(F.max(WEEK))).first()[0]
