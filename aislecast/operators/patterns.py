"""Candidate promotion patterns: the combinations of feature, display and price reduction flags observed in history.

Three binary flags give at most eight patterns, so they are embedded in the query plan as a literal to avoid a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions.literals import nested_literal
from aislecast.operators.features import add_promo_flags
from aislecast.operators.split import HISTORY_SHARE, TimeCutoff, cut_day
from aislecast.schemas import PATTERN, WEEK

MAX_PATTERNS = 2 ** len(PATTERN)
PATTERNS_TYPE = "array<struct<pattern_rank:int, promo_feature:tinyint, promo_display:tinyint, promo_tpr_only:tinyint>>"


class Pattern(NamedTuple):
    """A combination of three promotion flags and its rank by historical frequency."""

    pattern_rank: int
    promo_feature: int
    promo_display: int
    promo_tpr_only: int

    @property
    def is_promo(self) -> bool:
        return any(getattr(self, flag) for flag in PATTERN)


@dataclass(frozen=True)
class HistoryProfile:
    """Panel summary used for decisions: the history cutoff, the ranked patterns and the holdout row count."""

    cut: TimeCutoff
    patterns: tuple[Pattern, ...]
    holdout_rows: int


def promo_pattern_counts(
    panel: DataFrame, quantile: float = HISTORY_SHARE
) -> DataFrame:
    """Return each historical pattern's row count ``n`` and ``pattern_rank``, plus ``cut_day`` and ``panel_rows``.

    Patterns are ranked by count descending, then flags ascending. A single scan reduces the panel to at most eight
    counts per date, from which the cutoff, totals and ranks are derived.
    """
    date_counts = (
        add_promo_flags(panel).groupBy(WEEK, *PATTERN).agg(F.count("*").alias("n"))
    )
    summary = date_counts.agg(
        cut_day(quantile, F.col("n")).alias("cut_day"),
        F.sum("n").alias("panel_rows"),
        F.collect_list(F.struct("*")).alias("days"),
    )
    totals = (
        summary.select("cut_day", "panel_rows", F.inline("days"))
        .filter(F.unix_date(WEEK) <= F.col("cut_day"))
        .groupBy(*PATTERN, "cut_day", "panel_rows")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(
        Window.partitionBy("cut_day").orderBy(F.desc("n"), *PATTERN)
    )
    return totals.select(
        *PATTERN, "n", rank.alias("pattern_rank"), "cut_day", "panel_rows"
    )


def profile_history(
    panel: DataFrame, quantile: float = HISTORY_SHARE
) -> HistoryProfile:
    """Compute the history cutoff and ranked patterns of a panel or feature DataFrame."""
    counts = promo_pattern_counts(panel, quantile).take(MAX_PATTERNS + 1)
    if len(counts) > MAX_PATTERNS:
        raise ValueError("promotion flags must be 0 or 1; land the transactions first")
    if not counts:
        return HistoryProfile(TimeCutoff(None), (), 0)
    patterns = sorted(
        Pattern(*(row[name] for name in Pattern._fields)) for row in counts
    )
    return HistoryProfile(
        TimeCutoff(counts[0].cut_day),
        tuple(patterns),
        counts[0].panel_rows - sum(row.n for row in counts),
    )


def pattern_array(patterns: Sequence[Pattern]) -> Column:
    """Return the patterns as a literal array of structs, where each pattern's position is its rank."""
    return nested_literal(
        [pattern._asdict() for pattern in sorted(patterns)], PATTERNS_TYPE
    )


def is_eligible_pattern(
    pattern_rank: Column, patterns: Sequence[Pattern], max_rank: Column | int
) -> Column:
    """Return whether a pattern ranks within ``max_rank``. The most frequent promotion is always eligible."""
    top_promo_rank = min(
        (pattern.pattern_rank for pattern in patterns if pattern.is_promo), default=0
    )
    return (pattern_rank <= max_rank) | (pattern_rank == top_promo_rank)


def expand_promo_patterns(
    rows: DataFrame, patterns: Sequence[Pattern], max_rank: Column | int
) -> DataFrame:
    """Explode each row into one row per eligible pattern, replacing the observed promotion flags."""
    expanded = rows.drop(*PATTERN).select("*", F.inline(pattern_array(patterns)))
    return expanded.filter(
        is_eligible_pattern(F.col("pattern_rank"), patterns, max_rank)
    )
