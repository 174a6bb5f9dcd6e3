"""Evaluate the decision job under multiple stored policy configs in a single pass over the contexts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aislecast.functions.numbers import finite_or_null
from aislecast.operators.actions import ActionSpace
from aislecast.operators.decisions import POLICIES, best_per_policy, unpivot_policies
from aislecast.operators.patterns import Pattern, expand_promo_patterns
from aislecast.operators.reports import decision_rates
from aislecast.operators.scorers import Scorer
from aislecast.schemas import PATTERN, POLICY_SETTINGS
from aislecast.session import create_small_dataframe
from aislecast.settings import PolicySettings

log = logging.getLogger(__name__)

MAX_LOGGED_ERRORS = 20


@dataclass(frozen=True)
class Scenarios:
    """Policy configs split into ``valid`` (config ID and ``settings`` struct) and ``invalid`` (config ID only)."""

    valid: DataFrame
    invalid: DataFrame

    @classmethod
    def load(cls, configs: DataFrame) -> "Scenarios":
        """Load and validate a config table of any size, replacing null or non-finite settings with defaults.

        Invalid configs do not fail the job. The first few are logged, and ``candidate_counts`` lists them all.
        """
        settings = F.struct(
            *[
                _setting_or_default(name, dtype).alias(name)
                for name, dtype in POLICY_SETTINGS.items()
            ]
        )
        resolved_configs = configs.select("config_id", settings.alias("settings"))
        multipliers_col = "settings.price_multipliers"
        is_valid = (F.size(multipliers_col) > 0) & F.forall(
            multipliers_col, lambda value: finite_or_null(value).isNotNull()
        )
        invalid_ids = resolved_configs.filter(~is_valid).select("config_id")
        for (config_id,) in invalid_ids.take(MAX_LOGGED_ERRORS):
            log.warning(
                "policy config %s is invalid: its multipliers are none, or not all finite",
                config_id,
            )
        return cls(resolved_configs.filter(is_valid), invalid_ids)

    def expand(self, rows: DataFrame) -> DataFrame:
        """Cross join the rows with the valid configs. Spark broadcasts the configs only if their estimated size is small."""
        return rows.crossJoin(self.valid)

    def action_space(self, patterns: Sequence[Pattern] = ()) -> ActionSpace:
        """Return an action space configured by each row's ``settings`` column."""
        return ActionSpace(patterns, F.col("settings"))

    def most_candidates(self, patterns: Sequence[Pattern]) -> int:
        """Return the maximum number of candidates per context, summed over all valid configs."""
        action_space = self.action_space(patterns)
        return (
            self.valid.agg(
                F.sum(
                    F.size("settings.price_multipliers")
                    * action_space.offered_patterns()
                )
            ).first()[0]
            or 0
        )


def promo_action_sets(configs: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return the eligible patterns for each config; ``forced`` flags the promotion included despite exceeding the cap."""
    cap = F.coalesce("promo_combo_cap", F.lit(PolicySettings.promo_combo_cap))
    eligible_patterns = expand_promo_patterns(configs, patterns, cap)
    return eligible_patterns.select(
        "config_id",
        "pattern_rank",
        *PATTERN,
        (F.col("pattern_rank") > cap).alias("forced")
    )


def allowed_prices(contexts: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Return the allowed candidate prices for each context and valid config."""
    return scenarios.action_space().expand_price_grid(scenarios.expand(contexts))


def candidate_counts(
    contexts: DataFrame, scenarios: Scenarios, patterns: Sequence[Pattern]
) -> DataFrame:
    """Compute the decision job size for each config without scoring. Counts are null for invalid configs.

    Whether a price is allowed depends only on the base price, so contexts are pre-aggregated by base price. A
    zero-count placeholder row ensures that every config appears in the output even when there are no contexts.
    """
    size_aggs = _job_size_aggregates(scenarios.action_space(patterns), F.col("count"))
    valid_counts = (
        scenarios.expand(_count_by_base_price(contexts))
        .groupBy("config_id")
        .agg(F.lit("ok").alias("status"), *size_aggs)
    )
    return valid_counts.unionByName(
        scenarios.invalid.withColumn("status", F.lit("invalid")),
        allowMissingColumns=True,
    )


def compute_job_size(contexts: DataFrame, action_space: ActionSpace) -> Row:
    """Compute the same counts as ``candidate_counts`` for a single config."""
    return (
        _count_by_base_price(contexts)
        .agg(*_job_size_aggregates(action_space, F.col("count")))
        .first()
    )


def evaluate_policy_scenarios(
    contexts: DataFrame,
    scenarios: Scenarios,
    patterns: Sequence[Pattern],
    scorer: Scorer,
) -> DataFrame:
    """Compute promotion rate, discount depth and predicted revenue for each valid config and policy."""
    action_space = scenarios.action_space(patterns)
    # Join the settings back after selecting the best candidates to avoid carrying them through the sort.
    best_candidates = best_per_policy(
        action_space.score_candidates(scenarios.expand(contexts), scorer), "config_id"
    )
    return (
        unpivot_policies(
            best_candidates.join(scenarios.valid, "config_id"), action_space
        )
        .groupBy("config_id", "policy")
        .agg(
            *decision_rates(),
            F.avg("price_mult").alias("mean_price_mult"),
            F.sum("revenue_pred").alias("revenue_pred")
        )
    )


def _setting_or_default(name: str, dtype: str) -> Column:
    default = getattr(PolicySettings, name)
    configured_value = finite_or_null(F.col(name)) if dtype == "double" else F.col(name)
    return F.coalesce(
        configured_value,
        F.lit(list(default) if isinstance(default, tuple) else default).cast(dtype),
    )


def _count_by_base_price(contexts: DataFrame) -> DataFrame:
    placeholder = create_small_dataframe(
        contexts.sparkSession,
        [{"count": 0}],
        {"base_price": "double", "count": "bigint"},
    )
    return contexts.groupBy("base_price").count().union(placeholder)


def _job_size_aggregates(
    action_space: ActionSpace, context_count: Column
) -> list[Column]:
    pattern_count = action_space.offered_patterns()
    candidates_per_context = action_space.allowed_prices() * pattern_count
    return [
        F.sum(context_count).alias("contexts"),
        F.max(F.size(action_space.settings["price_multipliers"]))
        .cast("bigint")
        .alias("multipliers"),
        F.max(pattern_count).cast("bigint").alias("patterns"),
        F.sum(context_count * candidates_per_context).alias("candidates"),
        F.sum(
            F.when(candidates_per_context > 0, context_count * len(POLICIES)).otherwise(
                0
            )
        ).alias("recommendations"),
    ]
