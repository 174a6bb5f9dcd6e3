"""Select a price and a promotion for each context under two policies.

Recommendations rely on predictions from observed correlations; they are not causal estimates.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.operators.actions import ActionSpace, select_best_candidates, bid
from aislecast.operators.ordering import limit_rows
from aislecast.operators.patterns import profile_history
from aislecast.operators.scorers import Scorer
from aislecast.schemas import KEY, RECOMMENDATIONS
from aislecast.settings import STANDARD_POLICY, PolicySettings

# Maps each policy to the objective column it maximises.
POLICIES = {"revenue_only": "revenue_pred", "penalised": "score_penalised"}

# Maps store columns to their names in the recommendations output.
STORE_LABELS = {"seg_value_name": "seg", "address_state_prov_code": "state"}

SAMPLE_SEED = 42


def sample_contexts(
    contexts: DataFrame, n: int | None, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample exactly ``n`` contexts uniformly, or return all of them if there are fewer or ``n`` is None.

    Selects the rows with the lowest hashes of seed and key, so the sample is independent of partitioning and row order.
    """
    if n is None:
        return contexts
    hashed = contexts.withColumn("_draw", F.md5(F.concat_ws("|", F.lit(seed), *KEY)))
    return limit_rows(hashed, n, ["_draw", *KEY]).drop("_draw", "row_no")


def best_per_policy(
    scored: DataFrame, *extra_cols: str, policies: Mapping[str, str] = POLICIES
) -> DataFrame:
    """Return one row per context, with each policy's best ranking struct in a column named after the policy."""
    return select_best_candidates(
        scored,
        *extra_cols,
        **{name: bid(objective) for name, objective in policies.items()}
    )


def unpivot_policies(
    best: DataFrame, space: ActionSpace, policies: Mapping[str, str] = POLICIES
) -> DataFrame:
    """Unpivot the output of ``best_per_policy`` to one row per ``policy`` and context, with the action's columns."""
    structs = F.array(
        *[
            F.struct(F.lit(policy).alias("policy"), F.col(policy).alias("bid"))
            for policy in policies
        ]
    )
    return space.spell_out(best.select("*", F.inline(structs)).drop(*policies), "bid")


def select_best_actions(
    contexts: DataFrame, space: ActionSpace, scorer: Scorer, *extra_cols: str
) -> DataFrame:
    """Select the best action per policy and context, passing through the context's ``extra_cols``.

    A context is dropped if all its candidate prices violate the discount cap.
    """
    return unpivot_policies(
        best_per_policy(space.score_candidates(contexts, scorer), *extra_cols), space
    )


def format_recommendations(decisions: DataFrame) -> DataFrame:
    """Select the 16 buyer-facing output columns. ``decisions`` must include the store's segment and state."""
    return decisions.withColumnsRenamed(STORE_LABELS).select(*RECOMMENDATIONS)


def recommend(contexts: DataFrame, space: ActionSpace, scorer: Scorer) -> DataFrame:
    """Generate recommendations under both policies. ``contexts`` must include the store columns."""
    return format_recommendations(
        select_best_actions(contexts, space, scorer, *STORE_LABELS)
    )


def recommend_actions(
    features: DataFrame, scorer: Scorer, settings: PolicySettings = STANDARD_POLICY
) -> DataFrame:
    """Generate recommendations under both policies for the holdout, sampled if ``settings.sample_rows`` is set."""
    profile = profile_history(features)
    contexts = sample_contexts(
        features.filter(profile.cut.is_holdout), settings.sample_rows
    )
    return recommend(contexts, ActionSpace.of(profile.patterns, settings), scorer)
