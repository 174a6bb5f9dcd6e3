"""Model explanations: global permutation importance and per-recommendation Shapley values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions.errors import absolute_error
from aislecast.model.demand import DemandModel
from aislecast.model.inputs import INPUT_COLUMNS
from aislecast.operators.actions import ActionSpace, apply_action, with_candidate_price
from aislecast.operators.decisions import select_best_actions
from aislecast.operators.scorers import Scorer
from aislecast.schemas import ACTION, CATEGORICAL_INPUTS, KEY, PATTERN, SERIES_KEY

ROWS_PER_PERMUTATION_BUCKET = 1000

# The levers (features that a buyer controls) and their baseline values: full price, no promotion.
BASELINE_ACTION = {"price_mult": 1.0, **dict.fromkeys(PATTERN, 0.0)}
EFFECTS = {
    "units_effect": "units_pred",
    "revenue_effect": "revenue_pred",
    "score_effect": "score_penalised",
}


def permutation_importance(
    model: DemandModel, holdout_df: DataFrame, seed: int = 42
) -> DataFrame:
    """Rank features by the holdout MAE after permuting each one separately, without refitting.

    All 26 features share one permutation: each row is assigned a donor row and scored once per substituted value.
    The per-row change in error is averaged, rather than the error itself, so features with no effect tie exactly.
    """
    columns = list(INPUT_COLUMNS.values())
    error = absolute_error(F.col("units"), F.col("units_pred"))
    baseline_df = model.score(
        _with_permuted_values(
            model.encode(holdout_df), columns, holdout_df.count(), seed
        )
    )
    feature_indices = F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1)))
    permuted_df = (
        baseline_df.withColumn("base_error", error)
        .withColumn("place", feature_indices)
        .selectExpr(
            "place",
            "units",
            "base_error",
            *[
                f"IF(place = {idx}, donor.{name}, {name}) AS {name}"
                for idx, name in enumerate(columns)
            ],
        )
    )
    errors_df = (
        model.score(permuted_df)
        .groupBy("place")
        .agg(
            F.avg("base_error").alias("base_error"),
            F.avg(error - F.col("base_error")).alias("rise"),
        )
    )
    # Only one row per feature remains, so the unpartitioned windows are cheap.
    feature_name = F.get(F.lit(list(INPUT_COLUMNS)), "place")
    base_mae = F.first("base_error").over(Window.orderBy("place"))
    importance_df = errors_df.select(
        feature_name.alias("input_name"),
        F.when(feature_name.isin(*CATEGORICAL_INPUTS), "categorical")
        .otherwise("numeric")
        .alias("kind"),
        base_mae.alias("base_mae"),
        (base_mae + F.col("rise")).alias("shuffled_mae"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("shuffled_mae"), "input_name"))
    return importance_df.withColumn("importance_rank", rank)


def _with_permuted_values(
    rows: DataFrame, columns: Sequence[str], num_rows: int, seed: int
) -> DataFrame:
    """Add a ``donor`` struct of permuted values, by shifting rows cyclically within small, seeded hash buckets."""
    row_hash = F.xxhash64(F.lit(seed), *KEY)
    bucketed_df = rows.withColumns(
        {
            "_draw": row_hash,
            "_ring": F.pmod(
                row_hash, F.lit(num_rows // ROWS_PER_PERMUTATION_BUCKET + 1)
            ),
        }
    )
    window = Window.partitionBy("_ring").orderBy("_draw", *KEY)
    values = F.struct(*columns)
    return bucketed_df.withColumn(
        "donor", F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    )


def explain_recommendations(
    contexts_df: DataFrame, action_space: ActionSpace, scorer: Scorer
) -> DataFrame:
    """Attribute each recommendation's uplift over the baseline (full price, no promotion) to the levers it changes.

    The rest of the context is identical for both actions, so only the price and the three promotion flags can
    account for the difference. Scoring all coalitions of changed levers (at most 16) gives exact Shapley values:
    a recommendation's effects sum to its total uplift in units, revenue and penalised score.
    ``effect_rank`` 1 is the lever that contributes most to the policy's objective. A recommendation that matches the
    baseline has one row, with ``input_name`` 'none'.
    """
    # Bit i of the mask is set if lever i differs from its baseline.
    changed_mask = sum(
        F.when(F.col(lever) != baseline, 1 << bit).otherwise(0)
        for bit, (lever, baseline) in enumerate(BASELINE_ACTION.items())
    )
    recommendations_df = select_best_actions(contexts_df, action_space, scorer).select(
        "policy",
        *KEY,
        changed_mask.alias("moves"),
        F.array(*BASELINE_ACTION).alias("recommended"),
    )
    scored_df = action_space.add_objectives(
        scorer(
            _build_coalitions(contexts_df.join(recommendations_df, list(SERIES_KEY)))
        )
    )
    per_lever_df = scored_df.withColumn(
        "lever", F.explode_outer(_coalition_members("moves", len(BASELINE_ACTION)))
    ).withColumns(
        {
            "recommended_value": F.get("recommended", "lever"),
            "weight": _shapley_weight(),
        }
    )
    effects_df = per_lever_df.groupBy(
        *SERIES_KEY, "policy", "lever", "recommended_value"
    ).agg(
        *[
            F.sum(F.col("weight") * F.col(metric)).alias(name)
            for name, metric in EFFECTS.items()
        ]
    )
    objective = F.when(F.col("policy") == "penalised", F.col("score_effect")).otherwise(
        F.col("revenue_effect")
    )
    rank = F.row_number().over(
        Window.partitionBy(*SERIES_KEY, "policy").orderBy(objective.desc(), "lever")
    )
    return effects_df.select(
        "policy",
        *KEY,
        F.coalesce(F.get(F.lit(list(BASELINE_ACTION)), "lever"), F.lit("none")).alias(
            "input_name"
        ),
        F.get(F.lit(list(BASELINE_ACTION.values())), "lever").alias("baseline_value"),
        "recommended_value",
        *EFFECTS,
        rank.alias("effect_rank"),
    )


def _build_coalitions(recommendations_df: DataFrame) -> DataFrame:
    """Generate one candidate per subset of the ``moves`` bitmask, storing the subset's mask in ``made``."""
    subsets = F.filter(
        F.sequence(F.lit(0), "moves"),
        lambda mask: mask.bitwiseAND(F.col("moves")) == mask,
    )
    lever_values = {
        lever: F.when(F.getbit("made", F.lit(bit)) == 1, F.get("recommended", bit))
        .otherwise(baseline)
        .cast(ACTION[lever])
        for bit, (lever, baseline) in enumerate(BASELINE_ACTION.items())
    }
    return apply_action(
        with_candidate_price(
            recommendations_df.withColumn("made", F.explode(subsets)).withColumns(
                lever_values
            )
        )
    )


def _coalition_members(mask_col: str, num_bits: int) -> Column:
    return F.filter(
        F.lit(list(range(num_bits))), lambda bit: F.getbit(mask_col, bit) == 1
    )


def _shapley_weight() -> Column:
    """Return the signed weight of a coalition's value in the Shapley value of ``lever``."""
    num_changed = F.bit_count("moves")
    coalition_size = F.bit_count("made")
    includes_lever = F.getbit("made", "lever") == 1
    num_others = F.when(includes_lever, coalition_size - 1).otherwise(coalition_size)
    weight = (
        F.factorial(num_others)
        * F.factorial(num_changed - num_others - 1)
        / F.factorial(num_changed)
    )
    return F.when(num_changed == 0, 0.0).when(includes_lever, weight).otherwise(-weight)
