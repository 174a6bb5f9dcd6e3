"""Select prices and promotions by predicted margin for products with a known unit cost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions.numbers import finite_or_null
from aislecast.operators.actions import ActionSpace
from aislecast.operators.decisions import best_per_policy, unpivot_policies
from aislecast.operators.keys import join_key_aggregates
from aislecast.operators.scorers import Scorer
from aislecast.schemas import MARGIN_RECOMMENDATIONS, WEEK

# Maps each policy to the objective column it maximises.
MARGIN_POLICIES = {"margin_only": "margin_pred", "margin_penalised": "score_margin"}


def is_valid_cost() -> Column:
    """Return whether a cost record has a date, a UPC and a finite positive cost. The result is never null."""
    is_positive = (finite_or_null(F.col("unit_cost")) > 0).eqNullSafe(True)
    return F.col(WEEK).isNotNull() & F.col("upc").isNotNull() & is_positive


def with_unit_cost(contexts: DataFrame, costs: DataFrame) -> DataFrame:
    """As-of join the product's latest valid ``unit_cost`` on or before the week, or null. Ties use the last record.

    Costs are forward-filled over one row per product and date, which avoids skew from high-volume products.
    """
    valid_costs = costs.filter(is_valid_cost()).select(
        "upc", WEEK, "src_row", "unit_cost"
    )
    grouped = valid_costs.unionByName(
        contexts.select("upc", WEEK), allowMissingColumns=True
    ).groupBy("upc", WEEK)
    date_costs = grouped.agg(F.max_by("unit_cost", "src_row").alias("unit_cost"))
    filled_cost = F.last("unit_cost", ignorenulls=True).over(
        Window.partitionBy("upc").orderBy(WEEK)
    )
    return join_key_aggregates(
        contexts.drop("unit_cost"),
        date_costs.withColumn("unit_cost", filled_cost),
        ["upc", WEEK],
        "left",
    )


def decide_by_margin(
    contexts: DataFrame, space: ActionSpace, scorer: Scorer
) -> DataFrame:
    """Select the best action under each margin policy for contexts with a ``unit_cost`` column.

    The unit cost replaces the discount penalty; 'margin_penalised' still applies the promotion penalty. If the
    cost or base price is missing, the margin is null and the first candidate is selected.
    """
    margin = F.col("units_pred") * (F.col("price_rec") - F.col("unit_cost"))
    objectives = {
        "margin_pred": margin,
        "score_margin": margin - space.settings["lambda_promo"] * F.col("is_promo"),
    }
    scored = space.score_candidates(contexts, scorer).withColumns(objectives)
    best_actions = best_per_policy(scored, "unit_cost", policies=MARGIN_POLICIES)
    return (
        unpivot_policies(best_actions, space, MARGIN_POLICIES)
        .withColumns(objectives)
        .select(*MARGIN_RECOMMENDATIONS)
    )
