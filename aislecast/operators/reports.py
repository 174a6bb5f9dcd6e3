"""Reports that compare policy decisions with each other and with observed store actions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from aislecast.functions.numbers import share, zero_if_null
from aislecast.functions.pricing import discount_bucket, is_full_price, rounded_discount
from aislecast.operators.actions import ActionSpace
from aislecast.operators.decisions import POLICIES, best_per_policy, select_best_actions
from aislecast.operators.scorers import Scorer
from aislecast.schemas import PATTERN, WEEK


def decision_rates() -> list[Column]:
    """Return aggregate expressions for the decision count, promotion rate and full-price share."""
    return [
        F.count("*").alias("decisions"),
        share(F.col("is_promo") > 0).alias("promo_rate"),
        share(is_full_price(F.col("discount_rec"))).alias("full_price_share"),
    ]


def rates_by_policy(recommendations: DataFrame) -> DataFrame:
    """Compute the decision count, promotion rate and full-price share per policy."""
    return recommendations.groupBy("policy").agg(*decision_rates())


def policy_rates(recommendations: DataFrame) -> DataFrame:
    """Compute ``rates_by_policy`` for the 'all', 'seg' and 'state' breakdowns in one pass. Nulls form their own group."""
    grouping_sets = [["policy"], ["policy", "seg"], ["policy", "state"]]
    breakdown = (
        F.when(F.grouping("seg") == 0, "seg")
        .when(F.grouping("state") == 0, "state")
        .otherwise("all")
    )
    rates = recommendations.groupingSets(grouping_sets, "policy", "seg", "state").agg(
        breakdown.alias("breakdown"),
        F.coalesce("seg", "state").alias("member"),
        *decision_rates()
    )
    return rates.drop("seg", "state")


def discount_histogram(recommendations: DataFrame) -> DataFrame:
    """Count rows (``n``) per policy and discount bucket. Bucket labels are formatted only after aggregation."""
    counts = recommendations.groupBy(
        "policy", rounded_discount(F.col("discount_rec")).alias("rounded")
    ).count()
    bucket = discount_bucket(F.col("rounded"))
    return counts.select(
        "policy", bucket.alias("discount_bucket"), F.col("count").alias("n")
    )


def share_within_policy(histogram: DataFrame) -> DataFrame:
    """Add each bucket's ``share`` of its policy's rows."""
    return histogram.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("policy"))
    )


def discount_pivot(
    shares: DataFrame, policies: Sequence[str] = tuple(POLICIES)
) -> DataFrame:
    """Pivot to one row per bucket and one share column per policy, filling missing shares with 0."""
    columns = [
        zero_if_null(F.max(F.when(F.col("policy") == name, F.col("share")))).alias(name)
        for name in policies
    ]
    return shares.groupBy("discount_bucket").agg(*columns)


def sort_report(report: DataFrame, sort_key: str) -> DataFrame:
    """Sort a small report (one row per policy or whole percent) and number its rows in ``row_no``."""
    return report.withColumn(
        "row_no", F.row_number().over(Window.orderBy(sort_key))
    ).orderBy(sort_key)


def compare_discounts(
    contexts: DataFrame, space: ActionSpace, scorer: Scorer
) -> DataFrame:
    """Compare each policy's discount distribution with the ``observed`` one, sorted by bucket label."""
    decisions = select_best_actions(
        contexts.withColumn("observed", F.col("discount_pct")),
        space,
        scorer,
        "observed",
    )
    # The observed discount appears on both policy rows of a context; use only one to avoid double counting.
    observed = F.when(F.col("policy") == "penalised", F.col("observed"))
    stacked = F.stack(
        F.lit(2), "policy", "discount_rec", F.lit("observed"), observed
    ).alias("policy", "discount_rec")
    columns = (*POLICIES, "observed")
    pivot = discount_pivot(
        share_within_policy(discount_histogram(decisions.select(stacked).dropna())),
        columns,
    )
    return sort_report(pivot, "discount_bucket").select(
        "discount_bucket", "row_no", *columns
    )


def policy_disagreement(
    contexts: DataFrame, space: ActionSpace, scorer: Scorer
) -> DataFrame:
    """Count contexts and sum the predicted revenue lost to the penalties for each pair of policy actions."""
    best_actions = best_per_policy(space.score_candidates(contexts, scorer))
    revenue_actions = space.spell_out(best_actions, "revenue_only").select(
        "penalised",
        F.col("price_mult").alias("revenue_mult"),
        F.col("is_promo").alias("revenue_promo"),
        F.col("revenue_pred").alias("best_revenue"),
    )
    action_pairs = space.spell_out(revenue_actions, "penalised").withColumnsRenamed(
        {"price_mult": "penalised_mult", "is_promo": "penalised_promo"}
    )
    revenue_loss = zero_if_null(F.col("best_revenue") - F.col("revenue_pred"))
    return action_pairs.groupBy(
        "revenue_mult", "revenue_promo", "penalised_mult", "penalised_promo"
    ).agg(F.count("*").alias("contexts"), F.sum(revenue_loss).alias("revenue_given_up"))


def recommendation_gain(
    contexts: DataFrame, space: ActionSpace, scorer: Scorer
) -> DataFrame:
    """Compare predicted revenue for the recommended and observed actions, by policy and category.

    Only contexts with a positive price and base price are included. Observed values are passed through with the
    candidates to avoid joining the decisions back to the contexts.
    """
    observed = {
        "was_promo": F.col("is_promo"),
        "revenue_unchanged": F.col("price") * F.col("units_pred"),
        "revenue_actual": F.col("price") * F.col("units"),
    }
    priced = contexts.filter((F.col("price") > 0) & (F.col("base_price") > 0))
    decisions = select_best_actions(
        scorer(priced).withColumns(observed).drop("units_pred"),
        space,
        scorer,
        "category",
        *observed
    )
    return decisions.groupBy("policy", "category").agg(
        F.count("*").alias("decisions"),
        F.count_if(F.col("is_promo") != F.col("was_promo")).alias("promo_switches"),
        F.sum("revenue_pred").alias("revenue_recommended"),
        F.sum("revenue_unchanged").alias("revenue_unchanged"),
        F.sum("revenue_actual").alias("revenue_actual"),
    )


def count_historical_support(decisions: DataFrame, history: DataFrame) -> DataFrame:
    """Count historical rows for each product and recommended action. A count of 0 indicates extrapolation.

    An action is a pattern plus a discount rounded to the nearest five percentage points. Only rows with a positive
    base price are included. Both sides are aggregated before the join.
    """
    action_keys = ["upc", *PATTERN, "discount_points"]

    def group_by_action(
        df: DataFrame, discount_col: str, *extra_keys: str
    ) -> GroupedData:
        points = 5 * F.rint(F.col(discount_col) * 20).cast("int")
        return (
            df.filter(F.col("base_price") > 0)
            .withColumn("discount_points", points)
            .groupBy(*extra_keys, *action_keys)
        )

    decision_counts = group_by_action(decisions, "discount_rec", "policy").agg(
        F.count("*").alias("decisions")
    )
    history_counts = group_by_action(history, "discount_pct").agg(
        F.count("*").alias("history_rows"), F.max(WEEK).alias("last_seen")
    )
    support = decision_counts.join(history_counts, action_keys, "left").fillna(
        {"history_rows": 0}
    )
    return support.select(*decision_counts.columns, "history_rows", "last_seen")


def response_curves(scored: DataFrame) -> DataFrame:
    """Compute mean predicted demand and revenue by product, price multiplier and pattern, for positive base prices."""
    return (
        scored.filter(F.col("base_price") > 0)
        .groupBy("upc", "price_mult", "pattern_rank")
        .agg(
            F.count("*").alias("contexts"),
            F.avg("price_rec").alias("mean_price"),
            F.avg("units_pred").alias("mean_units"),
            F.avg("revenue_pred").alias("mean_revenue"),
        )
    )
