"""Queries that generate and report on price and promotion recommendations using the formula scorer."""

from pyspark.sql import DataFrame, SparkSession

from aislecast.jobs import export, recommend, report
from aislecast.jobs.counts import publish_concurrently
from aislecast.operators import (
    accuracy,
    decisions,
    outcomes,
    patterns,
    planning,
    reports,
    scenarios,
)
from aislecast.operators.actions import repartition_contexts
from aislecast.operators.lookups import join_products, join_stores
from aislecast.operators.scorers import formula_scorer
from aislecast.plans.inputs import Inputs, max_default_candidates
from aislecast.plans.landing import merged_panel
from aislecast.schemas import ACTION, FLAGS, KEY
from aislecast.settings import STANDARD_POLICY, TRIAL_POLICY
from aislecast.sources.warehouse import Warehouse


def promo_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the historical promotion patterns, which define the candidate promotions."""
    return patterns.promo_pattern_counts(Inputs(spark, data_dir).panel).drop(
        "cut_day", "panel_rows"
    )


def sample_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded sample of exactly 200 holdout rows for quick policy trials."""
    inputs = Inputs(spark, data_dir)
    holdout = inputs.panel.filter(inputs.cut.is_holdout).select(
        *KEY, "units", "price", "base_price", *FLAGS
    )
    return decisions.sample_contexts(holdout, TRIAL_POLICY.sample_rows)


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every price and promotion candidate for each holdout row, so decisions can be audited."""
    inputs = Inputs(spark, data_dir)
    return inputs.actions.score_candidates(inputs.contexts, formula_scorer).select(
        *KEY, "pattern_rank", *ACTION
    )


def recommend_by_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the best allowed price and promotion for each holdout row under the revenue and penalised policies."""
    inputs = Inputs(spark, data_dir)
    return _build_recommendations(inputs, inputs.contexts)


def recommend_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each holdout row's best price and promotion by predicted margin, using the latest known unit cost."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.frame.replace(
        inputs.features.select(*KEY, "base_price", *FLAGS, "units_roll_4")
    )
    recommend.recommend_by_margin(
        warehouse, inputs.table("unit_costs"), STANDARD_POLICY, formula_scorer
    )
    return warehouse.margin_recommendations.read()


def export_recommendations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recommendations to CSV with store and product names, then read the export back."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    export.export_recommendations(
        warehouse,
        _build_recommendations(inputs, inputs.contexts),
        inputs.stores,
        inputs.products,
    )
    return warehouse.buyer_export.read()


def policy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write metrics and recommendations, run the report job on them, and return the union of its three tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    holdout = inputs.offers.filter(inputs.profile.cut.is_holdout)
    publish_concurrently(
        metrics=(warehouse.metrics, accuracy.holdout_metrics(formula_scorer(holdout))),
        recommendations=(
            warehouse.recommendations,
            _build_recommendations(inputs, inputs.contexts),
        ),
    )
    report.policy_report(warehouse)
    return report.build_combined_report(warehouse)


def policy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's promotion rate and full-price share overall, by store segment and by state."""
    inputs = Inputs(spark, data_dir)
    return reports.policy_rates(_build_recommendations(inputs, inputs.contexts))


def sampled_policy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recommendations for 200 sampled contexts and estimate each policy's promotion rate and full-price share."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    sample = decisions.sample_contexts(inputs.contexts, TRIAL_POLICY.sample_rows)
    warehouse.recommendations.replace(_build_recommendations(inputs, sample))
    return reports.rates_by_policy(warehouse.recommendations.read())


def discount_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the discount distributions of both policies with the observed distribution."""
    inputs = Inputs(spark, data_dir)
    return reports.compare_discounts(inputs.contexts, inputs.actions, formula_scorer)


def policy_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decisions under the penalised and revenue policies, including the predicted revenue lost to penalties."""
    inputs = Inputs(spark, data_dir)
    return reports.policy_disagreement(inputs.contexts, inputs.actions, formula_scorer)


def recommendation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted revenue of recommended and observed actions by policy and category."""
    inputs = Inputs(spark, data_dir)
    contexts = repartition_contexts(
        join_products(inputs.holdout, inputs.products),
        max_default_candidates(inputs.profile),
    )
    return reports.recommendation_gain(contexts, inputs.actions, formula_scorer)


def action_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical occurrences of each product's recommended actions to detect extrapolation."""
    inputs = Inputs(spark, data_dir)
    best_actions = decisions.select_best_actions(
        inputs.contexts, inputs.actions, formula_scorer
    )
    return reports.count_historical_support(
        best_actions, inputs.offers.filter(inputs.profile.cut.is_history)
    )


def promo_action_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible promotion patterns for each stored policy config."""
    inputs = Inputs(spark, data_dir)
    return scenarios.promo_action_sets(
        inputs.table("policy_configs"), inputs.profile.patterns
    )


def expand_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed candidate prices for each holdout row and valid policy config."""
    inputs = Inputs(spark, data_dir)
    prices = scenarios.allowed_prices(
        inputs.panel.filter(inputs.cut.is_holdout), inputs.scenarios
    )
    return prices.select(
        "config_id", *KEY, "mult_rank", "price_mult", "price_rec", "discount_rec"
    )


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision job size for each stored policy config."""
    inputs = Inputs(spark, data_dir)
    holdout = inputs.offers.filter(inputs.profile.cut.is_holdout)
    return scenarios.candidate_counts(
        holdout, inputs.scenarios, inputs.profile.patterns
    )


def policy_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion rate, discount depth and predicted revenue for each valid policy config."""
    inputs = Inputs(spark, data_dir)
    profile = inputs.profile
    configs = inputs.scenarios
    contexts = repartition_contexts(
        inputs.holdout, profile.holdout_rows * configs.most_candidates(profile.patterns)
    )
    return scenarios.evaluate_policy_scenarios(
        contexts, configs, profile.patterns, formula_scorer
    )


def limit_promos_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top two products per store and week by predicted revenue gain from a promotion."""
    inputs = Inputs(spark, data_dir)
    return planning.limit_promos_per_store(
        inputs.contexts, inputs.actions, formula_scorer
    )


def calibrate_promo_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest promotion penalty for each week that keeps the promotion rate at or below 10%."""
    inputs = Inputs(spark, data_dir)
    return planning.calibrate_promo_penalty(
        inputs.contexts, inputs.actions, formula_scorer
    )


def promo_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal action sequence for each series over the holdout, with no consecutive promotions."""
    inputs = Inputs(spark, data_dir)
    return planning.optimize_promo_calendar(
        inputs.contexts, inputs.actions, formula_scorer
    )


def multi_week_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next eight weeks under the penalised policy, feeding each week's predictions into later weeks."""
    inputs = Inputs(spark, data_dir)
    return planning.build_multi_week_plan(
        inputs.next_week, inputs.actions, formula_scorer
    )


def track_plan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the eight-week plan with the sales feed to report store compliance and actual sales."""
    return outcomes.compare_plan_to_actuals(
        multi_week_plan(spark, data_dir), merged_panel(Inputs(spark, data_dir))
    )


def _build_recommendations(inputs: Inputs, contexts: DataFrame) -> DataFrame:
    """Build recommendations, joining store columns after action selection because the formula does not use them."""
    best_actions = decisions.select_best_actions(
        contexts, inputs.actions, formula_scorer
    )
    return decisions.format_recommendations(join_stores(best_actions, inputs.stores))
