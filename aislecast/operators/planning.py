"""Plan interdependent decisions: promotion slot limits, weekly budgets, cooldown weeks and multi-week horizons."""

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions.numbers import clip, zero_if_null
from aislecast.operators.actions import ActionSpace, best_with_and_without_promo, bid
from aislecast.operators.features import advance_week
from aislecast.operators.keys import top_n_per_key
from aislecast.operators.scorers import Scorer
from aislecast.schemas import (
    ACTION,
    DEMAND_HISTORY,
    KEY,
    PATTERN,
    SERIES,
    SERIES_KEY,
    WEEK,
)
from aislecast.sources.scratch import checkpoint

MAX_PROMO_PENALTY = 100_000


def limit_promos_per_store(
    contexts: DataFrame, space: ActionSpace, scorer: Scorer, slots: int = 2
) -> DataFrame:
    """Allocate each store's weekly promotion slots to the products with the largest predicted revenue gain."""
    best_bids = best_with_and_without_promo(
        space.score_candidates(contexts, scorer), "revenue_pred"
    )
    gains = best_bids.withColumn(
        "gain", F.col("promoted.objective") - F.col("plain.objective")
    )
    allocated = top_n_per_key(
        gains.filter(F.col("gain") > 0),
        ("store_num", WEEK),
        [F.desc("gain"), "upc"],
        slots,
        "slot",
    )
    actions = space.spell_out(allocated, "promoted")
    return actions.select(
        WEEK, "store_num", "slot", "upc", "price_mult", *PATTERN, "revenue_pred", "gain"
    )


def calibrate_promo_penalty(
    contexts: DataFrame,
    space: ActionSpace,
    scorer: Scorer,
    max_share: Fraction = Fraction(1, 10),
    max_penalty: int = MAX_PROMO_PENALTY,
) -> DataFrame:
    """Find each week's smallest integer promotion penalty at which at most ``max_share`` of contexts are promoted.

    No search is needed: each context has a break-even penalty, and the result comes from a cumulative count over
    the histogram of those penalties. The result is null if even ``max_penalty`` is too low.
    """
    net_revenue = (
        F.col("revenue_pred")
        - F.col("discount_rec") * space.settings["lambda_discount"]
    )
    best_bids = best_with_and_without_promo(
        space.score_candidates(contexts, scorer).withColumn("worth", net_revenue),
        "worth",
    )
    histogram = best_bids.groupBy(
        WEEK, _break_even_penalty(max_penalty + 1).alias("penalty")
    ).count()
    week_window = Window.partitionBy(WEEK)
    total_count = F.sum("count").over(week_window)
    non_promo_count = F.sum("count").over(week_window.orderBy("penalty"))
    cumulative = histogram.withColumns(
        {"contexts": total_count, "promoted": total_count - non_promo_count}
    )
    within_budget = (
        F.col("promoted") * max_share.denominator
        <= F.col("contexts") * max_share.numerator
    )
    is_feasible = within_budget & (F.col("penalty") <= max_penalty)
    return cumulative.groupBy(WEEK, "contexts").agg(
        F.min(F.when(is_feasible, F.col("penalty"))).alias("lambda_promo"),
        F.max(F.when(is_feasible, F.col("promoted"))).alias("promoted"),
    )


def _break_even_penalty(upper_bound: int) -> Column:
    """Return the smallest integer penalty at which the non-promoted bid ranks first, capped at ``upper_bound``."""
    promo_bid = F.col("promoted")
    non_promo_bid = F.col("plain")

    def is_promoted(penalty: Column) -> Column:
        return (
            promo_bid.withField("objective", promo_bid["objective"] - penalty)
            > non_promo_bid
        )

    # The objective gap gives the penalty to within one, and tie-breaking determines the exact value. No penalty is
    # enough if there is no non-promoted candidate, or if the scores are null and a promotion is the first candidate.
    gap = clip(
        zero_if_null(promo_bid["objective"] - non_promo_bid["objective"]),
        0.0,
        upper_bound - 1.0,
    ).cast("int")
    return (
        F.when(promo_bid.isNull(), 0)
        .when(~is_promoted(gap), gap)
        .when(~is_promoted(gap + 1), gap + 1)
        .otherwise(upper_bound)
    )


def optimize_promo_calendar(
    contexts: DataFrame, space: ActionSpace, scorer: Scorer
) -> DataFrame:
    """Find the optimal action sequence for each series with no promotions on consecutive dates.

    Each date contributes its best promoted and non-promoted candidates. One fold over the series' date array, bounded
    by the calendar length, finds the plan. Unscored dates are skipped, and series with no feasible plan return no rows.
    """
    scored = space.score_candidates(
        contexts.filter(F.col("base_price").isNotNull()), scorer
    )
    series = (
        best_with_and_without_promo(scored, "score_penalised")
        .groupBy(*SERIES)
        .agg(
            F.sort_array(F.collect_list(F.struct(WEEK, "promoted", "plain"))).alias(
                "dates"
            )
        )
    )
    planned = series.withColumn("plan", _best_plan(F.col("dates")))
    exploded = planned.select(
        *SERIES, "plan", F.posexplode(F.when(F.col("plan").isNotNull(), F.col("dates")))
    )
    is_promoted = F.substr(F.col("plan.steps"), F.col("pos") + 1, F.lit(1)) == "p"
    selected_bid = F.when(is_promoted, F.col("col.promoted")).otherwise(
        F.col("col.plain")
    )
    selected = exploded.select(
        *SERIES,
        "col.*",
        selected_bid.alias("bid"),
        F.col("plan.total").alias("plan_score"),
    )
    actions = space.spell_out(selected, "bid")
    return actions.select(
        *KEY, "price_mult", "pattern_rank", "is_promo", "score_penalised", "plan_score"
    )


def _best_plan(bids_by_date: Column) -> Column:
    """Return the maximum ``total`` and its ``steps``, one character per date: 'p' (promotion) or 'r' (no promotion).

    Uses dynamic programming: the accumulator holds the best plans ending without and with a promotion.
    """

    def extend_plan(plan: Column, candidate: Column, step_code: str) -> Column:
        total = plan["total"] + candidate["objective"]
        steps = F.concat(plan["steps"], F.lit(step_code))
        return F.when(
            total.isNotNull(), F.struct(total.alias("total"), steps.alias("steps"))
        )

    def select_best(acc: Column) -> Column:
        return F.greatest(acc["resting"], acc["promoting"])

    def update_plans(acc: Column, bids: Column) -> Column:
        return F.struct(
            extend_plan(select_best(acc), bids["plain"], "r").alias("resting"),
            extend_plan(acc["resting"], bids["promoted"], "p").alias("promoting"),
        )

    plan_type = "struct<total:double, steps:string>"
    initial_state = F.expr(
        f"CAST(struct(struct(0, ''), NULL) AS struct<resting:{plan_type}, promoting:{plan_type}>)"
    )
    return F.aggregate(bids_by_date, initial_state, update_plans, select_best)


def simulate_weeks(
    contexts: DataFrame,
    weeks: int,
    predict_week: Callable[[DataFrame], DataFrame],
    report: Sequence[str],
) -> DataFrame:
    """Simulate several weeks, feeding each week's predicted sales and price into the next week's history.

    ``predict_week`` sets ``price``, ``discount_pct`` and ``units_pred`` for every context; ``report`` lists the
    columns to return for each ``step``. Each week is checkpointed to avoid recomputation.
    """
    step_results = []
    for step in range(1, weeks + 1):
        predicted = predict_week(contexts).withColumn(
            "_settled", F.struct(*KEY, *report)
        )
        next_week = checkpoint(
            advance_week(predicted).select(*contexts.columns, "_settled")
        )
        step_results.append(next_week.select("_settled.*", F.lit(step).alias("step")))
        contexts = next_week.drop("_settled")
    return reduce(DataFrame.union, step_results).select(*KEY, "step", *report)


def build_multi_week_plan(
    contexts: DataFrame, space: ActionSpace, scorer: Scorer, weeks: int = 8
) -> DataFrame:
    """Select the penalised policy's action for each context and week of the planning horizon."""
    passthrough_aggs = [
        F.any_value(name).alias(name)
        for name in contexts.columns
        if name not in (*KEY, "base_price")
    ]
    best_bid = F.max(bid("score_penalised")).alias("bid")

    def select_actions(df: DataFrame) -> DataFrame:
        return space.spell_out(
            space.score_candidates(df, scorer)
            .groupBy(*SERIES_KEY)
            .agg(best_bid, *passthrough_aggs),
            "bid",
        )

    return simulate_weeks(contexts, weeks, select_actions, ("units_roll_4", *ACTION))


def multi_week_forecast(
    contexts: DataFrame, scorer: Scorer, weeks: int = 4
) -> DataFrame:
    """Forecast demand for each week of the horizon at the base price with no promotion."""
    baseline_cols = {
        "price": F.col("base_price"),
        "discount_pct": F.lit(0.0),
        **dict.fromkeys(("is_promo", *PATTERN), F.lit(0).cast("tinyint")),
    }
    output_cols = (*DEMAND_HISTORY, "units_pred")
    return simulate_weeks(
        contexts, weeks, lambda df: scorer(df.withColumns(baseline_cols)), output_cols
    )
