"""Analyse observed demand by price, promotion, store and product. The results are not causal estimates.

Each analysis first aggregates the panel per series, which avoids skew from high-volume products.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions.numbers import log_target
from aislecast.functions.pricing import any_promo, observed_discount
from aislecast.operators.accuracy import tail_quantiles
from aislecast.operators.features import add_promo_flags
from aislecast.operators.history import series_window
from aislecast.operators.keys import join_key_aggregates
from aislecast.operators.lookups import join_products
from aislecast.schemas import FLAGS, PATTERN, SERIES, WEEK
from aislecast.sources.scratch import materialize

SWEEPS_PER_CHECKPOINT = 5


def promo_lift(panel: DataFrame) -> DataFrame:
    """Compute sales lift per product and promotion pattern, relative to the same stores' mean non-promoted week."""
    return _compute_lift(
        add_promo_flags(panel), PATTERN, any_promo(*PATTERN) == 0
    ).withColumnRenamed("n_rows", "promo_rows")


def post_promo_dip(panel: DataFrame, weeks: int = 4) -> DataFrame:
    """Compare each product's non-promoted sales 1 to ``weeks`` weeks after a promotion with other non-promoted weeks.

    A lift below 1 indicates that promotions pull demand forward, which single-week decisions do not account for.
    """
    is_promoted = any_promo(*FLAGS) == 1
    last_promo_week = F.max(F.when(is_promoted, F.col(WEEK))).over(series_window())
    elapsed_weeks = F.round(F.datediff(WEEK, last_promo_week) / 7).cast("int")
    non_promo_rows = panel.withColumn("elapsed", elapsed_weeks).filter(~is_promoted)
    weeks_after = F.when(F.col("elapsed") <= weeks, F.greatest("elapsed", F.lit(1)))
    return _compute_lift(
        non_promo_rows.withColumn("weeks_after", weeks_after),
        ["weeks_after"],
        F.col("weeks_after").isNull(),
    )


def promo_cannibalisation(panel: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product's non-promoted sales in weeks with and without a same-category promotion in the store.

    A lift below 1 indicates cannibalisation within the category. Products without a category are excluded, so each
    (store, week, category) window partition is bounded by the size of the product table.
    """
    categorised = join_products(panel, products).filter(F.col("category").isNotNull())
    is_promoted = any_promo(*FLAGS) == 1
    has_category_promo = F.bool_or(is_promoted).over(
        Window.partitionBy("store_num", WEEK, "category")
    )
    non_promo_rows = categorised.withColumn("contested", has_category_promo).filter(
        ~is_promoted
    )
    return _compute_lift(non_promo_rows, ["contested"], ~F.col("contested")).drop(
        "contested"
    )


def _compute_lift(
    rows: DataFrame, group_cols: Sequence[str], is_baseline: Column
) -> DataFrame:
    """Compute sales lift per product and group, relative to the same stores' mean sales in the single baseline group."""
    group_totals = rows.groupBy(*SERIES, *group_cols).agg(
        F.count("*").alias("rows"), F.sum("units").alias("sold")
    )
    baseline = F.max(F.when(is_baseline, F.col("sold") / F.col("rows"))).over(
        Window.partitionBy(*SERIES)
    )
    comparable = group_totals.withColumn("baseline", baseline).filter(
        ~is_baseline & F.col("baseline").isNotNull()
    )
    return (
        comparable.groupBy("upc", *group_cols)
        .agg(
            F.sum("rows").alias("n_rows"),
            F.count("*").alias("stores"),
            F.sum("sold").alias("units_sold"),
            F.sum(F.col("rows") * F.col("baseline")).alias("baseline_units"),
        )
        .withColumn("lift", F.try_divide("units_sold", "baseline_units"))
    )


def price_elasticity(panel: DataFrame) -> DataFrame:
    """Estimate each product's within-store slope of ln(1 + units) on ln(price), excluding feature and display weeks.

    The elasticity is null unless at least one store sold the product at two different prices.
    """
    log_units = log_target(F.col("units"))
    log_price = F.log("price")
    eligible_rows = panel.filter(
        (F.col("price") > 0) & (F.col("feature") == 0) & (F.col("display") == 0)
    )
    series_stats = eligible_rows.groupBy(*SERIES).agg(
        F.count("*").alias("rows"),
        F.regr_sxy(log_units, log_price).alias("sxy"),
        F.regr_sxx(log_units, log_price).alias("sxx"),
        (F.min("price") < F.max("price")).alias("varies"),
    )
    return series_stats.groupBy("upc").agg(
        F.sum("rows").alias("n_rows"),
        F.count("*").alias("stores"),
        F.when(F.bool_or("varies"), F.try_divide(F.sum("sxy"), F.sum("sxx"))).alias(
            "elasticity"
        ),
    )


def discount_quantiles(panel: DataFrame) -> DataFrame:
    """Compute approximate discount depth quantiles per product, to help choose a price grid with historical support."""
    discounted = panel.filter(
        (F.col("base_price") > 0) & (F.col("price") < F.col("base_price"))
    )
    discount_depth = observed_discount(F.col("base_price"), F.col("price"))
    return discounted.groupBy("upc").agg(
        F.count("*").alias("n_rows"), *tail_quantiles(discount_depth)
    )


def fit_store_product_effects(history: DataFrame, sweeps: int = 10) -> DataFrame:
    """Fit additive store and product effects on centred ln(1 + units) by backfitting, starting from zero.

    Each sweep fits store effects given product effects, then the reverse. Sweeps run over one row per series, and
    both sets of effects remain DataFrames, so neither has to fit in memory on a single machine.
    """
    log_units_sum = F.sum(log_target(F.col("units")))
    series_stats = materialize(
        history.groupBy(*SERIES).agg(
            F.count("*").alias("rows"), log_units_sum.alias("demand")
        )
    )
    global_mean = series_stats.agg(F.sum("demand") / F.sum("rows")).first()[0] or 0.0
    series_stats = series_stats.withColumn(
        "demand", F.col("demand") - F.col("rows") * global_mean
    )
    mean_residual = F.sum(F.col("demand") - F.col("rows") * F.col("effect")) / F.sum(
        "rows"
    )

    def fit_effects(key: str, df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            F.sum("rows").alias("history_rows"), mean_residual.alias("effect")
        )

    with_product_effects = series_stats.withColumn("effect", F.lit(0.0))
    for sweep in range(1, sweeps + 1):
        store_effects = fit_effects("store_num", with_product_effects)
        if sweep % SWEEPS_PER_CHECKPOINT == 0 or sweep == sweeps:
            store_effects = materialize(store_effects)
        product_effects = fit_effects(
            "upc", join_key_aggregates(series_stats, store_effects, "store_num")
        )
        with_product_effects = join_key_aggregates(series_stats, product_effects, "upc")

    def label_effects(effects: DataFrame, kind: str, key: str) -> DataFrame:
        return effects.select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), "history_rows", "effect"
        )

    return label_effects(store_effects, "store", "store_num").unionByName(
        label_effects(product_effects, "product", "upc")
    )
