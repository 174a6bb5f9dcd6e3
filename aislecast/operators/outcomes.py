"""Compare a plan with actual sales. The results are observational and do not measure the plan's causal effect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.functions.literals import date_literal
from aislecast.operators.split import max_epoch_day
from aislecast.schemas import FLAGS, KEY, PATTERN, WEEK

PRICE_TOLERANCE = 0.025


def compare_plan_to_actuals(
    plan: DataFrame, panel: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Aggregate planned and actual units and revenue by week, store and ``status``. Expects one action per key.

    Each decision gets the first matching status: 'pending' (after the latest sales date), 'no_sales_row', 'unpriced',
    'other_promo', 'other_price' (relative deviation from the planned price exceeds ``tolerance``) or 'followed'.
    """
    first_day = plan.agg(F.unix_date(F.min(WEEK))).first()[0]
    sales = panel.filter(F.col(WEEK) >= date_literal(first_day)).select(
        *KEY, "units", "price", *FLAGS
    )
    joined = plan.select(
        *KEY, "price_rec", *PATTERN, "units_pred", "revenue_pred"
    ).join(sales, list(KEY), "left")

    actual_price = F.col("price")
    planned_price = F.col("price_rec")
    status = (
        F.when(
            ~(F.col(WEEK) <= date_literal(max_epoch_day(panel))).eqNullSafe(True),
            "pending",
        )
        .when(F.col("units").isNull(), "no_sales_row")
        .when(~((actual_price > 0) & (planned_price > 0)).eqNullSafe(True), "unpriced")
        .when(F.array(*FLAGS) != F.array(*PATTERN).cast("array<int>"), "other_promo")
        .when(
            F.abs(actual_price - planned_price) > tolerance * planned_price,
            "other_price",
        )
        .otherwise("followed")
    )
    return joined.groupBy(WEEK, "store_num", status.alias("status")).agg(
        F.count("*").alias("decisions"),
        F.sum("units_pred").alias("units_pred"),
        F.sum("revenue_pred").alias("revenue_pred"),
        F.sum("units").alias("units_actual"),
        F.sum(F.col("units") * actual_price).alias("revenue_actual"),
    )
