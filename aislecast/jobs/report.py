"""Dashboard report tables: model metrics, promotion rate and discount shares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.jobs.counts import Counts, publish_concurrently, reported
from aislecast.operators.decisions import POLICIES
from aislecast.operators.reports import (
    discount_histogram,
    discount_pivot,
    rates_by_policy,
    share_within_policy,
    sort_report,
)
from aislecast.schemas import Schema
from aislecast.session import create_small_dataframe
from aislecast.sources.warehouse import Warehouse

REPORT_SCHEMA: Schema = {
    "report": "string",
    "policy": "string",
    "item": "string",
    "figure": "double",
}


@reported
def policy_report(warehouse: Warehouse) -> Counts:
    """Publish the 'metrics', 'promo_rate' and 'discount_share' reports, skipping any whose input is missing."""
    reports = {}
    if warehouse.metrics.exists():
        reports["metrics"] = warehouse.metrics.read().unpivot(
            [], ["mae", "smape"], "metric", "value"
        )
    if warehouse.recommendations.exists():
        recommendations = warehouse.recommendations.read()
        reports["promo_rate"] = sort_report(rates_by_policy(recommendations), "policy")
        shares = share_within_policy(discount_histogram(recommendations))
        reports["discount_share"] = sort_report(
            discount_pivot(shares), "discount_bucket"
        )
    return (
        publish_concurrently(
            **{name: (warehouse.report(name), df) for name, df in reports.items()}
        )
        if reports
        else {}
    )


def build_combined_report(warehouse: Warehouse) -> DataFrame:
    """Union the published reports into one DataFrame of ``report``, ``policy``, ``item`` and ``figure``."""
    transforms = {
        "metrics": lambda df: df.select(F.lit("all"), "metric", "value"),
        "promo_rate": lambda df: df.select("policy", F.lit("all"), "promo_rate"),
        "discount_share": lambda df: df.unpivot(
            "discount_bucket", list(POLICIES), "policy", "share"
        ).select("policy", "discount_bucket", "share"),
    }
    combined_df = create_small_dataframe(warehouse.spark, [], REPORT_SCHEMA)
    for name, transform in transforms.items():
        if warehouse.report(name).exists():
            combined_df = combined_df.union(
                transform(warehouse.report(name).read()).select(F.lit(name), "*")
            )
    return combined_df
