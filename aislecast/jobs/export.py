"""File exports for downstream consumers outside the warehouse."""

from pyspark.sql import DataFrame

from aislecast.jobs.counts import Counts, reported
from aislecast.operators.landing import nullify_non_finite_amounts
from aislecast.operators.lookups import join_lookups
from aislecast.operators.ordering import sort_panel
from aislecast.sources.warehouse import Warehouse


@reported
def export_sorted_transactions(warehouse: Warehouse, transactions: DataFrame) -> Counts:
    """Export all transactions as Parquet files, globally sorted by store, product and week."""
    return {
        "transactions": warehouse.sorted_export.replace(
            sort_panel(nullify_non_finite_amounts(transactions))
        )
    }


@reported
def export_recommendations(
    warehouse: Warehouse,
    recommendations: DataFrame,
    stores: DataFrame,
    products: DataFrame,
) -> Counts:
    """Export recommendations as CSV for buyers, with names from the deduplicated store and product tables."""
    enriched_df = join_lookups(recommendations, stores, products)
    return {"recommendations": warehouse.buyer_export.replace(enriched_df)}
