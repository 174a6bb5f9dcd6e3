"""Data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.operators import quality
from aislecast.plans.inputs import Inputs
from aislecast.schemas import PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact control totals for the raw tables to reconcile a load with its source."""
    inputs = Inputs(spark, data_dir)
    return quality.ingest_counts(
        inputs.transactions,
        inputs.table("store_lookup"),
        inputs.table("product_lookup"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (week, store, product) keys caused by resent or corrected records."""
    return quality.find_duplicate_keys(Inputs(spark, data_dir).transactions)


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores and products whose lookup rows have conflicting values for an attribute used by the model."""
    inputs = Inputs(spark, data_dir)
    return _union_by_kind(
        quality.find_conflicting_labels(
            inputs.table("store_lookup"), "store_id", STORE_ATTRIBUTES
        ),
        quality.find_conflicting_labels(
            inputs.table("product_lookup"), "upc", PRODUCT_ATTRIBUTES
        ),
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and product keys that appear in the transactions or the lookup table, but not both."""
    inputs = Inputs(spark, data_dir)
    return _union_by_kind(
        quality.find_unmatched_keys(
            inputs.transactions, "store_num", inputs.table("store_lookup"), "store_id"
        ),
        quality.find_unmatched_keys(
            inputs.transactions, "upc", inputs.table("product_lookup"), "upc"
        ),
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' length and date gaps. Gaps make row-based lags span more weeks than their offset implies."""
    return quality.series_coverage(Inputs(spark, data_dir).panel)


def quality_ratio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often visits exceed units or households exceed visits for each store."""
    return quality.quality_ratio_report(Inputs(spark, data_dir).panel)


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-positive prices and per-series price outliers to correct before generating recommendations."""
    return quality.find_price_outliers(Inputs(spark, data_dir).panel)


def approx_weekly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of stores, products and series to detect missing loads."""
    return quality.approx_weekly_coverage(Inputs(spark, data_dir).transactions)


def _union_by_kind(stores: DataFrame, products: DataFrame) -> DataFrame:
    return stores.select(F.lit("store").alias("kind"), "*").union(
        products.select(F.lit("product"), "*")
    )
