"""Deduplicate the store and product lookup tables and join them to transactions.

The joins use no broadcast hints. The store table grows with the chain, so Spark picks the join strategy from its
measured size and, above the broadcast threshold, shuffles and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.operators.keys import join_key_aggregates, keep_first_per_key
from aislecast.schemas import PRODUCTS

AMBIGUOUS = "AMBIGUOUS"

# Source metadata columns, as opposed to store or product attributes.
LINEAGE_COLUMNS = ("src_row", "workbook_id", "sheet_row", "listings", "versions")


def resolve_stores(
    listings: DataFrame, source_order: Sequence[str] = ("src_row",)
) -> DataFrame:
    """Deduplicate stores, keeping the first record per store and the record count in ``listings``.

    The segment is set to 'AMBIGUOUS' if a store's records have conflicting non-null labels. This is a single
    aggregation, so it supports partial aggregation before the shuffle and works on streaming DataFrames.
    """
    has_conflict = F.min("seg_value_name") != F.max("seg_value_name")
    stores = (
        listings.drop("listings")
        .filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            _first_listing(source_order),
            F.count("*").alias("listings"),
            has_conflict.alias("_conflict"),
        )
    )
    return mark_ambiguous(
        stores.select("first.*", "listings", "_conflict"), F.col("_conflict")
    ).drop("_conflict")


def mark_ambiguous(stores: DataFrame, has_conflict: Column) -> DataFrame:
    """Set the segment to 'AMBIGUOUS' for stores with conflicting labels."""
    return stores.withColumn(
        "seg_value_name",
        F.when(has_conflict, AMBIGUOUS).otherwise(F.col("seg_value_name")),
    )


def resolve_products(
    listings: DataFrame, source_order: Sequence[str] = ("src_row",)
) -> DataFrame:
    """Deduplicate products, keeping the first record per UPC."""
    return keep_first_per_key(
        listings.filter(F.col("upc").isNotNull()), ["upc"], source_order
    )


def resolve_product_versions(
    listings: DataFrame, source_order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``resolve_products``, adding total (``listings``) and distinct (``versions``) record counts."""
    versions = (
        listings.filter(F.col("upc").isNotNull())
        .groupBy(*PRODUCTS)
        .agg(_first_listing(source_order), F.count("*").alias("listings"))
    )
    products = versions.groupBy("upc").agg(
        F.min_by("first", F.struct(*[f"first.{name}" for name in source_order])).alias(
            "first"
        ),
        F.sum("listings").alias("listings"),
        F.count("*").alias("versions"),
    )
    return products.select("first.*", "listings", "versions")


def join_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join the store attributes, including ``store_id``. They are null for unmatched stores."""
    return _left_join_lookup(rows, "store_num", stores, "store_id")


def join_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Left join the product attributes, null if unmatched. Duplicate UPCs in ``products`` fan out matching rows."""
    return _left_join_lookup(rows, "upc", products, "upc")


def join_lookups(rows: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Left join both the store and the product attributes."""
    return join_products(join_stores(rows, stores), products)


def _left_join_lookup(
    rows: DataFrame, join_key: str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join a lookup table, keeping the column from ``rows`` when names collide."""
    attributes = lookup.withColumn("_id", F.col(lookup_key)).drop(
        *LINEAGE_COLUMNS, *rows.columns
    )
    return join_key_aggregates(
        rows, attributes, F.col(join_key) == F.col("_id"), "left"
    ).drop("_id")


def _first_listing(source_order: Sequence[str]) -> Column:
    return F.min_by(F.struct("*"), F.struct(*source_order)).alias("first")
