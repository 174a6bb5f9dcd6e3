"""Queries that ingest source workbooks and text exports into typed tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from aislecast.jobs import extract
from aislecast.jobs.features import build_features
from aislecast.jobs.landing import land_extracted
from aislecast.operators.lookups import resolve_product_versions, resolve_stores
from aislecast.operators.quality import find_duplicate_uploads
from aislecast.plans.inputs import Inputs
from aislecast.schemas import KEY, PRODUCTS, STORES, TRANSACTIONS
from aislecast.sources.extras import extra_cells
from aislecast.sources.warehouse import Warehouse
from aislecast.sources.workbooks import (
    PRODUCT_SHEET,
    SHEET_POSITION,
    SHEETS,
    STORE_SHEET,
    decode_workbooks,
    ingest_workbooks,
    sheet_status,
)

OPTIONAL_COLUMNS = ("spend", "store_name", "description")


def extract_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job and return the transaction rows with a non-null week, store and product."""
    warehouse = Warehouse.scratch(spark)
    extract.extract_workbooks(warehouse, Inputs(spark, data_dir).workbooks)
    return (
        warehouse.extracted("transactions")
        .read()
        .select(*SHEET_POSITION, *TRANSACTIONS)
    )


def carry_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with optional columns removed from the schemas and return the undeclared cells on each feature row."""
    sheets = [
        replace(
            sheet,
            schema={
                name: dtype
                for name, dtype in sheet.schema.items()
                if name not in OPTIONAL_COLUMNS
            },
        )
        for sheet in SHEETS
    ]
    warehouse = Warehouse.scratch(spark)
    extract.extract_workbooks(
        warehouse, Inputs(spark, data_dir).workbooks, sheets=sheets
    )
    land_extracted(warehouse)
    build_features(warehouse)
    return extra_cells(warehouse.frame.read(), KEY)


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each workbook's three sheets for corruption, missing columns and duplicate uploads before loading."""
    inputs = Inputs(spark, data_dir)
    statuses = sheet_status(decode_workbooks(inputs.workbooks, with_rows=False))
    return statuses.join(
        find_duplicate_uploads(inputs.table("workbooks")), "workbook_id", "left"
    )


def extract_store_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store sheets of all workbooks to one row per store, flagging conflicting segment labels."""
    store_records = ingest_workbooks(Inputs(spark, data_dir).workbooks, STORE_SHEET)
    return resolve_stores(store_records, SHEET_POSITION).select(
        *STORES, "workbook_id", "listings"
    )


def extract_product_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product sheets to one row per product, with counts of source records and distinct versions."""
    product_records = ingest_workbooks(Inputs(spark, data_dir).workbooks, PRODUCT_SHEET)
    return resolve_product_versions(product_records, SHEET_POSITION).select(
        *PRODUCTS, "workbook_id", "listings", "versions"
    )


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast a text export to typed columns and return accepted and quarantined rows with their unparseable cell counts."""
    warehouse = Warehouse.scratch(spark)
    extract.extract_text_export(warehouse, Inputs(spark, data_dir).table("tx_cells"))
    columns = ("src_row", *TRANSACTIONS, "bad_cells", "accepted")
    accepted = warehouse.extracted("text_export").read()
    quarantined = warehouse.quarantine("text_rows").read()
    return accepted.select(*columns).unionByName(quarantined.select(*columns))
