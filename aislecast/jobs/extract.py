"""Ingest source files into the warehouse as typed but unvalidated tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.jobs.counts import Counts, publish_concurrently, reported
from aislecast.operators.landing import has_complete_key, normalize_types
from aislecast.operators.lookups import resolve_product_versions, resolve_stores
from aislecast.operators.ordering import limit_rows
from aislecast.schemas import TRANSACTIONS, WORKBOOKS, conform_to_schema
from aislecast.sources.extras import extra_columns
from aislecast.sources.scratch import materialize
from aislecast.sources.warehouse import Warehouse
from aislecast.sources.workbooks import (
    SHEET_POSITION,
    SHEETS,
    Sheet,
    decode_workbooks,
    get_extra_headers,
    sheet_rows,
    sheet_status,
)


@reported
def extract_workbooks(
    warehouse: Warehouse,
    workbooks: DataFrame,
    max_rows: int | None = None,
    sheets: Sequence[Sheet] = SHEETS,
) -> Counts:
    """Extract transaction, store and product tables from workbooks, reading each file once.

    ``sheets`` defines the store, product and transaction sheets. Undeclared columns are passed through as strings,
    under names such as ``store_extra_manager``; standard columns that it omits are filled with null.

    Unreadable files, incomplete sheets and rows with missing keys are quarantined. Transactions are not cleaned
    any further. For a quick test run, ``max_rows`` keeps only the first transactions in source order.
    """
    workbooks = conform_to_schema(workbooks, WORKBOOKS, "workbooks")
    decoded_df = materialize(decode_workbooks(workbooks, sheets), "sheet")
    headers = get_extra_headers(decoded_df)

    def extract_sheet(sheet: Sheet, standard: Sheet, prefix: str) -> DataFrame:
        null_cols = [
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in standard.schema.items()
            if name not in sheet.schema
        ]
        return sheet_rows(
            decoded_df,
            sheet,
            *null_cols,
            *extra_columns(sheet.name, headers.get(sheet.name, ()), prefix)
        )

    stores, products, raw_df = map(
        extract_sheet, sheets, SHEETS, ("store", "product", "transaction")
    )
    transactions = raw_df.filter(has_complete_key()).drop("cells")
    if max_rows is not None:
        transactions = limit_rows(transactions, max_rows, SHEET_POSITION).drop("row_no")
    stores = resolve_stores(stores.drop("cells"), SHEET_POSITION)
    products = resolve_product_versions(products.drop("cells"), SHEET_POSITION)
    invalid_sheets = sheet_status(decoded_df).filter(F.col("status") != "ok")
    return publish_concurrently(
        transactions=(warehouse.extracted("transactions"), transactions),
        stores=(warehouse.extracted("stores"), stores),
        products=(warehouse.extracted("products"), products),
        keyless_rows=(
            warehouse.quarantine("sheet_rows"),
            raw_df.filter(~has_complete_key()).select(*SHEET_POSITION, "cells"),
        ),
        faulty_sheets=(
            warehouse.quarantine("sheets"),
            invalid_sheets.join(workbooks.drop("content"), "workbook_id"),
        ),
    )


@reported
def extract_text_export(warehouse: Warehouse, cells: DataFrame) -> Counts:
    """Parse a text export of transactions. Rows with unparseable keys are quarantined with their original text."""
    typed_df = normalize_types(
        conform_to_schema(
            cells, dict.fromkeys(TRANSACTIONS, "string"), "the text export"
        )
    )
    return publish_concurrently(
        transactions=(
            warehouse.extracted("text_export"),
            typed_df.filter("accepted").drop("original"),
        ),
        keyless_rows=(
            warehouse.quarantine("text_rows"),
            typed_df.filter("NOT accepted"),
        ),
    )
