"""Ingest Excel workbooks into DataFrames.

Workbooks are not splittable, so reads are parallelized by file; the format limits a sheet to about a million
rows. Tasks only extract the cell text. Casting, filtering and all later steps use Spark expressions.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislecast.functions.parsing import parse_sheet_cell
from aislecast.operators.ordering import add_row_numbers
from aislecast.schemas import PRODUCTS, STORES, TRANSACTIONS, WORKBOOKS, Schema
from aislecast.sources import xlsx
from aislecast.sources.filesystem import list_input_files
from aislecast.sources.formats import scan_parquet

# Serialize the xlsx parser with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


@dataclass(frozen=True)
class Sheet:
    """A sheet's name and schema. Its header row contains the column names in uppercase, in any order."""

    name: str
    schema: Schema
    header_row: int = 2


# The three sheets expected in a source workbook.
STORE_SHEET = Sheet("dh Store Lookup", STORES)
PRODUCT_SHEET = Sheet("dh Products Lookup", PRODUCTS)
TRANSACTION_SHEET = Sheet("dh Transaction Data", TRANSACTIONS)
SHEETS = (STORE_SHEET, PRODUCT_SHEET, TRANSACTION_SHEET)

SHEET_POSITION = ("workbook_id", "sheet_row")

# Sentinel row number for the one status row per workbook and sheet; real sheet rows start at 1.
STATUS_ROW = 0

DECODED_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("sheet", pa.string()),
        ("sheet_row", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("status", pa.string()),
        ("missing_columns", pa.list_(pa.string())),
        ("data_rows", pa.int64()),
        ("extras", pa.map_(pa.string(), pa.string())),
    ]
)
ROWS_PER_BATCH = 10_000
TASKS_PER_SPLIT = 4
SOURCE_FORMATS = ("xlsx", "parquet")


def read_workbooks(
    spark: SparkSession, path: str, source_format: str = "xlsx"
) -> DataFrame:
    """Read workbooks from the .xlsx files at or under ``path``, or from a Parquet table of their binary content."""
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"the format of workbooks must be one of {', '.join(SOURCE_FORMATS)}"
        )
    if source_format == "parquet":
        return _repartition_workbooks(
            scan_parquet(spark, path, WORKBOOKS), "workbook_id"
        )
    return read_workbook_files(spark, path)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per .xlsx file in a directory or glob, numbered from 1 in path order.

    Raise ValueError if the source has files but no workbooks, since loading it would overwrite all tables with no rows.
    """
    files = spark.read.load(
        path,
        "binaryFile",
        pathGlobFilter="*.[xX][lL][sS][xX]",
        recursiveFileLookup=True,
    )
    paths = list_input_files(files).withColumn(
        "path", F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    )
    if (
        paths.isEmpty()
        and not spark.read.load(path, "binaryFile", recursiveFileLookup=True).isEmpty()
    ):
        raise ValueError(
            f"{path} holds files but no .xlsx workbook; a table of workbooks needs the format 'parquet'"
        )
    manifest = add_row_numbers(paths, ["path"], "workbook_id").withColumn(
        "file_name", F.substring_index("path", "/", -1)
    )
    contents = files.select(F.input_file_name().alias("uri"), "content")
    empty_files = manifest.join(contents.select("uri"), "uri", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    return (
        _repartition_workbooks(contents, "uri")
        .join(manifest, "uri", "left")
        .unionByName(empty_files)
        .select(*WORKBOOKS)
    )


def decode_workbooks(
    workbooks_df: DataFrame, sheets: Sequence[Sheet] = SHEETS, with_rows: bool = True
) -> DataFrame:
    """Open each workbook once and return, for each sheet, a status row and the raw text of its data rows.

    Split the result with ``sheet_status`` and ``sheet_rows``. Corrupt files do not fail the job.
    """
    files = workbooks_df.select("workbook_id", "content")
    return files.mapInArrow(
        _make_decoder(sheets, with_rows), from_arrow_schema(DECODED_SCHEMA)
    )


def sheet_status(decoded_df: DataFrame) -> DataFrame:
    """Return one status row per workbook and sheet: 'unreadable', 'missing_sheet', 'missing_columns' or 'ok'."""
    return decoded_df.where(F.col("sheet_row") == STATUS_ROW).drop(
        "sheet_row", "cells", "extras"
    )


def get_extra_headers(decoded_df: DataFrame) -> dict[str, list[str]]:
    """Collect the headers outside the declared schema across all workbooks, grouped by sheet."""
    headers_df = decoded_df.where(F.col("sheet_row") == STATUS_ROW).select(
        "sheet", F.explode(F.map_keys("extras"))
    )
    return dict(headers_df.groupBy("sheet").agg(F.collect_set("col")).collect())


def sheet_rows(decoded_df: DataFrame, sheet: Sheet, *extra_cols: Column) -> DataFrame:
    """Return a sheet's typed data rows with their position, raw text in ``cells`` and any ``extra_cols``."""
    sheet_df = decoded_df.where(
        (F.col("sheet") == sheet.name) & (F.col("sheet_row") != STATUS_ROW)
    )
    return cast_cells(sheet_df, sheet).select(
        *SHEET_POSITION, *sheet.schema, "cells", *extra_cols
    )


def cast_cells(decoded_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Add the sheet's typed columns. Missing columns, blank or error cells, and invalid values become null."""
    return decoded_df.withColumns(
        {
            name: parse_sheet_cell(F.get("cells", index), dtype)
            for index, (name, dtype) in enumerate(sheet.schema.items())
        }
    )


def ingest_workbooks(workbooks_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Extract the typed data rows of one sheet from every workbook."""
    return sheet_rows(decode_workbooks(workbooks_df, [sheet]), sheet).drop("cells")


def _repartition_workbooks(df: DataFrame, key: str) -> DataFrame:
    """Repartition for more parallelism, since decompression costs far more than shuffling the compressed bytes."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, TASKS_PER_SPLIT * df.rdd.getNumPartitions()), key
    )


def _make_decoder(sheets: Sequence[Sheet], with_rows: bool) -> Callable:
    sheet_specs = [
        (sheet.name, sheet.header_row, [name.upper() for name in sheet.schema])
        for sheet in sheets
    ]

    def decode_sheet(
        workbook: xlsx.Workbook | None, name: str, header_row: int, headers: list[str]
    ) -> Iterator[tuple]:
        if workbook is None or name not in workbook.sheets:
            yield STATUS_ROW, None, (
                "unreadable" if workbook is None else "missing_sheet"
            ), None, None, None
            return
        column_indices, extras, row_count = [None] * len(headers), [], 0
        for row_number, cells in workbook.rows(name):
            if row_number == header_row:
                first_index = {
                    header: index
                    for index, header in sorted(cells.items(), reverse=True)
                }
                column_indices = [first_index.get(header) for header in headers]
                extras = [
                    (header, index)
                    for header, index in first_index.items()
                    if header and header not in headers
                ]
            elif row_number > header_row:
                row_count += 1
                if with_rows:
                    extra_values = [
                        (header, cells.get(index)) for header, index in extras
                    ]
                    yield row_number, [
                        cells.get(index) for index in column_indices
                    ], None, None, None, extra_values
        missing_headers = sorted(
            header for header, index in zip(headers, column_indices) if index is None
        )
        extra_values = [(header, None) for header, _ in extras]
        yield STATUS_ROW, None, (
            "missing_columns" if missing_headers else "ok"
        ), missing_headers, row_count, extra_values

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for workbook_id, content in zip(
                batch["workbook_id"].to_pylist(), batch["content"]
            ):
                workbook = xlsx.Workbook.open(content.as_py() or b"")
                for name, header_row, headers in sheet_specs:
                    for record in decode_sheet(workbook, name, header_row, headers):
                        yield workbook_id, name, *record

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_records(batches), ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=DECODED_SCHEMA)

    return decode
