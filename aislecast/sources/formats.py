"""Parquet and CSV I/O. The CSV dialect round-trips every value losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from aislecast.schemas import Schema, conform_to_schema, to_ddl

CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quoted line breaks make a CSV file unsplittable, so files are kept small enough for one task each.
CSV_ROWS_PER_FILE = 1_000_000


def scan_parquet(spark: SparkSession, path: str, required_schema: Schema) -> DataFrame:
    """Read a Parquet file or directory and validate its required columns. Extra columns are allowed."""
    return conform_to_schema(spark.read.parquet(path), required_schema, path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with headers to a new directory. Null is an empty field and the empty string is ``""``."""
    rows.write.options(
        **CSV_DIALECT, emptyValue='""', maxRecordsPerFile=CSV_ROWS_PER_FILE
    ).csv(path)


def scan_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read files written by ``write_csv``, failing on any header or value that does not match the schema."""
    # By default Spark also reads "" as null. With a sentinel that appears in no file, only empty fields are null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **CSV_DIALECT, multiLine="true", nullValue=null_sentinel
    )
    return reader.csv(path, schema=to_ddl(schema), enforceSchema=False, mode="FAILFAST")
