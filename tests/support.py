"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from aislecast.schemas import (
    FEED,
    INPUT_TABLES,
    PRODUCTS,
    SOURCE_POSITION,
    STORES,
    TRANSACTIONS,
)
from aislecast.session import run_in_parallel
from tests.generated import arrow_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DEFAULT_SALE = {
    "week_end_date": date(2021, 1, 2),
    "store_num": 1,
    "upc": 1,
    "units": 10,
    "visits": 5,
    "hhs": 5,
    "spend": 20.0,
    "price": 2.0,
    "base_price": 2.0,
    "feature": 0,
    "display": 0,
    "tpr_only": 0,
}


def week(week_number: int) -> date:
    return DEFAULT_SALE["week_end_date"] + timedelta(weeks=week_number)


def make_sale(week_number: int = 0, **overrides) -> dict:
    return DEFAULT_SALE | {"week_end_date": week(week_number)} | overrides


def table(spark, rows: list[dict], schema: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def add_row_numbers(rows: list[dict], column: str = "src_row") -> list[dict]:
    return [{column: row_number} | row for row_number, row in enumerate(rows, start=1)]


def transactions(spark, rows: list[dict]) -> DataFrame:
    return table(spark, add_row_numbers(rows), SOURCE_POSITION | TRANSACTIONS)


def feed(spark, rows: list[dict]) -> DataFrame:
    return table(spark, add_row_numbers(rows, "feed_id"), FEED)


def make_store_listings_df(spark, rows: list[dict]) -> DataFrame:
    return table(spark, add_row_numbers(rows), SOURCE_POSITION | STORES)


def make_product_listings_df(spark, rows: list[dict]) -> DataFrame:
    return table(spark, add_row_numbers(rows), SOURCE_POSITION | PRODUCTS)


def append_parquet_file(
    directory: Path, rows: list[dict], schema: dict[str, str]
) -> None:
    """Write the rows to a new Parquet file in a landing directory."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(
        (tuple(row) for row in rows.select(*columns or "*").collect()), key=_sort_key
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_cases_in_parallel(spark, func: Callable, cases: Iterable) -> list:
    """Run cases concurrently, since small Spark jobs mostly wait. Annotate exceptions with the failing case."""

    def run_case(case):
        try:
            return func(case)
        except Exception as exc:
            exc.add_note(f"case: {case}")
            raise

    return run_in_parallel(spark, *[partial(run_case, case) for case in cases])


@contextmanager
def session_settings(spark, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options. They are unset on exit, so any previous values are not restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def _get_column_types(rows: pa.Table) -> list[tuple]:
    dtypes = [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in rows.schema.types
    ]
    return list(zip(rows.column_names, dtypes))


def _to_sorted_rows(rows: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in rows.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = rows.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
