"""Validate and deduplicate raw transactions into the panel: one valid row per week, store and product.

A panel has at most one row per series and date, so the date range bounds the size of a series regardless of
input skew. Every window over a panel's series relies on this.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions.numbers import finite_or_null
from aislecast.functions.parsing import parse_export_text
from aislecast.operators.keys import (
    SKEW_THRESHOLD_ROWS,
    estimate_key_sizes,
    join_key_aggregates,
    keep_last_per_key,
    require_unique,
)
from aislecast.schemas import (
    FLAGS,
    KEY,
    MONETARY_COLUMNS,
    SERIES,
    SERIES_KEY,
    TRANSACTIONS,
    WEEK,
)
from aislecast.session import task_count
from aislecast.sources.scratch import materialize


def has_complete_key() -> Column:
    """Check that a transaction's week, store and product are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in KEY))


def is_valid() -> Column:
    """Check whether a transaction is valid. Uses a plain conjunction to allow Parquet predicate pushdown."""
    return has_complete_key() & (F.col("units") >= 0) & _flags_are_binary()


def invalid_reason() -> Column:
    """Return the first failed check ('no_date', 'no_key', 'bad_units' or 'bad_flag'), or null for a valid row."""
    return (
        F.when(F.col(WEEK).isNull(), "no_date")
        .when(~has_complete_key(), "no_key")
        .when(F.col("units").isNull() | (F.col("units") < 0), "bad_units")
        .when(~_flags_are_binary().eqNullSafe(True), "bad_flag")
    )


def nullify_non_finite_amounts(transactions: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null. Otherwise, NaN would pass every ``> 0`` check."""
    return transactions.withColumns(
        {name: finite_or_null(F.col(name)) for name in MONETARY_COLUMNS}
    )


def get_latest_versions(
    transactions: DataFrame, source_order: Sequence[str] = ("src_row",)
) -> DataFrame:
    """Return the entire last valid row per key in source order. Invalid rows never supersede earlier ones."""
    return nullify_non_finite_amounts(
        keep_last_per_key(transactions.filter(is_valid()), SERIES_KEY, source_order)
    )


def build_panel(
    transactions: DataFrame,
    source_order: Sequence[str] = ("src_row",),
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return the same rows as ``get_latest_versions``, partitioned by series and sorted by week.

    The deduplication and all downstream windows or aggregations by series share one shuffle and one sort. If any
    series exceeds the skew threshold ``crowded_rows``, rows are first deduplicated within each task and then by key.
    """
    return _deduplicate_by_series(
        transactions, source_order, *_plan_shuffle(transactions, crowded_rows)
    )


def split_transactions(
    transactions: DataFrame,
    source_order: Sequence[str] = ("src_row",),
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return the panel, with a key uniqueness check, and the rejected rows (see ``get_rejected_rows``).

    A single pass ranks the versions of every key and tags both accepted and rejected rows. That would send all
    duplicates of a skewed series to one task, so the two outputs are computed separately when skew is detected.
    """
    num_partitions, is_skewed = _plan_shuffle(transactions, crowded_rows)
    if is_skewed:
        panel = require_unique(
            _deduplicate_by_series(
                transactions, source_order, num_partitions, is_skewed
            ),
            SERIES_KEY,
            "transactions",
        )
        return panel, get_rejected_rows(transactions, source_order)
    partition_cols = [*SERIES_KEY, "_fault"]
    version_window = Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc, source_order)
    )
    running_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        transactions.withColumn("_fault", invalid_reason())
        .repartition(num_partitions, *SERIES)
        .withColumns(
            {
                "_rank": F.row_number().over(version_window),
                **{
                    f"_kept_{name}": F.first(name).over(running_window)
                    for name in source_order
                },
            }
        )
    )
    is_superseded = F.col("_fault").isNull() & (F.col("_rank") > 1)
    is_rejected = (F.col("_fault").isNotNull() | is_superseded).cast("int")
    checked = require_unique(ranked, [*partition_cols, "_rank"], "transactions")
    tagged = materialize(checked.withColumn("rejected_", is_rejected), "rejected_")
    rejected = tagged.filter("rejected_ = 1").withColumns(
        {
            "reason": F.coalesce("_fault", F.lit("superseded")),
            **{
                f"kept_{name}": F.when(is_superseded, F.col(f"_kept_{name}"))
                for name in source_order
            },
        }
    )
    helper_cols = tagged.columns[len(transactions.columns) :]
    return nullify_non_finite_amounts(tagged.filter("rejected_ = 0")).drop(
        *helper_cols
    ), rejected.drop(*helper_cols)


def get_invalid_rows(transactions: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the first failed check in ``reason``."""
    return transactions.withColumn("reason", invalid_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_rejected_rows(
    transactions: DataFrame, source_order: Sequence[str] = ("src_row",)
) -> DataFrame:
    """Return the rows that ``build_panel`` excludes, with a ``reason``.

    A 'superseded' row also gets the source position of the row that replaced it, in columns prefixed with ``kept_``.
    The join that finds superseded rows is restricted to duplicate keys.
    """
    valid = transactions.filter(is_valid())
    invalid = get_invalid_rows(transactions)
    position = (
        F.struct(*source_order) if len(source_order) > 1 else F.col(source_order[0])
    )
    latest_position = [
        F.max_by(name, position).alias(f"kept_{name}") for name in source_order
    ]
    duplicate_keys = (
        valid.groupBy(*KEY)
        .agg(F.count("*").alias("_copies"), *latest_position)
        .filter(F.col("_copies") > 1)
    )
    is_superseded = reduce(
        operator.or_, [F.col(name) != F.col(f"kept_{name}") for name in source_order]
    )
    superseded = join_key_aggregates(
        valid, duplicate_keys.drop("_copies"), list(KEY)
    ).filter(is_superseded)
    return invalid.unionByName(
        superseded.withColumn("reason", F.lit("superseded")), allowMissingColumns=True
    )


def normalize_types(raw_transactions: DataFrame) -> DataFrame:
    """Parse the twelve transaction columns of a text export into their schema types.

    ``bad_cells`` counts the non-blank values that failed to parse, ``accepted`` indicates whether the row has a
    complete key, and ``original`` preserves the raw strings.
    """
    typed = raw_transactions.withColumns(
        {
            **{
                name: parse_export_text(F.col(name), dtype)
                for name, dtype in TRANSACTIONS.items()
            },
            "original": F.struct(*TRANSACTIONS),
        }
    )
    parse_failures = [
        f"IF(trim(original.{name}) != '' AND {name} IS NULL, 1, 0)"
        for name in TRANSACTIONS
    ]
    return typed.withColumns(
        {
            "bad_cells": F.expr(" + ".join(parse_failures)),
            "accepted": has_complete_key(),
        }
    )


def _plan_shuffle(transactions: DataFrame, crowded_rows: int) -> tuple[int, bool]:
    """Return the number of shuffle partitions to use and whether any series is skewed."""
    sizes = estimate_key_sizes(transactions, SERIES, crowded_rows)
    total_rows, max_series_rows = (
        sizes.agg(F.sum("estimated_rows"), F.max("estimated_rows")).fillna(0).first()
    )
    return (
        task_count(transactions.sparkSession, total_rows),
        max_series_rows > crowded_rows,
    )


def _deduplicate_by_series(
    transactions: DataFrame,
    source_order: Sequence[str],
    num_partitions: int,
    is_skewed: bool,
) -> DataFrame:
    valid = transactions.filter(is_valid())
    if is_skewed:
        valid = keep_last_per_key(valid, SERIES_KEY, source_order)
    return nullify_non_finite_amounts(
        keep_last_per_key(
            valid.repartition(num_partitions, *SERIES), SERIES_KEY, source_order
        )
    )


def _flags_are_binary() -> Column:
    return F.expr(" AND ".join(f"{flag} IN (0, 1)" for flag in FLAGS))
