"""Feature encoding, and drift checks between history and holdout.

Categorical encodings are stored in DataFrames because store cardinality grows with the data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from aislecast.functions.numbers import log_target
from aislecast.operators.lookups import join_lookups
from aislecast.operators.ordering import add_row_numbers
from aislecast.operators.split import TimeCutoff
from aislecast.schemas import (
    CATEGORICAL_INPUTS,
    KEY,
    NUMERIC_INPUTS,
    PRODUCT_ATTRIBUTES,
    SERIES,
    STORE_ATTRIBUTES,
    WEEK,
)
from aislecast.sources.scratch import materialize

# The broadcast threshold for a lookup, and the estimated overhead per entry excluding its string data.
MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_LOOKUP_ENTRY = 64


@dataclass(frozen=True)
class ValueTable:
    """A lookup table mapping known categorical values to numbers, with the estimated size in bytes per input.

    ``rows`` contains ``input_name``, ``input_value`` (a nullable string) and the column named by ``column``.
    """

    rows: DataFrame
    column: str
    sizes: dict[str, int]

    @classmethod
    def measure(cls, rows: DataFrame, column: str) -> "ValueTable":
        """Create a lookup table and estimate its size per input.

        ``rows`` should be materialized, since it is read once per input. Only the nine sizes are collected.
        """
        size = F.count("*") * BYTES_PER_LOOKUP_ENTRY + F.coalesce(
            F.sum(F.octet_length("input_value")), F.lit(0)
        )
        return cls(rows, column, dict(rows.groupBy("input_name").agg(size).collect()))

    @property
    def is_small(self) -> bool:
        """Whether every input's lookup can be broadcast, so that the joins need no shuffle."""
        return all(size <= MAX_BROADCAST_BYTES for size in self.sizes.values())

    def look_up(self, frame: DataFrame) -> DataFrame:
        """Add ``<input>_<column>`` for the nine categorical inputs using null-safe joins. Unknown values map to null.

        Lookups within the broadcast threshold use a broadcast join; larger ones use a shuffle join.
        """
        dtypes = dict(frame.dtypes)
        for name in CATEGORICAL_INPUTS:
            lookup = self.rows.filter(f"input_name = '{name}'").selectExpr(
                f"TRY_CAST(input_value AS {dtypes[name]}) AS _{name}",
                f"{self.column} AS {name}_{self.column}",
            )
            if self.sizes.get(name, 0) <= MAX_BROADCAST_BYTES:
                lookup = F.broadcast(lookup)
            frame = frame.join(lookup, F.expr(f"{name} <=> _{name}"), "left")
        return frame.drop(*[f"_{name}" for name in CATEGORICAL_INPUTS])


def select_model_inputs(frame: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the week, the 26 model inputs and ``extra_cols``."""
    return frame.select(WEEK, *CATEGORICAL_INPUTS, *NUMERIC_INPUTS, *extra_cols)


def select_store_inputs(stores: DataFrame) -> DataFrame:
    """Select each store's ID and model inputs. Broadcast them if small enough, to avoid shuffling the sales rows."""
    inputs = stores.select("store_id", *STORE_ATTRIBUTES)
    size = inputs.agg(
        F.sum(
            F.octet_length(F.concat_ws("", *STORE_ATTRIBUTES)) + BYTES_PER_LOOKUP_ENTRY
        )
    ).first()[0]
    return F.broadcast(inputs) if (size or 0) <= MAX_BROADCAST_BYTES else inputs


def summarise_series(
    panel: DataFrame, stores: DataFrame, products: DataFrame, cutoff: TimeCutoff
) -> DataFrame:
    """Return one row per series, with its nine categorical inputs and its history and holdout row counts.

    These inputs are constant within a series, so lookup joins and encoding can run on this much smaller table.
    """
    stats = panel.groupBy(*SERIES).agg(
        F.count_if(cutoff.is_history).alias("history_rows"),
        F.count_if(cutoff.is_holdout).alias("holdout_rows"),
        F.sum(F.when(cutoff.is_holdout, F.col("units"))).alias("holdout_units"),
        F.min(WEEK).alias("first_week"),
    )
    return join_lookups(stats, stores, products).select(
        *stats.columns, *STORE_ATTRIBUTES, *PRODUCT_ATTRIBUTES
    )


def group_by_value(series: DataFrame) -> GroupedData:
    """Unpivot the nine categorical inputs and group by ``input_name`` and ``input_value`` (a nullable string)."""
    stat_cols = [name for name in series.columns if name not in CATEGORICAL_INPUTS]
    stringified = series.selectExpr(
        *stat_cols,
        *[f"CAST({name} AS string) AS {name}" for name in CATEGORICAL_INPUTS],
    )
    unpivoted = stringified.unpivot(
        stat_cols, list(CATEGORICAL_INPUTS), "input_name", "input_value"
    )
    return unpivoted.groupBy("input_name", "input_value")


def category_vocabulary(series: DataFrame) -> DataFrame:
    """Assign a one-hot index (``slot``) to each categorical value in the series summary that occurs in history.

    Indices are ordered by input, then by value, with nulls last.
    """
    values = group_by_value(series.filter(F.col("history_rows") > 0)).agg(
        F.sum("history_rows").alias("history_rows")
    )
    numeric_cols = [
        name
        for name, dtype in series.select(*CATEGORICAL_INPUTS).dtypes
        if dtype != "string"
    ]
    order = [
        F.array_position(F.lit(list(CATEGORICAL_INPUTS)), F.col("input_name")),
        F.when(
            F.col("input_name").isin(numeric_cols), F.col("input_value").cast("bigint")
        ).asc_nulls_last(),
        F.asc_nulls_last("input_value"),
    ]
    return add_row_numbers(values, order, "slot", start=0)


def unseen_categories(series: DataFrame) -> DataFrame:
    """Return the categorical values in the series summary that occur only in the holdout, with their units sold."""
    values = group_by_value(series).agg(
        F.sum("history_rows").alias("history_rows"),
        F.sum("holdout_rows").alias("holdout_rows"),
        F.sum("holdout_units").alias("units_sold"),
        F.min("first_week").alias("first_week"),
    )
    return values.filter(F.col("history_rows") == 0).drop("history_rows")


def one_hot_encode(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``hot_slots``, the row's active one-hot indices in ascending order. Unseen values encode as all zeros."""
    index_cols = [f"{name}_slot" for name in CATEGORICAL_INPUTS]
    encoded = ValueTable.measure(vocabulary, "slot").look_up(rows)
    return encoded.withColumn("hot_slots", F.array_compact(F.array(*index_cols))).drop(
        *index_cols
    )


def assemble_features(
    features: DataFrame, series: DataFrame, cutoff: TimeCutoff
) -> DataFrame:
    """Assemble each row's label, sparse one-hot features (fitted on history) and 17 unscaled numeric features."""
    series = materialize(series.select(*CATEGORICAL_INPUTS, "history_rows"))
    vocabulary = materialize(category_vocabulary(series))
    encoded_series = one_hot_encode(series, vocabulary).select(*SERIES, "hot_slots")
    return features.join(encoded_series, list(SERIES), "left").select(
        *KEY,
        cutoff.side.alias("side"),
        log_target(F.col("units")).alias("label"),
        "hot_slots",
        _numeric_inputs().alias("numeric_inputs"),
        F.lit(vocabulary.count() + len(NUMERIC_INPUTS)).cast("bigint").alias("width"),
    )


def feature_drift(frame: DataFrame, cutoff: TimeCutoff) -> DataFrame:
    """Compute each numeric input's null count, mean, standard deviation and range, for history and for holdout."""
    inputs = frame.select(
        cutoff.side.alias("side"),
        F.posexplode(_numeric_inputs()).alias("place", "value"),
    )
    profile = inputs.groupBy("place", "side").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("null_rows"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("sd_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return profile.select(
        F.get(F.lit(list(NUMERIC_INPUTS)), "place").alias("input_name"), "*"
    ).drop("place")


def _numeric_inputs() -> Column:
    return F.array(*NUMERIC_INPUTS).cast("array<double>")
