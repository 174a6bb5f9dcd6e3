"""Encoding of the 26 model inputs as a numeric feature vector.

Spark's trees store one bin per feature for every row, so one-hot encoding the stores would make training cost scale
with rows times stores. Each categorical feature is therefore target-encoded as its category's mean effect on the
label in history. An unseen category has effect 0, like an all-zero one-hot vector. Training rows are encoded
out-of-fold to prevent target leakage.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aislecast.operators.encoding import ValueTable, group_by_value
from aislecast.schemas import CATEGORICAL_INPUTS, KEY, NUMERIC_INPUTS
from aislecast.session import run_in_parallel
from aislecast.sources.scratch import checkpoint

# Map each input to the column that holds its numeric value, in feature vector order.
EFFECT_COLUMNS = {name: f"{name}_effect" for name in CATEGORICAL_INPUTS}
INPUT_COLUMNS = EFFECT_COLUMNS | {name: name for name in NUMERIC_INPUTS}

NULLABLE_INPUTS = ("price", "base_price", "discount_pct")
EFFECTS_SCHEMA = "input_name string, input_value string, effect float"

# Smoothing prior: each category gets this many pseudo-rows of average demand, so rare categories stay near 0.
PRIOR_ROWS = 20

# Number of folds for out-of-fold encoding. Rows are assigned by a hash of the key.
NUM_FOLDS = 5


@dataclass(frozen=True)
class InputEncoding:
    """The target encoding of each category, and the imputation values for missing prices."""

    effects: ValueTable
    fills: dict[str, float]

    def filled(self, name: str, value: Column) -> Column:
        """Impute nulls in the named feature's value, using the same fill value as ``feature_array``."""
        return F.coalesce(value, F.lit(self.fills.get(name, 0.0)))

    def feature_array(self) -> Column:
        """Assemble the 26 features of an encoded row into an array, imputing nulls."""
        exprs = [
            f"coalesce({column}, {self.fills.get(name, 0.0)!r}D)"
            for name, column in INPUT_COLUMNS.items()
        ]
        return F.expr(f"array({', '.join(exprs)})")

    def feature_vector(self) -> Column:
        """Return ``feature_array`` as a Spark ML vector for scoring."""
        return array_to_vector(self.feature_array())

    def save(self, folder: str) -> dict[str, Any]:
        """Write the effects to a new folder, and return the metadata that ``load`` requires."""
        self.effects.rows.write.parquet(folder)
        return {"effect_sizes": self.effects.sizes, "fills": self.fills}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, metadata: dict[str, Any]
    ) -> "InputEncoding":
        """Load an encoding written by ``save``."""
        effects_df = spark.read.schema(EFFECTS_SCHEMA).parquet(folder)
        return cls(
            ValueTable(effects_df, "effect", metadata["effect_sizes"]),
            metadata["fills"],
        )


@dataclass(frozen=True)
class LabelTotals:
    """Per-fold row counts and label sums, overall and by category, aggregated in one pass over history."""

    overall: Row
    per_value: DataFrame
    sizes: dict[str, int]

    @classmethod
    def gather(cls, history: DataFrame, label: Column) -> "LabelTotals":
        fold_conditions = [F.col("_fold") == fold for fold in range(NUM_FOLDS)]
        fold_stats = {
            **{
                f"rows_{fold}": in_fold.cast("int")
                for fold, in_fold in enumerate(fold_conditions)
            },
            **{
                f"total_{fold}": F.when(in_fold, label).otherwise(0.0)
                for fold, in_fold in enumerate(fold_conditions)
            },
        }
        # Average prices on a signed log scale to limit the influence of outliers such as data entry errors.
        price_stats = {
            **{
                f"{name}_rows": F.col(name).isNotNull().cast("int")
                for name in NULLABLE_INPUTS
            },
            **{
                f"{name}_total": F.signum(name) * F.log1p(F.abs(name))
                for name in NULLABLE_INPUTS
            },
        }
        series_totals_df = checkpoint(
            history.withColumn("_fold", _fold())
            .groupBy(*CATEGORICAL_INPUTS)
            .agg(
                *[
                    F.sum(expr).alias(name)
                    for name, expr in (fold_stats | price_stats).items()
                ]
            )
        )
        overall, per_value_df = run_in_parallel(
            history.sparkSession,
            series_totals_df.selectExpr(
                *[
                    f"coalesce(sum({name}), 0) AS {name}"
                    for name in fold_stats | price_stats
                ]
            ).first,
            lambda: checkpoint(
                group_by_value(series_totals_df).agg(
                    *[F.sum(name).alias(name) for name in fold_stats]
                )
            ),
        )
        return cls(
            overall, per_value_df, ValueTable.measure(per_value_df, "effect").sizes
        )

    @property
    def rows(self) -> int:
        return sum(self.overall[f"rows_{fold}"] for fold in range(NUM_FOLDS))

    def encoding(self) -> InputEncoding:
        """Build the encoding from all folds, for scoring rows outside the training history."""
        means = {
            name: self.overall[f"{name}_total"] / max(self.overall[f"{name}_rows"], 1)
            for name in NULLABLE_INPUTS
        }
        fill_values = {
            name: round(math.copysign(math.expm1(abs(mean)), mean), 4)
            for name, mean in means.items()
        }
        return InputEncoding(self._table(self._effect(range(NUM_FOLDS))), fill_values)

    def encode_out_of_fold(self, history: DataFrame) -> DataFrame:
        """Target-encode each history row using only the other folds, so its label cannot leak into its features."""
        effects = [
            self._effect([fold for fold in range(NUM_FOLDS) if fold != held_out])
            for held_out in range(NUM_FOLDS)
        ]
        encoded_df = self._table(f"array({', '.join(effects)})").look_up(history)
        return encoded_df.withColumns(
            {column: F.get(column, _fold()) for column in EFFECT_COLUMNS.values()}
        )

    def _effect(self, folds: Sequence[int]) -> str:
        count_cols, sum_cols = (
            [f"{prefix}_{fold}" for fold in folds] for prefix in ("rows", "total")
        )
        mean = sum(self.overall[name] for name in sum_cols) / max(
            sum(self.overall[name] for name in count_cols), 1
        )
        count_expr = " + ".join(count_cols)
        # Cast to single precision to drop the trailing digits, which depend on the summation order.
        return f"float(({' + '.join(sum_cols)} - ({count_expr}) * {mean!r}D) / ({count_expr} + {PRIOR_ROWS}))"

    def _table(self, effect_expr: str) -> ValueTable:
        effects_df = self.per_value.selectExpr(
            "input_name", "input_value", f"{effect_expr} AS effect"
        )
        return ValueTable(effects_df, "effect", self.sizes)


def _fold() -> Column:
    return F.pmod(F.hash(*KEY), F.lit(NUM_FOLDS))
