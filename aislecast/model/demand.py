"""Gradient-boosted tree regression of ln(1 + units) on the 26 model features, together with their encoding."""

import threading
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.functions.numbers import log_target, units_from_log
from aislecast.model.boosting import boost
from aislecast.model.inputs import EFFECT_COLUMNS, InputEncoding, LabelTotals
from aislecast.operators.split import TimeCutoff
from aislecast.schemas import KEY
from aislecast.session import with_codegen_barrier
from aislecast.settings import FULL_MODEL, ModelSettings

# Above this many rows per core, one fit saturates the cluster. Such fits run serially, so only one holds cached data.
BUSY_ROWS_PER_CORE = 500_000

_large_fit_lock = threading.Lock()


@dataclass(frozen=True)
class DemandModel:
    """A demand model fitted on ``train_rows`` rows up to ``cut``. ``trees`` is None if there were no training rows."""

    settings: ModelSettings
    cut: TimeCutoff
    train_rows: int
    encoding: InputEncoding
    trees: GBTRegressionModel | None

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the target-encoded categorical features. Call this before expanding rows into candidates."""
        return self.encoding.effects.look_up(rows)

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Score encoded rows, adding ``log_pred`` and a finite, non-negative ``units_pred``."""
        if self.trees is None:
            predictions_df = encoded_df.withColumn("log_pred", F.lit(0.0))
        else:
            features_df = encoded_df.withColumn(
                "_features", self.encoding.feature_vector()
            )
            predictions_df = self.trees.transform(features_df).drop("_features")
        return predictions_df.withColumn(
            "units_pred", units_from_log(F.col("log_pred"))
        )

    def predict_units(self, rows: DataFrame) -> DataFrame:
        """Encode and score the rows of a feature frame."""
        return self.score(with_codegen_barrier(self.encode(rows))).drop(
            *EFFECT_COLUMNS.values()
        )

    def save(self, folder: str) -> dict[str, Any]:
        """Write the encoding and trees to a new folder, and return the metadata that ``load`` requires."""
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")
        return {
            "settings": asdict(self.settings),
            "cut_day": self.cut.day,
            "train_rows": self.train_rows,
            "encoding": self.encoding.save(f"{folder}/effects"),
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, description: dict[str, Any]
    ) -> "DemandModel":
        """Load a model written by ``save``."""
        return cls(
            ModelSettings(**description["settings"]),
            TimeCutoff(description["cut_day"]),
            description["train_rows"],
            InputEncoding.load(spark, f"{folder}/effects", description["encoding"]),
            (
                GBTRegressionModel.load(f"{folder}/trees")
                if description["train_rows"]
                else None
            ),
        )


def fit_demand_model(
    frame: DataFrame, cutoff: TimeCutoff, settings: ModelSettings = FULL_MODEL
) -> DemandModel:
    """Fit the encoding and trees on a materialised feature frame, using only rows up to the cutoff."""
    return fit_demand_models(frame, cutoff, [settings])[0]


def fit_demand_models(
    frame: DataFrame, cutoff: TimeCutoff, grid: Sequence[ModelSettings]
) -> list[DemandModel]:
    """Fit one model per grid entry, sharing the encoding and the passes over the data."""
    history = frame.filter(cutoff.is_history)
    totals = LabelTotals.gather(history, log_target(F.col("units")))
    num_rows = totals.rows
    encoding = totals.encoding()
    is_large = (
        num_rows
        > BUSY_ROWS_PER_CORE * frame.sparkSession.sparkContext.defaultParallelism
    )
    encode = partial(training_examples, totals=totals)
    with _large_fit_lock if is_large else nullcontext():
        gbt_models = (
            boost(history, KEY, num_rows, grid, encode)
            if num_rows
            else [None] * len(grid)
        )
    return [
        DemandModel(settings, cutoff, num_rows, encoding, trees)
        for settings, trees in zip(grid, gbt_models)
    ]


def training_examples(history: DataFrame, totals: LabelTotals) -> DataFrame:
    """Return the key, ``label`` and out-of-fold encoded ``_features`` array for each history row."""
    return totals.encode_out_of_fold(history).select(
        *KEY,
        log_target(F.col("units")).alias("label"),
        totals.encoding().feature_array().alias("_features"),
    )
