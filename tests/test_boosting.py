"""Test that block-based boosting produces the same trees as Spark ML with less storage and fewer jobs."""

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from aislecast import ModelSettings
from aislecast.model import boosting, demand
from aislecast.model.demand import fit_demand_model, fit_demand_models
from aislecast.operators.split import TimeCutoff
from aislecast.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from aislecast.session import task_count
from aislecast.sources.scratch import checkpoint, materialize, get_checkpoint_dir
from tests.support import run_cases_in_parallel

NUM_ROWS = 30_000
CUT_AFTER_ALL_ROWS = TimeCutoff(10**6)


@pytest.fixture(scope="module")
def frame(spark):
    return materialize(
        spark.range(NUM_ROWS, numPartitions=2).selectExpr(
            "date_from_unix_date(int(id)) AS week_end_date",
            "pmod(hash(id), 50) AS units",
            *[
                f"pmod(hash(id, '{name}'), 3) AS {name}"
                for name in CATEGORICAL_INPUTS[:2]
            ],
            *[f"1 AS {name}" for name in CATEGORICAL_INPUTS[2:]],
            *[f"double(hash(id, '{name}') % 500) AS {name}" for name in NUMERIC_INPUTS],
        )
    )


def test_trees_match_spark_ml_for_same_seed(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 8000)
    features_sql = ", ".join(
        f"double(hash(id, {modulus}) % {modulus})"
        for modulus in (2, 7, 40, 300, 5000, 100_000)
    )
    train_df = (
        spark.range(NUM_ROWS, numPartitions=2)
        .selectExpr("id", f"array({features_sql}) AS _features")
        .selectExpr(
            "*",
            "ln(1 + abs(_features[1] * _features[2] + _features[3] + _features[4] / 20 + hash(id) % 30)) AS label",
        )
    )
    (model,) = boosting.boost(
        train_df,
        ["id"],
        NUM_ROWS,
        [ModelSettings(trees=4, rate=0.5, leaves=7, input_share=0.5)],
    )
    partitioned_df = train_df.repartition(
        task_count(spark, NUM_ROWS), "id"
    ).sortWithinPartitions("id")
    vectors_df = checkpoint(
        partitioned_df.withColumn("_features", array_to_vector("_features"))
    )
    reference_model = GBTRegressor(
        featuresCol="_features",
        maxIter=4,
        stepSize=0.25,
        maxDepth=3,
        maxBins=64,
        minInstancesPerNode=20,
        featureSubsetStrategy="0.5",
        seed=42,
    ).fit(vectors_df)
    predictions = (
        model.transform(reference_model.transform(vectors_df))
        .select("log_pred", "prediction")
        .toArrow()
    )
    assert (
        np.abs(
            predictions["log_pred"].to_numpy() - predictions["prediction"].to_numpy()
        ).max()
        < 1e-9
    )


def test_fit_does_not_copy_training_data_to_checkpoint_dir(spark, frame):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    fit_demand_model(frame, CUT_AFTER_ALL_ROWS, ModelSettings(trees=1, leaves=2))
    assert (
        sum(
            file.stat().st_size
            for new_path in set(checkpoint_dir.iterdir()) - existing_paths
            for file in new_path.rglob("*")
        )
        < 50 * NUM_ROWS
    )


def test_grid_fit_runs_fewer_jobs_than_total_tree_levels(spark, frame):
    grid = [
        ModelSettings(trees=10, leaves=15, rate=rate) for rate in (0.1, 0.2, 0.3, 0.4)
    ]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "grid")
    try:
        models = fit_demand_models(frame, CUT_AFTER_ALL_ROWS, grid)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [model.trees.treeWeights for model in models] == [
        [1.0] + 9 * [settings.rate] for settings in grid
    ]
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("grid")) < 4 * 10 * 4
    )


def test_large_fits_run_sequentially(spark, frame, monkeypatch):
    active_fits, concurrency_counts = [], []

    def slow_boost(*_):
        active_fits.append(None)
        time.sleep(1)
        concurrency_counts.append(len(active_fits))
        return [active_fits.pop()]

    monkeypatch.setattr(demand, "BUSY_ROWS_PER_CORE", 0)
    monkeypatch.setattr(demand, "boost", slow_boost)
    run_cases_in_parallel(
        spark, lambda df: fit_demand_model(df, CUT_AFTER_ALL_ROWS), [frame, frame]
    )
    assert concurrency_counts == [1, 1]
