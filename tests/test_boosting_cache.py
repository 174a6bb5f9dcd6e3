"""Test that boosting caches the features once and only the residuals after each tree."""

import pytest

from aislecast import ModelSettings
from aislecast.model import boosting

ROWS, INPUTS, TREES = 8000, 26, 3


def fit(spark):
    features_sql = ", ".join(f"double(hash(id, {i}))" for i in range(INPUTS))
    train_df = spark.range(ROWS, numPartitions=4).selectExpr(
        "id", f"array({features_sql}) AS _features", "sin(id) AS label"
    )
    (model,) = boosting.boost(
        train_df, ["id"], ROWS, [ModelSettings(trees=TREES, rate=0.5, leaves=4)]
    )
    return model.toDebugString.splitlines()[1:]


def get_cached_rdds(spark):
    return {
        info.id(): info for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
    }


def add_post_tree_hook(monkeypatch, hook):
    original_grow = boosting._grow

    def grow_with_hook(*args):
        trees = original_grow(*args)
        hook()
        return trees

    monkeypatch.setattr(boosting, "_grow", grow_with_hook)


def test_features_are_cached_once_in_deserialized_form(spark, monkeypatch):
    existing_rdds = get_cached_rdds(spark)
    observed_rdds = {}
    add_post_tree_hook(
        monkeypatch, lambda: observed_rdds.update(get_cached_rdds(spark))
    )
    fit(spark)
    new_rdds = [
        info for rdd_id, info in observed_rdds.items() if rdd_id not in existing_rdds
    ]
    assert (
        ROWS * INPUTS
        < sum(info.memSize() for info in new_rdds)
        < 1.1 * ROWS * (INPUTS + 8 * TREES)
    )
    assert all(info.storageLevel().deserialized() for info in new_rdds)


def test_cache_eviction_does_not_change_trees(spark, monkeypatch):
    existing_rdds = get_cached_rdds(spark)
    expected = fit(spark)

    def unpersist_new_rdds():
        for rdd_id in get_cached_rdds(spark).keys() - existing_rdds:
            spark.sparkContext._jsc.getPersistentRDDs()[rdd_id].unpersist(True)

    add_post_tree_hook(monkeypatch, unpersist_new_rdds)
    assert fit(spark) == expected


def test_raises_on_mismatched_feature_and_residual_blocks(spark):
    features_rdd, residuals_rdd = (
        spark.sparkContext.parallelize([(digest, None)], 1) for digest in (1, 2)
    )
    with pytest.raises(Exception, match="another order"):
        boosting._zip_blocks(features_rdd, residuals_rdd).collect()
