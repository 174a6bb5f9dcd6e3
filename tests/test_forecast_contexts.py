"""Test that the multi-week forecast reuses the DataFrame its model was trained on."""

from aislecast import ModelSettings
from aislecast.operators import planning
from aislecast.plans import models
from aislecast.plans.inputs import Inputs
from tests.support import assert_same_rows


def test_builds_next_week_contexts_without_reloading_sales(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(
        planning, "multi_week_forecast", lambda contexts_df, _: contexts_df
    )
    contexts_df = models.multi_week_forecast(
        spark, messy_dir, ModelSettings(trees=1, leaves=2)
    )
    expected_df = Inputs(spark, messy_dir).next_week
    assert not any("weekly_tx" in path for path in contexts_df.inputFiles())
    assert_same_rows(contexts_df.select(*expected_df.columns), expected_df)
