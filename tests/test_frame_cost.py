"""Test that joining store features does not shuffle the sales rows when the features are small enough to broadcast."""

import re

import pytest

from aislecast.operators import encoding
from aislecast.plans import models
from aislecast.plans.inputs import Inputs
from aislecast.sources.tables import Table
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_physical_plan,
    session_settings,
)


@pytest.mark.parametrize(
    ("limit", "join"),
    [(encoding.MAX_BROADCAST_BYTES, "BroadcastHash"), (0, "SortMerge")],
)
def test_broadcasts_store_features_based_on_measured_size(
    spark, messy_dir, monkeypatch, limit, join
):
    inputs, written_dfs = Inputs(spark, messy_dir), []
    monkeypatch.setattr(encoding, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(
        Table, "replace", lambda _, df, **options: written_dfs.append(df)
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        models._create_frame_warehouse(inputs)
        (features_df,) = written_dfs
        assert re.findall(r"(\w+)Join \[store_num", get_physical_plan(features_df)) == [
            join
        ]
    assert_same_rows(features_df, inputs.frame.select(*features_df.columns))
