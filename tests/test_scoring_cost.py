"""Tests that the code Spark generates for forecasting stays within the JVM's JIT method size limit."""

import re

from aislecast import ModelSettings
from aislecast.plans import models
from aislecast.sources.tables import Table
from tests.support import session_settings

JIT_METHOD_SIZE_LIMIT = 8000


def test_two_model_forecast_codegen_stays_within_jit_limit(
    spark, messy_dir, monkeypatch, capsys
):
    written_dfs, original_replace = [], Table.replace

    def spy_replace(table, df, **options):
        written_dfs.append(df)
        return original_replace(table, df, **options)

    monkeypatch.setattr(Table, "replace", spy_replace)
    models.predict_units(spark, messy_dir, ModelSettings(trees=1, leaves=2))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        written_dfs[-1].explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= JIT_METHOD_SIZE_LIMIT
    )
