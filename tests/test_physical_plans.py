"""Tests that core physical plans scale: few shuffles, predicate pushdown, column pruning and no Python UDFs."""

import re

import pytest
from aislecast.operators.features import add_panel_features
from aislecast.operators.keys import require_unique
from aislecast.operators.landing import build_panel
from aislecast.plans import decisions, quality
from aislecast.plans.inputs import Inputs
from aislecast.schemas import SERIES_KEY
from aislecast.session import MAX_TASKS, task_count
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    session_settings,
    transactions,
)

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "128",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.files.minPartitionNum": "8",
}


def count_shuffles(rows):
    return len(re.findall(r"\bExchange ", get_physical_plan(rows)))


def test_deduplication_uniqueness_check_and_features_share_one_shuffle(
    spark, small_dir
):
    df = add_panel_features(
        require_unique(Inputs(spark, small_dir).panel, SERIES_KEY, "transactions")
    )
    assert count_shuffles(df) == 1
    assert get_physical_plan(df).count("Sort [") == 1


def test_task_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    row_counts = [0, 500, 200_000 * cores, 2_500_000 * cores, 10**15]
    assert [task_count(spark, row_count) for row_count in row_counts] == [
        1,
        1,
        cores,
        3 * cores,
        MAX_TASKS,
    ]


def test_skewed_series_is_partially_deduplicated_before_any_shuffle(spark, messy_dir):
    plan = get_physical_plan(
        build_panel(Inputs(spark, messy_dir).transactions, crowded_rows=200)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan[plan.rindex("Exchange") :])


@pytest.mark.parametrize(
    "query", [decisions.score_candidates, decisions.promo_calendar]
)
def test_per_series_queries_use_one_shuffle(spark, small_dir, query):
    assert count_shuffles(query(spark, small_dir)) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(decisions.expand_price_grid(spark, small_dir))
    assert (
        "GreaterThan(week_end_date," in plan and "GreaterThanOrEqual(units,0)" in plan
    )
    assert "visits" not in plan and "loaded_at" not in plan


def test_stored_settings_are_broadcast_only_below_auto_broadcast_threshold(
    spark, small_dir
):
    assert "Broadcast" in get_physical_plan(
        decisions.policy_scenarios(spark, small_dir)
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Python|Pandas",
            get_physical_plan(decisions.policy_scenarios(spark, small_dir)),
        )


@pytest.mark.parametrize(
    "query", [decisions.recommend_by_formula, decisions.action_precedents]
)
def test_decision_queries_reuse_materialized_panel(spark, small_dir, query):
    assert not any("weekly_tx" in path for path in query(spark, small_dir).inputFiles())
