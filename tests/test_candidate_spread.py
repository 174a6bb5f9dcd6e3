"""Test that candidates are partitioned so that each task can sort them in memory."""

import re

import pytest

from aislecast.operators import actions
from aislecast.plans import decisions
from tests import generated
from tests.support import add_row_numbers, get_physical_plan, make_sale

HOLDOUT_ROWS = 10_000
NUM_CANDIDATES = HOLDOUT_ROWS * 4 * 8
CANDIDATES_PER_TASK = 10_000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    sales = [
        make_sale(
            week_number,
            store_num=store,
            feature=store % 2,
            display=store // 2 % 2,
            tpr_only=store // 4 % 2,
        )
        for week_number in range(5)
        for store in range(HOLDOUT_ROWS)
    ]
    tables = {
        "weekly_tx": add_row_numbers(sales),
        "policy_configs": [{"config_id": 1}, {"config_id": 2}],
    }
    return generated.write_tables(tmp_path_factory.mktemp("stores"), tables)


@pytest.mark.parametrize(
    ("query", "candidates"),
    [
        (decisions.recommendation_gain, NUM_CANDIDATES),
        (decisions.discount_pivot, NUM_CANDIDATES),
        (decisions.policy_scenarios, 2 * NUM_CANDIDATES),
    ],
)
def test_partition_count_scales_with_candidate_count(
    spark, data_dir, monkeypatch, query, candidates
):
    monkeypatch.setattr(actions, "MAX_CANDIDATES_PER_TASK", CANDIDATES_PER_TASK)
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(query(spark, data_dir))
    )
    assert partition_counts == [str(candidates // CANDIDATES_PER_TASK)]
