"""Test that upserts copy unchanged rows without shuffling them."""

from aislecast.sources import tables
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    make_sale,
    session_settings,
    transactions,
    values,
    week,
)


def test_upsert_shuffles_only_changed_rows(spark, warehouse, monkeypatch):
    panel_table = warehouse.transactions
    plans = []
    original_write = tables._write_counted
    panel_table.replace(
        transactions(
            spark,
            [
                make_sale(week_index, upc=upc)
                for week_index in range(2)
                for upc in (1, 2)
            ],
        )
    )

    def write_spy(df, *args):
        plans.append(get_physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(tables, "_write_counted", write_spy)
    with session_settings(spark, NO_BROADCAST_CONF):
        panel_table.upsert(
            transactions(
                spark, [make_sale(week_index, units=7) for week_index in range(2)]
            )
        )
    assert (
        "BroadcastHashJoin" in plans[-1]
        and plans[-1].count("Exchange hashpartitioning") == 1
    )
    assert plans[-1].index("Exchange hashpartitioning") > plans[-1].index(
        "BroadcastExchange"
    )
    assert values(panel_table.read(), "upc", "units") == [
        (1, 7),
        (1, 7),
        (2, 10),
        (2, 10),
    ]


def test_upsert_merges_all_changes_when_keys_exceed_broadcast_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 2)
    initial_units = {
        (week_index, upc): 10 for week_index in range(4) for upc in range(4)
    }
    changes = dict.fromkeys(
        [(0, 0), (0, 1), (1, 0), (1, 1), (1, 9), (2, 3), (7, 0)], 99
    )
    panel_table = warehouse.transactions
    for write, units_by_key in (
        (panel_table.replace, initial_units),
        (panel_table.upsert, changes),
    ):
        write(
            transactions(
                spark,
                [
                    make_sale(week_index, upc=upc, units=units)
                    for (week_index, upc), units in units_by_key.items()
                ],
            )
        )
    expected = sorted(
        (week(week_index), upc, units)
        for (week_index, upc), units in (initial_units | changes).items()
    )
    assert values(panel_table.read(), "week_end_date", "upc", "units") == expected
