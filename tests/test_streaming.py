"""Test that streaming tables stay up to date regardless of batching, ordering, duplicates and restarts."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from aislecast.operators.scorers import formula_scorer
from aislecast.plans import streams_sql
from aislecast.plans.inputs import Inputs
from aislecast.schemas import FEED, INPUT_TABLES, WORKBOOKS
from aislecast.sources.tables import Table
from aislecast.sources.workbooks import TRANSACTION_SHEET
from aislecast.streaming import derived, latest
from aislecast.streaming.runner import (
    SHUFFLE_PARTITIONS,
    read_parquet_stream,
    replay_as_stream,
)
from tests.generated import generate_dirty_tables, write_tables
from tests.generated_workbooks import deliveries, grid, build_workbook_bytes
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    run_sql,
    make_sale,
    values,
    week,
)

# Live table name -> (source table, function that starts the job, reference SQL for the expected rows).
JOBS = {
    "feed": (
        "tx_feed",
        lambda warehouse, stream_df, inputs: latest.upsert_feed(warehouse, stream_df),
        streams_sql.LATEST_FEED_VERSIONS,
    ),
    "stores": (
        "store_lookup",
        lambda warehouse, stream_df, inputs: latest.keep_stores_resolved(
            warehouse, stream_df
        ),
        streams_sql.STORES_WITH_LISTING_COUNTS,
    ),
    "history": (
        "weekly_tx",
        lambda warehouse, stream_df, inputs: derived.keep_history_features(
            warehouse, stream_df
        ),
        streams_sql.DEMAND_HISTORY,
    ),
    "weekly_totals": (
        "tx_feed",
        lambda warehouse, stream_df, inputs: derived.keep_weekly_totals(
            warehouse, stream_df, inputs.products
        ),
        streams_sql.WEEKLY_TOTALS,
    ),
    "forecast_error": (
        "tx_feed",
        lambda warehouse, stream_df, inputs: derived.track_forecast_error(
            warehouse, stream_df, inputs.panel
        ),
        streams_sql.WEEKLY_FORECAST_ERRORS,
    ),
    "recommendations": (
        "tx_feed",
        lambda warehouse, stream_df, inputs: derived.keep_recommendations(
            warehouse, stream_df, inputs.panel, formula_scorer
        ),
        streams_sql.NEXT_ACTIONS,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, warehouse, tmp_path, monkeypatch, name
):
    source, start_job, reference_sql = JOBS[name]
    tables = generate_dirty_tables(rows=900)
    schema = INPUT_TABLES[source]
    input_dir = tmp_path / "inbox"
    rows = random.Random(5).sample(tables[source], len(tables[source]))
    first_batch = rows[: len(rows) // 2]
    overlapping_batch = rows[len(rows) // 3 :]
    partial_data_dir = write_tables(tmp_path / "so_far", tables | {source: first_batch})
    full_data_dir = write_tables(tmp_path / "everything", tables)

    def run_stream():
        start_job(
            warehouse,
            read_parquet_stream(spark, str(input_dir), schema),
            Inputs(spark, full_data_dir),
        ).awaitTermination()

    def upsert_then_fail(table, changes, original_upsert=Table.upsert):
        original_upsert(table, changes)
        raise RuntimeError("stopped")

    def assert_matches_reference(data_dir):
        expected = run_sql(reference_sql, data_dir)
        assert_same_rows(
            warehouse.live(name).read().select(*expected.column_names), expected
        )

    append_parquet_file(input_dir, first_batch, schema)
    run_stream()
    assert_matches_reference(partial_data_dir)

    append_parquet_file(input_dir, overlapping_batch, schema)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "upsert", upsert_then_fail)
        run_stream()
    run_stream()
    assert_matches_reference(full_data_dir)


def test_stale_or_invalid_message_does_not_overwrite_latest_record(
    spark, warehouse, tmp_path
):
    invalid_sale = make_sale(feed_id=9, units=None)
    for batch in (
        [make_sale(feed_id=5, units=50), invalid_sale],
        [make_sale(feed_id=3, units=30), invalid_sale],
    ):
        append_parquet_file(tmp_path / "inbox", batch, FEED)
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), FEED, files_per_batch=1
    )
    latest.upsert_feed(warehouse, stream_df).awaitTermination()
    assert values(warehouse.live("feed").read(), "feed_id", "units", "versions") == [
        (5, 50, 2)
    ]
    assert values(warehouse.quarantine("live_feed").read(), "feed_id", "reason") == [
        (9, "bad_units")
    ]


def test_replay_runs_multiple_batches_with_requested_state_partitions(
    spark, warehouse, messy_dir
):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    query = latest.upsert_feed(
        warehouse,
        replay_as_stream(Inputs(spark, messy_dir).table("tx_feed"), FEED),
        state_partitions=2,
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS) == original_partitions
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numShufflePartitions
        for progress in query.recentProgress
    ] == [2, 2, 2]
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert not re.search("Python|Arrow|Pandas", query._jsq.explainInternal(False))


@pytest.mark.parametrize("name", ["history", "weekly_totals"])
def test_rows_read_per_batch_stay_constant(
    spark, warehouse, tmp_path, monkeypatch, empty_dir, name
):
    source, start_job, _ = JOBS[name]
    schema = INPUT_TABLES[source]
    read_counts = []
    original_read_near = Table.read_near

    def read_near_spy(table, df):
        read_counts.append(original_read_near(table, df).count())
        return original_read_near(table, df)

    monkeypatch.setattr("aislecast.sources.tables.SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(Table, "read_near", read_near_spy)
    initial_rows = [
        make_sale(week_index, store_num=store)
        for week_index in range(4)
        for store in range(40)
    ]
    for batch_index, batch in enumerate(
        [initial_rows, *[[make_sale(3, units=units)] for units in range(4)]]
    ):
        append_parquet_file(
            tmp_path / "inbox",
            [row | {"src_row": batch_index, "feed_id": batch_index} for row in batch],
            schema,
        )
        stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), schema)
        start_job(warehouse, stream_df, Inputs(spark, empty_dir)).awaitTermination()
    assert read_counts[1:] == [read_counts[1]] * 4 and 0 < read_counts[1] < len(
        initial_rows
    )


def test_workbook_stream_deduplicates_redeliveries_and_quarantines_invalid_data(
    spark, warehouse, tmp_path
):
    def make_workbook(*sales):
        return build_workbook_bytes(
            {TRANSACTION_SHEET.name: grid(TRANSACTION_SHEET, sales)}
        )

    # The third file is deliberately unreadable.
    first, second, corrupt = deliveries(
        [
            make_workbook(make_sale(units=1), make_sale(1, display=2)),
            make_workbook(make_sale(units=2)),
            b"PK",
        ]
    )
    for batch in ([second, corrupt], [first, second, corrupt]):
        append_parquet_file(tmp_path / "inbox", batch, WORKBOOKS)
        latest.load_workbooks(
            warehouse, read_parquet_stream(spark, str(tmp_path / "inbox"), WORKBOOKS)
        ).awaitTermination()
    assert values(
        warehouse.live("transactions").read(), "week_end_date", "units", "copies"
    ) == [(week(0), 2, 2)]
    assert values(
        warehouse.quarantine("live_transactions").read(),
        "workbook_id",
        "sheet_row",
        "reason",
    ) == [
        (1, 4, "bad_flag"),
        (3, 0, "unreadable"),
    ]
