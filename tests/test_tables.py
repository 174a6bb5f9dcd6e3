"""Tests for published tables: replace, upsert, recovery from failed writes and CSV round trips."""

import re
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from aislecast.operators.split import time_cutoff
from aislecast.schemas import KEY, SERIES_KEY, conform_to_schema
from aislecast.sources import tables
from aislecast.sources.scratch import checkpoint, materialize, get_checkpoint_dir
from tests.support import (
    get_physical_plan,
    make_sale,
    table,
    transactions,
    values,
    week,
)

SCHEMA = {"key": "bigint", "text": "string"}


def pairs(spark, *rows):
    return table(spark, [dict(zip(SCHEMA, row)) for row in rows], SCHEMA)


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, warehouse):
    target_table = warehouse.table("pairs")
    target_table.replace(pairs(spark, (1, "old"), (2, "old")))
    snapshot_df = target_table.read()
    original_folders = target_table.folders()
    assert target_table.replace(pairs(spark, (3, "new"))) == 1
    assert values(target_table.read()) == [(3, "new")]
    assert values(snapshot_df) == [(1, "old"), (2, "old")]
    assert target_table.superseded() == original_folders


def test_upsert_replaces_all_rows_with_matching_keys(spark, warehouse):
    target_table = warehouse.table("pairs", ("key",))
    target_table.upsert(pairs(spark, (1, "a"), (1, "b"), (2, "a"), (4, "a")))
    target_table.upsert(pairs(spark, (1, "c"), (3, "c"), (3, "d")))
    target_table.upsert(pairs(spark, (3, None), (2, "e")))
    target_table.upsert(pairs(spark))
    assert values(warehouse.table("pairs").read()) == [
        (1, "c"),
        (2, "e"),
        (3, None),
        (4, "a"),
    ]


def test_upsert_rewrites_only_affected_partitions_and_reads_need_no_join(
    spark, warehouse
):
    panel_table = warehouse.transactions
    panel_table.replace(
        transactions(
            spark,
            [
                make_sale(week_index, upc=upc)
                for week_index in range(4)
                for upc in (1, 2)
            ],
        )
    )
    unaffected_files = {
        path for path in panel_table.read().inputFiles() if str(week(3)) not in path
    }
    for units in range(40):
        panel_table.upsert(transactions(spark, [make_sale(3, units=units)]))
    assert len(unaffected_files) == 3 and unaffected_files < set(
        panel_table.read().inputFiles()
    )
    assert all(
        str(week(3)) in folder or folder.endswith("changes")
        for folder in panel_table.superseded()
    )

    holdout_df = panel_table.read().filter(
        time_cutoff(panel_table.read(), 0.7).is_holdout
    )
    assert values(holdout_df, "upc", "units") == [(1, 39), (2, 10)]
    assert "Join" not in get_physical_plan(holdout_df)
    assert re.search(
        r"PartitionFilters: \[[^]]*week_end_date#\d+ > ", get_physical_plan(holdout_df)
    )


@pytest.mark.parametrize("key", [KEY, SERIES_KEY], ids=["by_week", "by_hash"])
def test_upsert_partitions_growing_table_and_supports_null_keys_and_schema_evolution(
    spark, warehouse, monkeypatch, key
):
    monkeypatch.setattr(tables, "SMALL_TABLE_ROWS", 3)
    target_table = warehouse.table("sales", key)
    target_table.upsert(
        transactions(
            spark, [make_sale(week_end_date=None, store_num=None), make_sale(0)]
        )
    )
    assert len(target_table.folders()) == 1
    target_table.upsert(
        transactions(spark, [make_sale(i, store_num=i) for i in (1, 2, 3)])
    )
    assert target_table.current().note["layout"]
    corrected_df = transactions(
        spark, [make_sale(week_end_date=None, store_num=None, units=7)]
    )
    target_table.upsert(corrected_df.withColumn("shelf.no", F.lit(4)))
    assert values(target_table.read(), "week_end_date", "units", "`shelf.no`") == [
        (None, 7, 4),
        *[(week(week_index), 10, None) for week_index in range(4)],
    ]


def test_failed_write_is_not_visible_and_can_be_retried(spark, warehouse):
    target_table = warehouse.table("pairs", ("key",))
    target_table.replace(pairs(spark, (1, "old")))
    failing_df = spark.range(2).select(
        F.col("id").alias("key"), F.raise_error("stopped").cast("string").alias("text")
    )
    with pytest.raises(Exception, match="stopped"):
        target_table.upsert(failing_df)
    assert values(target_table.read()) == [(1, "old")]
    target_table.upsert(pairs(spark, (1, "new")))
    assert values(target_table.read()) == [(1, "new")]


def test_reading_unpublished_table_fails(warehouse):
    assert not warehouse.frame.exists()
    with pytest.raises(FileNotFoundError):
        warehouse.frame.read()


def test_csv_round_trip_preserves_values(spark, warehouse):
    # Synthetic strings: every sequence of up to three characters that commonly break CSV parsers.
    special_chars = [
        "",
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "\ufeff",
        "é",
        "\U0001f6d2",
    ]
    texts = [
        None,
        "first",
        "null",
        "x" * 100_000,
        *sorted({"".join(chars) for chars in product(special_chars, repeat=3)}),
    ]
    numbers = [0.1 + 0.2, -1e-300, 1.7e308, None]
    dates = [date(2021, 1, 2), date(1500, 3, 1), None]
    schema = {"first": "string", "number": "double", "day": "date", "last": "string"}
    df = table(
        spark,
        [
            {"first": text, "number": numbers[i % 4], "day": dates[i % 3], "last": text}
            for i, text in enumerate(texts)
        ],
        schema,
    )
    csv_table = warehouse.csv("trip", schema)
    assert csv_table.replace(df) == len(texts)
    assert values(csv_table.read()) == values(df)


def test_csv_read_rejects_mismatched_header(spark, warehouse):
    warehouse.csv("pairs", SCHEMA).replace(pairs(spark, (1, "a")))
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        warehouse.csv("pairs", {"id": "bigint", "name": "string"}).read().collect()


def test_conform_to_schema_is_case_insensitive_and_keeps_extra_columns(spark):
    df = table(
        spark,
        [{"KEY": 1, "Text": "a", "shelf.no": 4}],
        {"KEY": "int", "Text": "string", "shelf.no": "int"},
    )
    assert conform_to_schema(df, SCHEMA, "pairs").dtypes == [
        ("key", "bigint"),
        ("text", "string"),
        ("shelf.no", "int"),
    ]
    with pytest.raises(ValueError, match="pairs lacks the required columns: text"):
        conform_to_schema(df.drop("Text"), SCHEMA, "pairs")


def test_checkpoint_and_materialize_write_to_configured_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    assert checkpoint_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    for truncate_lineage in (checkpoint, materialize):
        existing_paths = set(checkpoint_dir.iterdir())
        result_df = truncate_lineage(pairs(spark, (1, "a")))
        assert values(result_df) == [(1, "a")]
        assert set(checkpoint_dir.iterdir()) - existing_paths


def test_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
