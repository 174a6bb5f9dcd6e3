"""Test that training avoids unnecessary shuffling and encoding of wide rows."""

from pyspark.sql import functions as F

from aislecast import ModelSettings
from aislecast.model import boosting
from aislecast.plans import models
from aislecast.plans.inputs import Inputs
from aislecast.sources import tables
from tests.support import make_sale, transactions, values, week

SINGLE_SPLIT_MODEL = ModelSettings(trees=1, leaves=2)


def test_unpartitioned_table_is_partitioned_on_first_upsert(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_TABLE_ROWS", 1)
    warehouse.frame.replace(
        transactions(spark, [make_sale(0), make_sale(1)]), partitioned=False
    )
    assert len(warehouse.frame.folders()) == 1
    warehouse.frame.upsert(transactions(spark, [make_sale(1, units=7)]))
    assert len(warehouse.frame.folders()) == 2
    assert values(warehouse.frame.read(), "week_end_date", "units") == [
        (week(0), 10),
        (week(1), 7),
    ]


def test_scratch_frame_is_not_partitioned_by_week(spark, messy_dir):
    inputs = Inputs(spark, messy_dir)
    frame_table = models._create_frame_warehouse(inputs).frame
    assert (
        len(frame_table.folders()) == 1
        and frame_table.read().count() == inputs.panel.count()
    )


def test_only_sampled_rows_are_encoded_twice(spark, monkeypatch):
    monkeypatch.setattr(boosting, "EDGE_ROWS", 100)
    encoded_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            encoded_row_count.add(len(batch))
            yield batch

    def encode(df):
        counted_df = df.mapInArrow(count_rows, df.schema)
        return counted_df.withColumns(
            {"label": F.sin("id"), "_features": F.array(F.cos("id"))}
        )

    boosting.boost(
        spark.range(2000, numPartitions=2), ["id"], 2000, [SINGLE_SPLIT_MODEL], encode
    )
    assert 2000 < encoded_row_count.value < 2200
