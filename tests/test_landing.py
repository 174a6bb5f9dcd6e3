"""Tests for landing, merging and exporting transactions."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aislecast.jobs.export import export_recommendations, export_sorted_transactions
from aislecast.jobs.extract import extract_text_export
from aislecast.operators import ordering
from aislecast.operators.keys import estimate_key_sizes, require_unique
from aislecast.operators.landing import (
    build_panel,
    nullify_non_finite_amounts,
    split_transactions,
)
from aislecast.operators.lookups import resolve_stores
from aislecast.plans.inputs import Inputs
from aislecast.plans.landing_sql import LANDED_TRANSACTIONS
from aislecast.schemas import RECOMMENDATIONS, SERIES, TRANSACTIONS
from tests.support import (
    assert_same_rows,
    make_product_listings_df,
    run_sql,
    make_sale,
    session_settings,
    make_store_listings_df,
    table,
    transactions,
    values,
    week,
)


def test_resolve_stores_keeps_first_listing(spark):
    listings = [
        (10, "THRIFT", "OH"),
        (20, "EVERYDAY", "TX"),
        (20, "PREMIUM", "KY"),
        (30, "THRIFT", "IN"),
        (30, "THRIFT", "IN"),
        (40, None, "OH"),
        (40, "PREMIUM", "TX"),
        (50, "", "OH"),
        (50, " ", "OH"),
    ]
    columns = ("store_id", "seg_value_name", "address_state_prov_code")
    resolved_df = resolve_stores(
        make_store_listings_df(spark, [dict(zip(columns, row)) for row in listings])
    )
    assert values(resolved_df, *columns) == [
        (10, "THRIFT", "OH"),
        (20, "AMBIGUOUS", "TX"),
        (30, "THRIFT", "IN"),
        (40, None, "OH"),
        (50, "AMBIGUOUS", "OH"),
    ]
    assert_same_rows(
        resolve_stores(resolved_df).drop("listings"), resolved_df.drop("listings")
    )


def test_table_with_duplicate_key_is_not_published(spark, warehouse):
    duplicate_key_df = make_store_listings_df(
        spark, [{"store_id": 4}, {"store_id": 5}, {"store_id": 5}]
    )
    with pytest.raises(Exception, match="stores repeats the key 5"):
        warehouse.stores.replace(
            require_unique(duplicate_key_df, ["store_id"], "stores")
        )
    assert not warehouse.stores.exists()


def test_skewed_series_is_detected_and_landed_correctly(spark, messy_dir):
    df = Inputs(spark, messy_dir).transactions.drop("loaded_at")
    assert values(
        estimate_key_sizes(df, SERIES, 200).filter("estimated_rows > 200"), *SERIES
    ) == [(2, 100)]
    assert_same_rows(
        build_panel(df, crowded_rows=200), run_sql(LANDED_TRANSACTIONS, messy_dir)
    )


def test_unparseable_text_rows_are_quarantined_with_raw_values(spark, warehouse):
    # Synthetic data: the second row has an invalid date.
    key = {"store_num": "01", "upc": "2.0"}
    rows = [
        key | {"week_end_date": "1/2/2021", "price": "$2"},
        key | {"week_end_date": "2/30/2021"},
    ]
    counts = extract_text_export(
        warehouse, table(spark, rows, dict.fromkeys(TRANSACTIONS, "string"))
    )
    assert counts == {"transactions": 1, "keyless_rows": 1}
    assert values(
        warehouse.extracted("text_export").read(), "week_end_date", "upc", "bad_cells"
    ) == [(week(0), 2, 1)]
    assert values(
        warehouse.quarantine("text_rows").read(), "original.week_end_date"
    ) == [("2/30/2021",)]


def test_export_is_sorted_within_and_across_files(spark, warehouse, messy_dir):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        count = export_sorted_transactions(
            warehouse, Inputs(spark, messy_dir).transactions
        )["transactions"]
    files = sorted(Path(warehouse.sorted_export.path).glob("part-*.parquet"))
    row_numbers = [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, count + 1))


def test_limit_above_top_k_threshold_returns_same_rows(spark, messy_dir, monkeypatch):
    df = Inputs(spark, messy_dir).transactions.select("src_row", "units")
    top_k_df = ordering.limit_rows(df, 700, ["src_row"])
    monkeypatch.setattr(ordering, "MAX_TOP_K", 10)
    assert_same_rows(ordering.limit_rows(df, 700, ["src_row"]), top_k_df)


def test_single_pass_split_matches_skew_aware_split(spark, messy_dir):
    df = Inputs(spark, messy_dir).transactions
    for single_pass_df, skew_aware_df in zip(
        split_transactions(df), split_transactions(df, crowded_rows=200)
    ):
        assert_same_rows(
            nullify_non_finite_amounts(single_pass_df),
            nullify_non_finite_amounts(skew_aware_df),
        )


def test_external_readers_see_only_latest_export_at_fixed_path(spark, warehouse):
    for upcs in ([1, 2, 3], [4, 5]):
        export_sorted_transactions(
            warehouse, transactions(spark, [make_sale(upc=upc) for upc in upcs])
        )
        recs_df = table(spark, [{"upc": upc} for upc in upcs], RECOMMENDATIONS)
        export_recommendations(
            warehouse,
            recs_df,
            make_store_listings_df(spark, []),
            make_product_listings_df(spark, []),
        )
    exports_dir = Path(warehouse.root, "exports")
    assert pq.read_table(exports_dir / "sorted_transactions")["upc"].to_pylist() == [
        4,
        5,
    ]
    files = (exports_dir / "recommendations").rglob("*.csv")
    assert sorted(
        row["upc"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ) == ["4", "5"]
