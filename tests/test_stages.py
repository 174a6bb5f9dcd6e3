"""End-to-end pipeline tests from workbooks to the report: failure recovery, settings changes and retraining."""

import json
from dataclasses import replace
from datetime import date

import pytest

from aislecast import STANDARD_POLICY, ModelSettings, cli
from aislecast.jobs import stages
from aislecast.plans.catalog import named_queries
from aislecast.schemas import FEED, PRODUCTS, STORES, TRANSACTIONS
from aislecast.sources.workbooks import PRODUCT_SHEET, STORE_SHEET, TRANSACTION_SHEET
from tests.generated_workbooks import grid, build_workbook_bytes
from tests.support import (
    append_parquet_file,
    feed,
    add_row_numbers,
    make_sale,
    table,
    transactions,
    values,
    week,
)

TINY_MODEL = ModelSettings(trees=1, rate=0.5, leaves=2)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def stop(*args):
    raise SimulatedJobFailure


@pytest.fixture
def inbox(tmp_path):
    """Create synthetic workbooks for two stores (ten weeks of three products each), plus a truncated file."""
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for store in (1, 2):
        sales = [
            make_sale(n, store_num=store, upc=upc, feature=n % 2)
            for n in range(10)
            for upc in range(3)
        ]
        (inbox_dir / f"store {store}.xlsx").write_bytes(
            build_workbook_bytes(
                {
                    STORE_SHEET.name: grid(
                        STORE_SHEET, [{"store_id": store, "seg_value_name": "THRIFT"}]
                    ),
                    PRODUCT_SHEET.name: grid(
                        PRODUCT_SHEET, [{"upc": 1, "description": "Oats, rolled"}]
                    ),
                    TRANSACTION_SHEET.name: grid(
                        TRANSACTION_SHEET, [*sales, make_sale(units=-1)]
                    ),
                }
            )
        )
    (inbox_dir / "store 3.xlsx").write_bytes(b"PK\x03\x04")
    return inbox_dir


def test_pipeline_reruns_only_incomplete_or_stale_stages(warehouse, inbox, monkeypatch):
    def run_pipeline(policy=STANDARD_POLICY):
        return stages.run_all_stages(warehouse, str(inbox), policy, TINY_MODEL)

    def count_output_versions():
        outputs = (
            warehouse.transactions,
            warehouse.frame,
            warehouse.models,
            warehouse.recommendations,
        )
        return [len(list(output.newest_first())) for output in outputs]

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(stages, "train_and_evaluate", stop)
        run_pipeline()
    assert count_output_versions() == [1, 1, 0, 0]

    counts = run_pipeline()
    assert count_output_versions() == [1, 1, 1, 1]
    assert counts["extract"]["faulty_sheets"] == 3
    assert counts["land"] == {
        "transactions": 60,
        "stores": 2,
        "products": 1,
        "quarantined": 2,
    }
    assert counts["train"] == {"train_rows": 48, "test_rows": 12}
    assert counts["recommend"] == {
        "recommendations": 24,
        "candidates": 96,
        "contexts": 12,
        "multipliers": 4,
        "patterns": 2,
    }
    assert set(values(warehouse.recommendations.read(), "week_end_date", "seg")) == {
        (week(8), "THRIFT"),
        (week(9), "THRIFT"),
    }

    assert run_pipeline() == counts
    assert count_output_versions() == [1, 1, 1, 1]

    run_pipeline(replace(STANDARD_POLICY, lambda_promo=1.0))
    assert count_output_versions() == [1, 1, 1, 2]

    (inbox / "store 3.xlsx").write_bytes((inbox / "store 2.xlsx").read_bytes())
    assert run_pipeline()["land"]["quarantined"] == 33
    assert count_output_versions() == [2, 2, 2, 3]


def test_cli_runs_each_job_individually(spark, warehouse, inbox, tmp_path, capsys):
    def run_cli(command, *options):
        cli.main([command, "--warehouse", warehouse.root, *map(str, options)])
        return capsys.readouterr().out

    policy_path = tmp_path / "policy.json"
    feed_dir = tmp_path / "feed"
    policy_path.write_text(
        json.dumps({"price_multipliers": [1.0, 0.9], "sample_rows": 5})
    )
    append_parquet_file(feed_dir, add_row_numbers([make_sale(10)], "feed_id"), FEED)

    assert json.loads(run_cli("extract", "--workbooks", inbox))["transactions"] == 62
    assert json.loads(run_cli("land"))["transactions"] == 60
    assert json.loads(run_cli("features")) == {"frame": 60}
    assert json.loads(run_cli("train", "--trees", 1, "--leaves", 2))["test_rows"] == 12
    assert json.loads(run_cli("forecast")) == {"forecasts": 12}
    assert json.loads(run_cli("recommend", "--policy", policy_path))["candidates"] == 20
    assert json.loads(run_cli("report"))["promo_rate"] == 2
    assert "revenue_only" in run_cli("show", "--table", "reports/promo_rate")
    assert "smape" in run_cli("show", "--table", "metrics")
    assert json.loads(run_cli("export-recommendations"))["recommendations"] == 10

    run_cli("stream-recommendations", "--source", feed_dir, "--policy", policy_path)
    assert values(warehouse.live("recommendations").read(), "week_end_date") == [
        (week(11),)
    ]
    assert json.loads(run_cli("merge", "--feed", feed_dir))["merged"] == 1
    assert json.loads(run_cli("refresh")) == {"refreshed": 1}
    assert (
        json.loads(run_cli("next-week", "--policy", policy_path, "--formula"))[
            "recommendations"
        ]
        == 2
    )
    assert len(json.loads(run_cli("folders", "--table", "frame"))["current"]) == 11
    assert json.loads(run_cli("outcomes", "--table", "weekly_recommendations")) == {
        "outcomes": 1
    }


def test_parquet_without_row_numbers_is_read_in_file_order(warehouse, tmp_path):
    for batch in (
        [make_sale(0, units=1), make_sale(1, units=2)],
        [make_sale(0, units=3), make_sale(0, units=4)],
    ):
        append_parquet_file(tmp_path / "transactions", batch, TRANSACTIONS)
    append_parquet_file(
        tmp_path / "stores",
        [{"store_id": 1, "store_name": name} for name in ("Quay", "Mill")],
        STORES,
    )
    append_parquet_file(
        tmp_path / "products",
        [{"UPC": 1}],
        {name.upper(): data_type for name, data_type in PRODUCTS.items()},
    )
    options = [
        f"--{name}={tmp_path / name}"
        for name in ("warehouse", "transactions", "stores", "products")
    ]

    cli.main(["land-tables", *options])
    assert values(warehouse.transactions.read(), "week_end_date", "units") == [
        (week(0), 4),
        (week(1), 2),
    ]
    assert values(warehouse.stores.read(), "store_name") == [("Quay",)]

    cli.main(["export-transactions", *options[:2]])
    assert values(warehouse.sorted_export.read(), "row_no", "units") == [
        (1, 1),
        (2, 3),
        (3, 4),
        (4, 2),
    ]


def test_cli_lists_and_runs_named_queries(spark, small_dir, tmp_path, capsys):
    cli.main(["queries"])
    descriptions = json.loads(capsys.readouterr().out)
    assert list(descriptions) == list(named_queries()) and all(descriptions.values())
    cli.main(
        [
            "query",
            "--name",
            "ingest_counts",
            "--tables",
            small_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).first().tx_rows > 0


def test_cli_rejects_missing_policy_file(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "recommend",
                "--warehouse",
                str(tmp_path),
                "--policy",
                str(tmp_path / "absent.json"),
            ]
        )
    assert "absent.json" in capsys.readouterr().err
