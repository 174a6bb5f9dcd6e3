"""Forecast demand and recommend prices and promotions from weekly store sales."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from aislecast.jobs import (
    export,
    extract,
    features,
    landing,
    recommend,
    report,
    stages,
    training,
    weekly,
)
from aislecast.model.registry import load_model, set_serving_model
from aislecast.operators.decisions import POLICIES
from aislecast.operators.lookups import join_lookups
from aislecast.operators.ordering import with_source_position
from aislecast.operators.outcomes import compare_plan_to_actuals
from aislecast.operators.scorers import Scorer, formula_scorer
from aislecast.plans.catalog import named_queries
from aislecast.schemas import INPUT_TABLES, conform_to_schema
from aislecast.session import build_session
from aislecast.settings import FULL_MODEL, ModelSettings, PolicySettings
from aislecast.sources.warehouse import Warehouse
from aislecast.sources.workbooks import SOURCE_FORMATS, read_workbooks
from aislecast.streaming import derived, latest
from aislecast.streaming.runner import read_parquet_stream

MAX_DISPLAY_ROWS = 50


def _load_policy_settings(path: str) -> PolicySettings:
    try:
        return PolicySettings.from_file(path)
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


# Each command parameter maps to a CLI option. Parameters without a default are required.
OPTIONS: dict[str, dict[str, Any]] = {
    "warehouse": {"help": "the folder that holds the tables, models and reports"},
    "workbooks": {
        "help": "an .xlsx file, a folder or glob of them, or a Parquet table of their bytes"
    },
    "source_format": {
        "choices": SOURCE_FORMATS,
        "help": "which of those the workbooks are (default: %(default)s)",
    },
    "cells": {"help": "a Parquet table of transactions as text"},
    "transactions": {"help": "a Parquet table of typed transactions"},
    "stores": {"help": "a Parquet table of store listings"},
    "products": {"help": "a Parquet table of product listings"},
    "feed": {"help": "a Parquet table of feed messages"},
    "costs": {"help": "a Parquet table of unit costs per product and week"},
    "monday": {
        "type": date.fromisoformat,
        "help": "the first day of the week whose messages to take in",
    },
    "followed": {
        "choices": list(POLICIES),
        "help": "the policy that stores were to follow (default: %(default)s)",
    },
    "source": {"help": "the folder in which Parquet files arrive"},
    "every": {
        "help": "keep running at this interval, such as '5 minutes', rather than end when caught up"
    },
    "max_rows": {"type": int, "help": "keep only the first transactions, for a trial"},
    "policy": {
        "type": _load_policy_settings,
        "help": "a YAML or JSON file of policy settings",
    },
    "formula": {
        "action": "store_true",
        "help": "score with the fixed formula instead of the serving model",
    },
    "trees": {
        "type": int,
        "help": "the number of boosted trees (default: %(default)s)",
    },
    "rate": {"type": float, "help": "the learning rate (default: %(default)s)"},
    "leaves": {
        "type": int,
        "help": "about how many leaves a tree has (default: %(default)s)",
    },
    "model": {"help": "a saved model's name, such as v00000001"},
    "table": {
        "help": "a table's folder below the warehouse, such as reports/promo_rate"
    },
    "name": {
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "one of those that 'queries' lists",
    },
    "tables": {"help": "the folder of input tables"},
    "output": {
        "help": "a new folder for the result as Parquet; without it the first rows are shown"
    },
}
COMMANDS: dict[str, Callable[..., Any]] = {}


def command(name: str) -> Callable:
    """Register a function as a CLI subcommand. Its return value is printed as JSON."""
    return lambda func: COMMANDS.setdefault(name, func)


@command("run")
def run_all(
    warehouse: Warehouse,
    workbooks: str,
    policy: PolicySettings,
    trees: int = FULL_MODEL.trees,
    rate: float = FULL_MODEL.rate,
    leaves: int = FULL_MODEL.leaves,
    max_rows: int | None = None,
    source_format: str = "xlsx",
) -> dict:
    """Run or resume the full pipeline, from workbook extraction to reporting."""
    model_settings = ModelSettings(trees, rate, leaves)
    return stages.run_all_stages(
        warehouse, workbooks, policy, model_settings, max_rows, source_format
    )


@command("extract")
def extract_workbooks(
    warehouse: Warehouse,
    workbooks: str,
    max_rows: int | None = None,
    source_format: str = "xlsx",
) -> dict:
    """Extract typed transaction, store and product tables from workbooks."""
    return extract.extract_workbooks(
        warehouse, read_workbooks(warehouse.spark, workbooks, source_format), max_rows
    )


@command("extract-text")
def extract_text(warehouse: Warehouse, cells: str) -> dict:
    """Parse a text export of transactions into typed columns."""
    return extract.extract_text_export(warehouse, warehouse.spark.read.parquet(cells))


@command("land")
def land(warehouse: Warehouse) -> dict:
    """Validate and deduplicate the extracted tables."""
    return landing.land_extracted(warehouse)


@command("land-tables")
def land_tables(
    warehouse: Warehouse, transactions: str, stores: str, products: str
) -> dict:
    """Validate and deduplicate Parquet input tables."""
    input_dfs = [
        _read_parquet_input(warehouse, path)
        for path in (transactions, stores, products)
    ]
    return landing.prepare_tables(warehouse, *input_dfs)


@command("features")
def build_features(warehouse: Warehouse) -> dict:
    """Build the feature table from the landed tables."""
    return features.build_features(warehouse)


@command("train")
def train(
    warehouse: Warehouse,
    trees: int = FULL_MODEL.trees,
    rate: float = FULL_MODEL.rate,
    leaves: int = FULL_MODEL.leaves,
) -> dict:
    """Train the demand model, evaluate it on the holdout set and promote it to serving."""
    return training.train_and_evaluate(warehouse, ModelSettings(trees, rate, leaves))


@command("tune")
def tune(warehouse: Warehouse, trees: int = FULL_MODEL.trees) -> dict:
    """Tune tree size and learning rate within the training period, then train with the best values."""
    return training.tune_and_evaluate(warehouse, ModelSettings(trees))


@command("forecast")
def forecast(warehouse: Warehouse) -> dict:
    """Forecast demand for rows after the serving model's training period."""
    return training.forecast_holdout(warehouse)


@command("recommend")
def recommend_for_holdout(
    warehouse: Warehouse, policy: PolicySettings, formula: bool = False
) -> dict:
    """Recommend a price and promotion for each holdout row under both policies."""
    return recommend.recommend_for_holdout(
        warehouse, policy, formula_scorer if formula else None
    )


@command("recommend-by-margin")
def recommend_by_margin(
    warehouse: Warehouse, costs: str, policy: PolicySettings, formula: bool = False
) -> dict:
    """Recommend a price and promotion for each holdout row by predicted margin."""
    scorer = formula_scorer if formula else None
    return recommend.recommend_by_margin(
        warehouse, _read_parquet_input(warehouse, costs), policy, scorer
    )


@command("next-week")
def recommend_next_week(
    warehouse: Warehouse, policy: PolicySettings, formula: bool = False
) -> dict:
    """Recommend next week's price and promotion for every active series."""
    return recommend.recommend_next_week(
        warehouse, policy, formula_scorer if formula else None
    )


@command("report")
def make_report(warehouse: Warehouse) -> dict:
    """Build the model metrics, promotion rate and discount share reports."""
    return report.policy_report(warehouse)


@command("merge")
def merge(warehouse: Warehouse, feed: str) -> dict:
    """Upsert a feed's new weeks, late-arriving rows and corrections into the landed transactions."""
    return landing.merge_feed(warehouse, warehouse.spark.read.parquet(feed))


@command("refresh")
def refresh(warehouse: Warehouse) -> dict:
    """Recompute the feature rows affected by merged feeds."""
    return features.refresh_features(warehouse)


@command("week")
def run_week(
    warehouse: Warehouse, feed: str, monday: date, policy: PolicySettings
) -> dict:
    """Merge one week's messages, refresh the features and generate next week's recommendations."""
    return weekly.run_week(
        warehouse, warehouse.spark.read.parquet(feed), monday, policy
    )


@command("outcomes")
def track_outcomes(
    warehouse: Warehouse, table: str, followed: str = "penalised"
) -> dict:
    """Compare one policy's published decisions with actual sales and write reports/outcomes."""
    decisions = warehouse.published(table).read()
    outcomes = compare_plan_to_actuals(
        decisions.filter(decisions.policy == followed), warehouse.transactions.read()
    )
    return {"outcomes": warehouse.report("outcomes").replace(outcomes)}


@command("retrain")
def retrain(warehouse: Warehouse) -> dict:
    """Retrain on the current feature table and promote the new model only if it is more accurate."""
    return training.retrain(warehouse)


@command("use-model")
def use_model(warehouse: Warehouse, model: str) -> None:
    """Set a saved model as the serving model, for example to roll back."""
    set_serving_model(warehouse, model)


@command("export-transactions")
def export_transactions(warehouse: Warehouse, transactions: str) -> dict:
    """Export transactions as Parquet files sorted by store, product and week."""
    df = conform_to_schema(
        _read_parquet_input(warehouse, transactions),
        INPUT_TABLES["weekly_tx"],
        transactions,
    )
    return export.export_sorted_transactions(warehouse, df) | {
        "folder": warehouse.sorted_export.path
    }


@command("export-recommendations")
def export_recommendations(warehouse: Warehouse) -> dict:
    """Export recommendations as CSV with store and product names."""
    input_dfs = (
        warehouse.recommendations.read(),
        warehouse.stores.read(),
        warehouse.products.read(),
    )
    return export.export_recommendations(warehouse, *input_dfs) | {
        "folder": warehouse.buyer_export.path
    }


@command("stream-workbooks")
def stream_workbooks(
    warehouse: Warehouse, source: str, every: str | None = None
) -> None:
    """Stream incoming workbooks into live/transactions."""
    latest.load_workbooks(
        warehouse, _read_source_table(warehouse, source, "workbooks"), every
    ).awaitTermination()


@command("stream-feed")
def stream_feed(warehouse: Warehouse, source: str, every: str | None = None) -> None:
    """Upsert the latest valid version of each row from a streaming feed into live/feed."""
    latest.upsert_feed(
        warehouse, _read_source_table(warehouse, source, "tx_feed"), every
    ).awaitTermination()


@command("stream-stores")
def stream_stores(warehouse: Warehouse, source: str, every: str | None = None) -> None:
    """Deduplicate a stream of store records into live/stores."""
    latest.keep_stores_resolved(
        warehouse, _read_source_table(warehouse, source, "store_lookup"), every
    ).awaitTermination()


@command("stream-history")
def stream_history(warehouse: Warehouse, source: str, every: str | None = None) -> None:
    """Update the demand lag features in live/history as transactions arrive."""
    derived.keep_history_features(
        warehouse, _read_source_table(warehouse, source, "weekly_tx"), every
    ).awaitTermination()


@command("stream-totals")
def stream_totals(warehouse: Warehouse, source: str, every: str | None = None) -> None:
    """Update live/weekly_totals from a streaming feed."""
    feed = _read_source_table(warehouse, source, "tx_feed")
    derived.keep_weekly_totals(
        warehouse, feed, warehouse.products.read(), every
    ).awaitTermination()


@command("stream-errors")
def stream_errors(warehouse: Warehouse, source: str, every: str | None = None) -> None:
    """Update live/forecast_error from a streaming feed of actual sales."""
    feed = _read_source_table(warehouse, source, "tx_feed")
    derived.track_forecast_error(
        warehouse, feed, warehouse.transactions.read(), every
    ).awaitTermination()


@command("stream-recommendations")
def stream_recommendations(
    warehouse: Warehouse,
    source: str,
    policy: PolicySettings,
    formula: bool = False,
    every: str | None = None,
) -> None:
    """Update each series' next recommendation in live/recommendations from a streaming feed."""
    feed = _read_source_table(warehouse, source, "tx_feed")
    transactions = warehouse.transactions.read()
    scorer = formula_scorer if formula else _load_serving_scorer(warehouse)
    derived.keep_recommendations(
        warehouse, feed, transactions, scorer, policy, every
    ).awaitTermination()


@command("show")
def show(warehouse: Warehouse, table: str) -> None:
    """Show the first rows of a table in the warehouse."""
    warehouse.published(table).read().show(MAX_DISPLAY_ROWS)


@command("folders")
def folders(warehouse: Warehouse, table: str) -> dict:
    """List a table's current and superseded data directories."""
    published_table = warehouse.published(table)
    return {
        "current": published_table.folders(),
        "superseded": published_table.superseded(),
    }


@command("queries")
def list_queries() -> dict:
    """List the named queries."""
    return {name: inspect.getdoc(query) for name, query in named_queries().items()}


@command("query")
def run_query(name: str, tables: str, output: str | None = None) -> None:
    """Run a named query on a directory of input tables."""
    result = named_queries()[name](build_session(), tables)
    if output is None:
        result.show(MAX_DISPLAY_ROWS)
    else:
        result.write.parquet(output)


def _read_parquet_input(warehouse: Warehouse, path: str) -> DataFrame:
    return with_source_position(warehouse.spark.read.parquet(path))


def _read_source_table(warehouse: Warehouse, source: str, table: str) -> DataFrame:
    return read_parquet_stream(warehouse.spark, source, INPUT_TABLES[table])


def _load_serving_scorer(warehouse: Warehouse) -> Scorer:
    model = load_model(warehouse)
    stores = warehouse.stores.read()
    products = warehouse.products.read()
    return lambda df: model.predict_units(join_lookups(df, stores, products))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per registered function and one option per parameter."""
    parser = argparse.ArgumentParser(prog="aislecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        for parameter in inspect.signature(func).parameters.values():
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aislecast").setLevel(logging.INFO)
    if "warehouse" in options:
        options["warehouse"] = Warehouse(build_session(), options["warehouse"])
    result = COMMANDS[options.pop("command")](**options)
    if result is not None:
        print(json.dumps(result, indent=2))
