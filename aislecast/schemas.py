"""Column groups and schemas for the library's input and output tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

WEEK = "week_end_date"
SERIES = ("store_num", "upc")
KEY = (WEEK, *SERIES)
# Key columns in the panel's sort order, which makes grouping by them cheap.
SERIES_KEY = (*SERIES, WEEK)
MONETARY_COLUMNS = ("spend", "price", "base_price")
FLAGS = ("feature", "display", "tpr_only")
PATTERN = ("promo_feature", "promo_display", "promo_tpr_only")
MEASURES = ("units", "visits", "hhs", *MONETARY_COLUMNS, *FLAGS)

CALENDAR = ("year", "weekofyear", "month")
DEMAND_HISTORY = ("units_lag_1", "units_lag_4", "units_roll_4")
CONTEXT_HISTORY = ("price_lag_1", "discount_lag_1", "visits_lag_1", "hhs_lag_1")
HISTORY = (*DEMAND_HISTORY, *CONTEXT_HISTORY)
STORE_ATTRIBUTES = ("seg_value_name", "address_state_prov_code", "msa_code")
PRODUCT_ATTRIBUTES = ("category", "sub_category", "manufacturer", "product_size")

# The demand model's 17 numeric and 9 categorical features. Same-week outcomes are excluded to avoid target leakage.
NUMERIC_INPUTS = (
    "price",
    "base_price",
    "discount_pct",
    "is_promo",
    *PATTERN,
    *HISTORY,
    *CALENDAR,
)
CATEGORICAL_INPUTS = (*SERIES, *STORE_ATTRIBUTES, *PRODUCT_ATTRIBUTES)

TRANSACTIONS: Schema = {
    "week_end_date": "date",
    "store_num": "bigint",
    "upc": "bigint",
    "units": "bigint",
    "visits": "bigint",
    "hhs": "bigint",
    "spend": "double",
    "price": "double",
    "base_price": "double",
    "feature": "int",
    "display": "int",
    "tpr_only": "int",
}
STORES: Schema = {
    "store_id": "bigint",
    "store_name": "string",
    "address_state_prov_code": "string",
    "msa_code": "int",
    "seg_value_name": "string",
}
PRODUCTS: Schema = {
    "upc": "bigint",
    "description": "string",
    "manufacturer": "string",
    "category": "string",
    "sub_category": "string",
    "product_size": "string",
}
SOURCE_POSITION: Schema = {"src_row": "bigint"}
FEED: Schema = {**TRANSACTIONS, "feed_id": "bigint"}
WORKBOOKS: Schema = {
    "workbook_id": "bigint",
    "file_name": "string",
    "content": "binary",
}
POLICY_SETTINGS: Schema = {
    "price_multipliers": "array<double>",
    "max_discount_pct": "double",
    "promo_combo_cap": "int",
    "lambda_discount": "double",
    "lambda_promo": "double",
}
POLICY_CONFIGS: Schema = {"config_id": "bigint", **POLICY_SETTINGS}
UNIT_COSTS: Schema = {
    **SOURCE_POSITION,
    "week_end_date": "date",
    "upc": "bigint",
    "unit_cost": "double",
}

# Required schema for each input table, stored as <name>.parquet.
INPUT_TABLES: dict[str, Schema] = {
    "weekly_tx": {**SOURCE_POSITION, **TRANSACTIONS},
    "tx_feed": FEED,
    "tx_cells": {**SOURCE_POSITION, **dict.fromkeys(TRANSACTIONS, "string")},
    "workbooks": WORKBOOKS,
    "store_lookup": {**SOURCE_POSITION, **STORES},
    "product_lookup": {**SOURCE_POSITION, **PRODUCTS},
    "policy_configs": POLICY_CONFIGS,
    "unit_costs": UNIT_COSTS,
}

ACTION: Schema = {
    "price_rec": "double",
    "discount_rec": "double",
    "price_mult": "double",
    "promo_feature": "tinyint",
    "promo_display": "tinyint",
    "promo_tpr_only": "tinyint",
    "is_promo": "tinyint",
    "units_pred": "double",
    "revenue_pred": "double",
    "score_penalised": "double",
}
RECOMMENDATIONS: Schema = {
    "policy": "string",
    "week_end_date": "date",
    "store_num": "bigint",
    "upc": "bigint",
    "seg": "string",
    "state": "string",
    **ACTION,
}
MARGIN_RECOMMENDATIONS: Schema = {
    **{
        name: dtype
        for name, dtype in RECOMMENDATIONS.items()
        if name not in ("seg", "state", "score_penalised")
    },
    **dict.fromkeys(("unit_cost", "margin_pred", "score_margin"), "double"),
}
WEEKLY_DECISIONS: Schema = {
    "feed_week": "date",
    "policy": "string",
    **{name: TRANSACTIONS[name] for name in (*KEY, "base_price")},
    "units_lag_1": "double",
    "units_roll_4": "double",
    **ACTION,
}
METRICS: Schema = {"mae": "double", "smape": "double", "test_rows": "bigint"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(rows: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Rename and cast the required columns to match the schema, passing other columns through unchanged.

    Column matching is case-insensitive. Raises ``ValueError`` if a required column is missing.
    """
    actual_dtypes = rows.dtypes
    missing_cols = sorted(set(schema) - {name.lower() for name, _ in actual_dtypes})
    if missing_cols:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing_cols)}"
        )
    if set(schema.items()) <= set(actual_dtypes):
        return rows
    return rows.selectExpr(
        *[
            (
                f"CAST({quoted(name)} AS {schema[name.lower()]}) AS {quoted(name.lower())}"
                if name.lower() in schema
                else quoted(name)
            )
            for name, _ in actual_dtypes
        ]
    )
