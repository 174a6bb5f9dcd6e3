"""Synthetic input tables. All names, numbers and malformed values here are invented for the tests."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aislecast.schemas import FLAGS, INPUT_TABLES, TRANSACTIONS

NAN, INF = float("nan"), float("inf")
FIRST_WEEK = date(2020, 10, 3)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
ARRIVAL_TIMES = {"weekly_tx": "loaded_at", "tx_feed": "sent_at"}
FEED_MONDAY = datetime(2022, 5, 2)
STORE_IDS = (-3, 2, 10, 11, 9_000_000_000)
UPCS = (7, 100, 410_000_000_001, 410_000_000_002)
LABELS = (
    None,
    "",
    "THRIFT",
    "THRIFT",
    "THRIFT ",
    "thrift",
    "CAFÉ",
    "CAFE\u0301",
    "\uff21",
    "\U0001f6d2",
    'a,"b"\nc\\',
)
CELLS = (
    None,
    "",
    "  ",
    "12",
    " 007 ",
    "12.0",
    "12.",
    "12.50",
    "-0",
    "-3.00",
    "+4",
    ".5",
    "1e3",
    "4.1E+11",
    "$1.99",
    "1,99",
    "NaN",
    "inf",
    "#N/A",
    "12\n",
    "\t12",
    "١٢",
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "9" * 400,
    "2021-03-06",
    "2021-03-06 00:00:00",
    " 2021-03-06T23:59:59",
    "2021-3-6",
    "2021-02-29",
    "2020-02-29",
    "0000-01-01",
    "3/6/2021",
    "03/06/2021",
    "13/6/2021",
    "3/6/21",
    "2021-03-06 noon",
    "1500-03-01",
    "0/0/2021",
    "WEEK_END_DATE",
)


def arrow_table(rows: list[dict], schema: dict[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet; those missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        arrival_field = (
            {ARRIVAL_TIMES[name]: "timestamp_ntz"} if name in ARRIVAL_TIMES else {}
        )
        pq.write_table(
            arrow_table(tables.get(name, []), {**schema, **arrival_field}),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_dirty_tables(
    weeks: int = 70, rows: int = 1800, seed: int = 7
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sales = [_random_sale(rng, weeks) for _ in range(rows)]
    for sale in sales[::3]:
        sale.update(
            week_end_date=FIRST_WEEK + timedelta(weeks=weeks // 2), store_num=2, upc=100
        )
    sales.append(
        _random_sale(rng, weeks)
        | {
            "week_end_date": FIRST_WEEK + timedelta(weeks=weeks - 1),
            "store_num": 77,
            "upc": 78,
            "units": 5,
            **dict.fromkeys(FLAGS, 0),
        }
    )
    for sale in sales:
        delay = timedelta(
            days=rng.choice((-8, 2, 3, 7, 7, 14, 60)), seconds=rng.choice((-1, 0, 0, 1))
        )
        sale["loaded_at"] = (
            datetime.combine(sale["week_end_date"] or FIRST_WEEK, time()) + delay
        )
    feed = _assign_random_positions(
        rng, [_random_sale(rng, weeks + 12) for _ in range(rows // 6)], "feed_id"
    )
    for message in feed:
        message["sent_at"] = FEED_MONDAY - timedelta(seconds=message["feed_id"] % 2)
    stores = [
        {
            "store_id": store_id,
            "msa_code": rng.choice((None, 9, 10, -1)),
            **{
                name: rng.choice(LABELS)
                for name in ("store_name", "address_state_prov_code", "seg_value_name")
            },
        }
        for store_id in (None, None, -3, 2, 2, 2, 2, 10, 10, 9_000_000_000, 77, 500)
    ]
    product_text_columns = (
        "description",
        "manufacturer",
        "category",
        "sub_category",
        "product_size",
    )
    products = [
        {"upc": upc, **{name: rng.choice(LABELS) for name in product_text_columns}}
        for upc in (None, 7, 7, 7, 100, 410_000_000_001, 410_000_000_001, 78, 999)
    ]
    cells = [
        {name: rng.choice(CELLS) for name in TRANSACTIONS} for _ in range(rows // 2)
    ]
    return {
        "weekly_tx": _assign_random_positions(rng, sales, "src_row"),
        "tx_feed": feed + rng.choices(feed, k=len(feed) // 3),
        "tx_cells": _assign_random_positions(rng, cells, "src_row"),
        "store_lookup": _assign_random_positions(rng, stores, "src_row"),
        "product_lookup": _assign_random_positions(rng, products, "src_row"),
        "policy_configs": _assign_random_positions(rng, _policy_configs(), "config_id"),
        "unit_costs": _assign_random_positions(
            rng, [_random_cost(rng, weeks) for _ in range(rows // 9)], "src_row"
        ),
    }


def _assign_random_positions(
    rng: random.Random, rows: list[dict], column: str
) -> list[dict]:
    """Assign each row a unique random position in ``column``. Positions are unordered, sparse and may be negative."""
    return [
        row | {column: position}
        for row, position in zip(
            rows, rng.sample(range(-100, 100 * len(rows)), len(rows))
        )
    ]


def _random_sale(rng: random.Random, weeks: int) -> dict:
    def maybe_corrupt(value, *dirty_values):
        return rng.choice(dirty_values) if rng.random() < 0.08 else value

    week = FIRST_WEEK + timedelta(weeks=rng.randrange(weeks))
    base_price = rng.choice((1.0, 2.99, 4.0, 10.0, 250.0))
    return {
        "week_end_date": maybe_corrupt(
            week, None, max(week - timedelta(days=1), FIRST_WEEK)
        ),
        "store_num": rng.choice(STORE_IDS),
        "upc": rng.choice(UPCS),
        "units": maybe_corrupt(rng.randrange(60), None, -1, 0, 3_000_000),
        "visits": maybe_corrupt(rng.randrange(40), None, 0, -2),
        "hhs": maybe_corrupt(rng.randrange(30), None, 0, -2),
        "spend": maybe_corrupt(rng.randrange(9000) / 100, None, NAN, INF),
        "price": maybe_corrupt(
            base_price * rng.choice((1, 1, 0.9, 0.425, 1.001)),
            None,
            NAN,
            -INF,
            0.0,
            -3.0,
            900.0,
        ),
        "base_price": maybe_corrupt(base_price, None, NAN, INF, 0.0, -4.0),
        **{
            flag: maybe_corrupt(int(rng.random() < 0.25), None, 2, -1) for flag in FLAGS
        },
    }


def _random_cost(rng: random.Random, weeks: int) -> dict:
    return {
        "week_end_date": _random_sale(rng, weeks)["week_end_date"],
        "upc": rng.choice((None, 5, *UPCS[:3])),
        "unit_cost": rng.choice((0.5, 0.9, 2.0, 3.5, 300.0, None, NAN, INF, 0.0, -1.0)),
    }


def _policy_configs() -> list[dict]:
    return [
        {},
        {"price_multipliers": [], "promo_combo_cap": 2},
        {"price_multipliers": [1.0, None]},
        {"price_multipliers": [NAN]},
        {
            "price_multipliers": [0.7, 1.1, 0.7],
            "lambda_discount": 500.0,
            "promo_combo_cap": -1,
        },
        {"price_multipliers": [0.5], "max_discount_pct": 0.1, "promo_combo_cap": 1},
        {
            "price_multipliers": [0.0, -1.0, 3.0],
            "max_discount_pct": 5.0,
            "lambda_promo": -1e-5,
        },
        {"max_discount_pct": -0.5},
        {
            "max_discount_pct": INF,
            "lambda_discount": NAN,
            "lambda_promo": -INF,
            "promo_combo_cap": 0,
        },
    ]
