"""Test that workbooks round-trip exactly and that corrupt files do not fail a job.

All files, including the deliberately corrupted ones, are synthetic test data.
"""

import lzma
import random
import zipfile
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislecast.jobs.extract import extract_workbooks
from aislecast.operators.landing import nullify_non_finite_amounts, has_complete_key
from aislecast.plans import deliveries as queries
from aislecast.plans.streams import stream_extract_workbooks
from aislecast.schemas import TRANSACTIONS, WORKBOOKS
from aislecast.sources.workbooks import (
    PRODUCT_SHEET,
    STORE_SHEET,
    TRANSACTION_SHEET,
    read_workbooks,
)
from aislecast.sources.xlsx import Workbook
from tests.generated import generate_dirty_tables, write_tables
from tests.generated_workbooks import (
    ERROR_CELL,
    SPREADSHEET_NS,
    RawCell,
    deliveries,
    grid,
    build_workbook_bytes,
)
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    run_cases_in_parallel,
    make_sale,
    table,
    values,
    week,
)

FIRST_WORKBOOK = build_workbook_bytes(
    {
        "Notes": [["ignored"]],
        TRANSACTION_SHEET.name: grid(
            TRANSACTION_SHEET,
            [
                make_sale(0),
                {},
                make_sale(1, week_end_date="2021-01-09", units="7", price=ERROR_CELL),
                make_sale(2, units=1.5),
                {"week_end_date": "End of return"},
            ],
        ),
        STORE_SHEET.name: grid(
            STORE_SHEET,
            [
                {
                    "store_id": 1,
                    "store_name": " Mill\nLane ",
                    "seg_value_name": "THRIFT",
                    "msa_code": "none",
                },
                {"store_id": "2", "store_name": ""},
                {"store_name": "no id"},
            ],
        ),
        PRODUCT_SHEET.name: grid(
            PRODUCT_SHEET,
            [{"upc": 1, "category": "CAFÉ"}, {"upc": 1, "category": "CAFÉ"}],
        ),
    }
)
SECOND_WORKBOOK = build_workbook_bytes(
    {
        PRODUCT_SHEET.name: grid(PRODUCT_SHEET, [{"upc": 1, "category": "café"}]),
        STORE_SHEET.name: grid(
            STORE_SHEET,
            [
                {"store_id": store_id, "seg_value_name": "PREMIUM"}
                for store_id in (1, 2)
            ],
        ),
        TRANSACTION_SHEET.name: grid(
            TRANSACTION_SHEET,
            [make_sale(0, units=99)],
            sorted(set(TRANSACTIONS) - {"spend", "hhs"}),
        ),
    },
    shared=False,
)
STORES_ONLY_WORKBOOK = build_workbook_bytes({STORE_SHEET.name: []})
WORKBOOK_FILES = [
    FIRST_WORKBOOK,
    SECOND_WORKBOOK,
    FIRST_WORKBOOK[:-40],
    b"",
    STORES_ONLY_WORKBOOK,
    SECOND_WORKBOOK,
    b"",
]


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("delivered"), {"workbooks": deliveries(WORKBOOK_FILES)}
    )


def test_workbook_round_trip_preserves_dirty_transactions(spark, tmp_path):
    sales = generate_dirty_tables(rows=300)["weekly_tx"]
    rng = random.Random(1)
    sales_by_workbook = [sales[start::5] for start in range(5)]
    sheets = [
        grid(TRANSACTION_SHEET, rows, rng.sample(list(TRANSACTIONS), len(TRANSACTIONS)))
        for rows in sales_by_workbook
    ]
    files = [
        build_workbook_bytes({TRANSACTION_SHEET.name: sheet}, shared=i % 2 == 0)
        for i, sheet in enumerate(sheets)
    ]
    source_df = table(
        spark,
        [
            row | {"workbook_id": workbook_id, "sheet_row": sheet_row}
            for workbook_id, rows in enumerate(sales_by_workbook, start=1)
            for sheet_row, row in enumerate(rows, start=3)
        ],
        {"workbook_id": "bigint", "sheet_row": "int", **TRANSACTIONS},
    )
    extracted_df = queries.extract_workbooks(
        spark, write_tables(tmp_path, {"workbooks": deliveries(files)})
    )
    assert_same_rows(
        extracted_df, nullify_non_finite_amounts(source_df.filter(has_complete_key()))
    )


def test_invalid_cells_become_null_and_rows_without_keys_are_dropped(spark, delivered):
    extracted_df = queries.extract_workbooks(spark, delivered)
    assert values(
        extracted_df,
        "workbook_id",
        "sheet_row",
        "week_end_date",
        "units",
        "price",
        "spend",
    ) == [
        (1, 3, week(0), 10, 2.0, 20.0),
        (1, 5, date(2021, 1, 9), 7, None, 20.0),
        (1, 6, week(2), None, 2.0, 20.0),
        (2, 3, week(0), 99, 2.0, None),
        (6, 3, week(0), 99, 2.0, None),
    ]


def test_audit_reports_every_sheet_of_every_file(spark, delivered):
    audit = {
        (row.workbook_id, row.sheet): row[2:]
        for row in queries.audit_workbooks(spark, delivered).collect()
    }
    assert len(audit) == 3 * len(WORKBOOK_FILES)
    assert [
        audit[workbook_id, TRANSACTION_SHEET.name] for workbook_id in range(1, 8)
    ] == [
        ("ok", [], 4, None),
        ("missing_columns", ["HHS", "SPEND"], 1, None),
        ("unreadable", None, None, None),
        ("unreadable", None, None, None),
        ("missing_sheet", None, None, None),
        ("missing_columns", ["HHS", "SPEND"], 1, 2),
        ("unreadable", None, None, 4),
    ]
    assert audit[5, STORE_SHEET.name] == (
        "missing_columns",
        sorted(map(str.upper, STORE_SHEET.schema)),
        0,
        None,
    )


def test_store_extraction_keeps_first_listing_and_flags_conflicts_across_files(
    spark, delivered
):
    assert values(queries.extract_store_sheets(spark, delivered)) == [
        (1, " Mill\nLane ", None, None, "AMBIGUOUS", 1, 3),
        (2, "", None, None, None, 1, 3),
    ]


def test_product_extraction_counts_listings_and_versions(spark, delivered):
    assert values(queries.extract_product_sheets(spark, delivered)) == [
        (1, None, None, "CAFÉ", None, None, 1, 4, 2)
    ]


def test_streaming_extraction_keeps_latest_valid_row(spark, delivered):
    extracted_df = stream_extract_workbooks(spark, delivered)
    assert values(
        extracted_df, "week_end_date", "units", "workbook_id", "sheet_row", "copies"
    ) == [
        (week(0), 99, 6, 3, 3),
        (week(1), 7, 1, 5, 1),
    ]


def test_queries_return_no_rows_without_workbooks(spark, empty_dir):
    batch_queries = (
        queries.extract_workbooks,
        queries.audit_workbooks,
        queries.carry_extra_columns,
    )
    assert all(
        run_cases_in_parallel(
            spark,
            lambda query: query(spark, empty_dir).isEmpty(),
            [*batch_queries, stream_extract_workbooks],
        )
    )


def test_folder_extraction_orders_by_file_name_and_quarantines_invalid_data(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for name, content in {
        "b é+%20.XLSX": SECOND_WORKBOOK,
        "a.xlsx": FIRST_WORKBOOK,
        "c.xlsx": b"",
        "d.txt": b"no workbook",
    }.items():
        (input_dir / name).write_bytes(content)
    counts = extract_workbooks(warehouse, read_workbooks(spark, str(input_dir)))
    assert counts == {
        "transactions": 4,
        "stores": 2,
        "products": 1,
        "keyless_rows": 1,
        "faulty_sheets": 4,
    }
    assert set(
        values(
            warehouse.quarantine("sheets").read(), "workbook_id", "file_name", "status"
        )
    ) == {
        (2, "b é+%20.XLSX", "missing_columns"),
        (3, "c.xlsx", "unreadable"),
    }
    assert values(warehouse.quarantine("sheet_rows").read()) == [
        (1, 7, ["End of return"] + [None] * 11)
    ]

    extract_workbooks(
        warehouse, read_workbooks(spark, str(input_dir / "a.xlsx")), max_rows=2
    )
    assert values(
        warehouse.extracted("transactions").read(), "workbook_id", "sheet_row"
    ) == [(1, 3), (1, 5)]


def test_arbitrarily_named_parquet_folder_requires_explicit_format(spark, tmp_path):
    append_parquet_file(
        tmp_path / "uploads", deliveries([FIRST_WORKBOOK, SECOND_WORKBOOK]), WORKBOOKS
    )
    assert read_workbooks(spark, str(tmp_path / "uploads"), "parquet").count() == 2
    with pytest.raises(ValueError, match="no .xlsx workbook"):
        read_workbooks(spark, str(tmp_path / "uploads"))


def test_corrupt_lzma_archive_does_not_fail_batch_or_stream(spark, tmp_path):
    valid_bytes = build_workbook_bytes({"sheet": []}, compression=zipfile.ZIP_LZMA)
    corrupt_bytes = valid_bytes[:50] + b"\xff" * 20 + valid_bytes[70:]
    with pytest.raises(lzma.LZMAError):
        Workbook(corrupt_bytes)
    data_dir = write_tables(
        tmp_path, {"workbooks": deliveries([corrupt_bytes, SECOND_WORKBOOK])}
    )
    assert (
        values(
            queries.audit_workbooks(spark, data_dir).filter("workbook_id = 1"), "status"
        )
        == [("unreadable",)] * 3
    )
    assert values(stream_extract_workbooks(spark, data_dir), "workbook_id") == [(2,)]


def test_extra_columns_propagate_from_deduplicated_rows(spark, tmp_path):
    def with_extra_columns(sheet, rows, extra_headers, *extra_cells):
        title, header, *body = grid(sheet, rows)
        return {
            sheet.name: [
                title,
                header + extra_headers,
                *[row + extra for row, extra in zip(body, extra_cells)],
            ]
        }

    earlier_workbook = build_workbook_bytes(
        with_extra_columns(
            TRANSACTION_SHEET,
            [make_sale(0), make_sale(1, spend=None)],
            ["Lost", "NOTE"],
            [1, 2],
            [ERROR_CELL, ""],
        )
        | with_extra_columns(
            STORE_SHEET,
            [{"store_id": 1}] * 2,
            ["NOTE", "units"],
            [" 7", None],
            ["second", 3],
        )
    )
    later_workbook = build_workbook_bytes(
        with_extra_columns(
            TRANSACTION_SHEET,
            [make_sale(0)],
            ["NOTE", "Note", "NOTE", "a.b"],
            ["1E5", 1e-07, "right", "-2.50"],
        )
    )
    extras_df = queries.carry_extra_columns(
        spark,
        write_tables(
            tmp_path, {"workbooks": deliveries([earlier_workbook, later_workbook])}
        ),
    )
    store_sheet_name = STORE_SHEET.name
    sales_sheet_name = TRANSACTION_SHEET.name
    assert values(extras_df.drop("store_num", "upc")) == [
        (week(0), store_sheet_name, "NOTE", None, " 7"),
        (week(0), sales_sheet_name, "NOTE", None, "1E5"),
        (week(0), sales_sheet_name, "Note", 1e-07, None),
        (week(0), sales_sheet_name, "SPEND", 20.0, None),
        (week(0), sales_sheet_name, "a.b", -2.5, None),
        (week(1), store_sheet_name, "NOTE", None, " 7"),
        (week(1), sales_sheet_name, "NOTE", None, ""),
    ]


def test_parses_all_cell_types():
    expected_by_cell = {
        RawCell(
            "inlineStr",
            "<is><r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></is>",
        ): "two runs",
        RawCell("str", "<f>A1</f><v>a_x000D_b _x005F_x000D_</v>"): "a\rb _x000D_",
        RawCell("n", "<f>1+1</f><v>2</v>"): "2",
        RawCell("d", "<v>2021-03-06T10:00:00</v>"): "2021-03-06",
        RawCell("b", "<v>1</v>"): "TRUE",
        RawCell("s", "<v>12</v>"): None,
        ERROR_CELL: None,
    }
    workbook = Workbook(
        build_workbook_bytes(
            {"sheet": [[*expected_by_cell, RawCell("n", "")], [RawCell("n", "<v/>")]]}
        )
    )
    assert list(workbook.rows("sheet")) == [
        (1, dict(enumerate(expected_by_cell.values(), start=1)))
    ]


def test_missing_row_and_cell_references_default_to_next_position():
    rows_xml = '<row r="4"><c r="AA4"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    sheet_part = {
        "xl/worksheets/sheet0.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
    }
    workbook = Workbook(build_workbook_bytes({"sheet": []}, parts=sheet_part))
    assert list(workbook.rows("sheet")) == [(4, {27: "1", 28: "2"}), (5, {1: "3"})]


def test_truncated_sheet_xml_makes_workbook_unreadable():
    sheet_part = {
        "xl/worksheets/sheet0.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData><row><c><v>1</v></c></row><row>'
    }
    assert Workbook.open(build_workbook_bytes({"sheet": []}, parts=sheet_part)) is None


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    place=st.integers(0, len(FIRST_WORKBOOK) - 1),
    noise=st.binary(min_size=1, max_size=4),
)
def test_corrupted_workbook_is_unreadable_or_unchanged(place, noise):
    def read_all_sheets(workbook):
        return {name: list(workbook.rows(name)) for name in workbook.sheets}

    corrupted = Workbook.open(
        FIRST_WORKBOOK[:place] + noise + FIRST_WORKBOOK[place + len(noise) :]
    )
    assert corrupted is None or read_all_sheets(corrupted) == read_all_sheets(
        Workbook(FIRST_WORKBOOK)
    )
