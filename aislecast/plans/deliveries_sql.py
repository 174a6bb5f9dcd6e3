"""DuckDB reference SQL for the typed text export. Workbook queries are omitted because SQL cannot read workbooks."""

from aislecast.schemas import TRANSACTIONS


def _cast_cell(name: str, dtype: str) -> str:
    trimmed = f"trim(cells.{name}, ' ')"
    if dtype == "date":
        return f"""CASE
            WHEN regexp_matches({trimmed}, '^0000-|/0000$') THEN NULL
            WHEN regexp_full_match({trimmed}, '\\d{{4}}-\\d\\d-\\d\\d([ T]\\d\\d:\\d\\d:\\d\\d)?')
                THEN try_strptime({trimmed}[:10], '%Y-%m-%d')::DATE
            WHEN regexp_full_match({trimmed}, '\\d\\d?/\\d\\d?/\\d{{4}}') THEN try_strptime({trimmed}, '%m/%d/%Y')::DATE
        END"""
    if dtype == "double":
        number = f"TRY_CAST({trimmed} AS DOUBLE)"
        return f"CASE WHEN regexp_full_match({trimmed}, '-?\\d+(\\.\\d+)?') AND isfinite({number}) THEN {number} END"
    return f"TRY_CAST(regexp_extract({trimmed}, '^(-?\\d+)(\\.0+)?$', 1) AS {dtype})"


TYPED_TEXT_EXPORT = f"""
WITH typed AS (
    SELECT src_row, cells, {", ".join(f"{_cast_cell(name, dtype)} AS {name}" for name, dtype in TRANSACTIONS.items())}
    FROM tx_cells AS cells)
SELECT * EXCLUDE (cells),
    ({" + ".join(f"(coalesce(trim(cells.{name}, ' '), '') != '' AND {name} IS NULL)::INT" for name in TRANSACTIONS)})
        AS bad_cells,
    week_end_date IS NOT NULL AND store_num IS NOT NULL AND upc IS NOT NULL AS accepted
FROM typed"""
