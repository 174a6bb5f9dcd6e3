"""DuckDB SQL definitions of the landing queries."""

from aislecast.plans.inputs_sql import (
    FINITE_MONEY,
    KEY,
    MERGED,
    PANEL,
    STORES,
    TRANSACTION,
)

LANDED_TRANSACTIONS = f"WITH {PANEL} SELECT src_row, {TRANSACTION} FROM panel"

REJECTED_TRANSACTIONS = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN week_end_date IS NULL THEN 'no_date'
        WHEN units IS NULL OR units < 0 THEN 'bad_units'
        WHEN (feature IN (0, 1) AND display IN (0, 1) AND tpr_only IN (0, 1)) IS NOT TRUE THEN 'bad_flag'
    END AS fault FROM weekly_tx)
SELECT src_row, {KEY}, coalesce(fault, 'superseded') AS reason,
    CASE WHEN fault IS NULL THEN max(src_row) OVER (PARTITION BY {KEY}, fault) END AS kept_src_row
FROM checked QUALIFY kept_src_row IS DISTINCT FROM src_row"""

RESOLVED_STORES = f"WITH {STORES} SELECT * EXCLUDE (listings) FROM stores"

FIRST_TRANSACTIONS = f"""
SELECT row_number() OVER (ORDER BY src_row) AS row_no, src_row, {TRANSACTION}
FROM (SELECT {FINITE_MONEY} FROM weekly_tx) QUALIFY row_no <= 1000"""

ENRICHED_TRANSACTIONS = f"""
WITH {STORES}
SELECT tx.src_row, listing.src_row AS product_src_row, {KEY}, units, store_id, seg_value_name,
    address_state_prov_code, msa_code, category, sub_category, manufacturer, product_size
FROM weekly_tx AS tx LEFT JOIN stores ON store_num = store_id LEFT JOIN product_lookup AS listing USING (upc)"""

SORTED_TRANSACTIONS = f"""
SELECT row_number() OVER (ORDER BY store_num, upc, week_end_date NULLS LAST, src_row) AS row_no, src_row, {TRANSACTION}
FROM (SELECT {FINITE_MONEY} FROM weekly_tx)"""

MERGED_TRANSACTIONS = f"WITH {PANEL}, {MERGED} SELECT * FROM merged"
