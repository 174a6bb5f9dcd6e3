"""Streaming queries that maintain the current version of each row.

Spark's state store holds the IDs seen for deduplication and the current record for each key, and each micro-batch
rewrites only the partitions with changed rows. The state is unbounded, so ``build_session`` stores it in RocksDB.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislecast.operators.landing import nullify_non_finite_amounts, invalid_reason
from aislecast.operators.lookups import resolve_stores
from aislecast.operators.merging import FEED_ORDER
from aislecast.schemas import KEY, TRANSACTIONS, WEEK
from aislecast.sources.warehouse import Warehouse
from aislecast.sources.workbooks import (
    SHEET_POSITION,
    STATUS_ROW,
    TRANSACTION_SHEET,
    decode_workbooks,
    cast_cells,
)
from aislecast.streaming.runner import start


def upsert_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the valid message with the highest ``feed_id`` per key into 'live/feed', with a ``versions`` count."""
    messages = nullify_non_finite_amounts(feed.dropDuplicates(["feed_id"])).withColumn(
        "reason", invalid_reason()
    )
    return _start_latest_record_stream(
        warehouse, "feed", messages, FEED_ORDER, "versions", every, state_partitions
    )


def load_workbooks(
    warehouse: Warehouse,
    workbooks: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the most recently delivered valid sheet row per key into 'live/transactions', with a ``copies`` count.

    An unreadable file or incomplete sheet is quarantined as row 0 of its workbook.
    """
    decoded = decode_workbooks(
        workbooks.dropDuplicates(["workbook_id"]), [TRANSACTION_SHEET]
    )
    rows = cast_cells(decoded, TRANSACTION_SHEET).filter(
        (F.col("sheet_row") != STATUS_ROW) | (F.col("status") != "ok")
    )
    validated = rows.select(
        *TRANSACTIONS,
        *SHEET_POSITION,
        F.coalesce("status", invalid_reason()).alias("reason"),
    )
    return _start_latest_record_stream(
        warehouse,
        "transactions",
        validated,
        SHEET_POSITION,
        "copies",
        every,
        state_partitions,
    )


def keep_stores_resolved(
    warehouse: Warehouse,
    listings: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each store's first listing into 'live/stores', flagging stores with conflicting segment labels."""
    stores = resolve_stores(listings.dropDuplicates(["src_row"]))
    return start(
        warehouse,
        "stores",
        stores,
        warehouse.live("stores").upsert,
        every,
        state_partitions,
    )


def _start_latest_record_stream(
    warehouse: Warehouse,
    table_name: str,
    rows: DataFrame,
    order_columns: Sequence[str],
    count_column: str,
    every: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    """Start a query that upserts the latest valid record per key and quarantines invalid rows.

    Each row with a non-null ``reason`` is grouped separately, so one aggregation feeds both the live table and the
    quarantine table.
    """
    is_invalid = F.col("reason").isNotNull()
    quarantine_keys = [
        F.when(is_invalid, F.col(column)).alias(f"_{column}")
        for column in order_columns
    ]
    latest = rows.groupBy(*KEY, *quarantine_keys).agg(
        F.max_by(F.struct("*"), F.struct(*order_columns)).alias("row"),
        F.count("*").alias(count_column),
    )

    def upsert_batch(batch: DataFrame) -> None:
        changes = batch.persist()
        try:
            warehouse.live(table_name).upsert(
                changes.filter(~is_invalid).drop("reason")
            )
            warehouse.quarantine(f"live_{table_name}", (WEEK, *order_columns)).upsert(
                changes.filter(is_invalid).drop(count_column)
            )
        finally:
            changes.unpersist()

    return start(
        warehouse,
        table_name,
        latest.select("row.*", count_column),
        upsert_batch,
        every,
        state_partitions,
    )
