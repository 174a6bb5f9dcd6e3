"""Workbook columns outside the declared schema, kept as string columns with their sheet and header as metadata."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.functions.parsing import parse_plain_number


def extra_columns(sheet: str, headers: Sequence[str], prefix: str) -> list[Column]:
    """Extract one column per header from the ``extras`` map.

    The prefix avoids collisions with other tables' columns. Headers that normalize to the same name get a suffix.
    """
    columns = {}
    for header in sorted(headers):
        name = f"{prefix}_extra_{re.sub(r'[^a-z0-9]+', '_', header.lower())}"
        name = f"{name}__{len(columns)}" if name in columns else name
        columns[name] = F.col("extras")[header].alias(
            name, metadata={"sheet": sheet, "title": header}
        )
    return list(columns.values())


def extra_cells(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Unpivot non-null extras into the key, ``sheet``, ``column_name`` and ``number_value`` or ``text_value``."""
    cells = [
        F.struct(
            F.lit(field.metadata["sheet"]),
            F.lit(field.metadata["title"]),
            F.col(field.name).alias("text"),
        )
        for field in rows.schema
        if "title" in field.metadata
    ]
    cell_array = F.array(*cells).cast(
        "array<struct<sheet: string, column_name: string, text: string>>"
    )
    unpivoted_df = rows.select(*key_columns, F.inline(cell_array)).filter(
        F.col("text").isNotNull()
    )
    parsed_df = unpivoted_df.withColumn(
        "number_value", parse_plain_number(F.col("text"))
    )
    return parsed_df.withColumn(
        "text_value", F.when(F.col("number_value").isNull(), F.col("text"))
    ).drop("text")
