"""Synthetic text generators and helpers for the corpus tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "size",
    "key",
    "node",
    "component",
    "count",
    "start",
    "length",
    "ids",
    "quality",
    "copies",
    "target",
    "license",
    "n_tokens",
    "bucket",
    "a",
    "_place",
)


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abdeghiklmnoprstuéß", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    parts = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(parts)), num_edits),
        words(num_edits, seed + 10_000),
    ):
        parts[index] = word
    return " ".join(parts)


def documents(
    spark, rows: dict[int, str | None] | list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from a ``{doc_id: text}`` mapping or ``(doc_id, text[, source])`` tuples."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row))
        for row in (rows.items() if isinstance(rows, dict) else rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(partitions, "doc_id", "text")


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def get_shingles(text: str | None, width: int) -> set[str]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        " ".join(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similarity_components(sets: dict) -> dict:
    """Map each key to the smallest key in its connected component, linking all pairs with Jaccard similarity >= 0.8."""
    edges = [
        (left, right)
        for left in sets
        for right in sets
        if left < right
        and not sets[left].isdisjoint(sets[right])
        and 5 * len(sets[left] & sets[right]) >= 4 * len(sets[left] | sets[right])
    ]
    return find_connected_components(sets, edges)
