"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. All but the last return rows of their input and preserve its
schema. Empty input produces empty output, and texts of any length are processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from aislecast.llm.corpus import drop_rejected_documents, settle
from aislecast.llm.exact_dedup import find_exact_duplicates
from aislecast.llm.mixing import mix_sources, repeat_documents
from aislecast.llm.near_dedup import find_near_duplicates
from aislecast.llm.packing import pack_documents
from aislecast.llm.quality import quality_score
from aislecast.llm.queries import (
    PACKING_TOKENIZER,
    QUALITY_THRESHOLD,
    quality_model,
    read_table,
)
from aislecast.llm.tokenizing import vocabulary_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold, scored by a model trained on the labels in ``sf_dir``.

    Texts that are null or contain no words are dropped. Rows are scored independently on their text alone, so
    duplicate rows and nulls in other columns pass through.
    """
    return docs.filter(quality_score(quality_model(spark, sf_dir)) >= QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null text is treated as empty. Duplicate rows and rows with null ids are dropped.
    """
    return drop_rejected_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts with no words are kept. Duplicate rows and rows with null ids are dropped.
    """
    return drop_rejected_documents(docs, find_near_duplicates(docs))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix.

    A null source is treated as a source of its own. Rows with null ids are dropped.
    """
    return repeat_documents(docs, mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the pieces with their token ids. Null text counts as empty."""
    return pack_documents(docs, vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each stage's output is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
