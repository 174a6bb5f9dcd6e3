"""Run each operator with production settings on a directory's ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.llm.chain_field import LinearChainCRF
from aislecast.llm.exact_dedup import find_exact_duplicates
from aislecast.llm.licenses import scan_licenses
from aislecast.llm.mixing import mix_sources
from aislecast.llm.near_dedup import find_near_duplicates
from aislecast.llm.packing import assemble_sequences, pack_documents
from aislecast.llm.paragraph_dedup import remove_repeated_paragraphs
from aislecast.llm.quality import classify_quality, fit_quality_model
from aislecast.llm.search import quantize, top_k
from aislecast.llm.substring_dedup import remove_repeated_substrings
from aislecast.llm.token_counts import count_tokens, read_pieces
from aislecast.llm.tokenizing import vocabulary_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_COUNT_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def quality_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Train the quality model on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is a multiple of 100, return the top 10 other vectors by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors.filter(F.col("id") % 100 == 0), vectors).withColumnRenamed(
        "id", "vec_id"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence text in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        read_pieces(vocabulary_path(TOKEN_COUNT_MODEL)),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1024-token sequences, with a checksum of its token ids."""
    return _read_and_pack_documents(spark, data_dir).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into padded sequences of up to 1024 token ids, with the start offset of each piece."""
    return assemble_sequences(_read_and_pack_documents(spark, data_dir))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages found in earlier documents, and return the cleaned text with removal stats."""
    cleaned = remove_repeated_paragraphs(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", *_removal_stats("text"), "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = classify_quality(docs, quality_model(spark, data_dir), QUALITY_THRESHOLD)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and return removal stats and a digest of the remainder."""
    cleaned = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", *_removal_stats("kept"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity >= 0.8 on 4-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture 1.5 times the size of the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def _read_and_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary_path(PACKING_TOKENIZER)
    )


def _removal_stats(cleaned_col: str) -> list[Column]:
    n_removed = F.col("n_bytes") - F.octet_length(cleaned_col)
    return [
        F.col("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]
