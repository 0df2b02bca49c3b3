"""Queries that run each operator with its production parameters on a full dataset table."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.decontamination import find_leaks
from trackflow.llm.licenses import scan_licenses
from trackflow.llm.packing import pack_documents
from trackflow.llm.pii import BASE_KINDS, find_pii
from trackflow.llm.secret_scan import BASE_PATTERNS, scan_secrets
from trackflow.llm.simhash import near_duplicates
from trackflow.llm.spans import span_report
from trackflow.llm.token_counts import count_tokens
from trackflow.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from trackflow.llm.vector_search import nearest_neighbours
from trackflow.llm.warc import read_archives, write_archives
from trackflow.session import new_scratch_path

CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the third of documents held out for evaluation. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return fold.eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the verified records."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", "problem"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    detections = scan_secrets(read_table(spark, data_dir, "documents"))
    return detections.select("doc_id", *span_report(F.col("spans"), BASE_PATTERNS))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    detections = find_pii(read_table(spark, data_dir, "documents"))
    return detections.select("doc_id", *span_report(F.col("spans"), BASE_KINDS))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token training sequences and return each piece's position."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its position."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed the context window."""
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
