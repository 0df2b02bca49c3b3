"""Pipeline that cleans raw documents and packs them into training sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.decontamination import drop_contaminated
from trackflow.llm.packing import pack_documents
from trackflow.llm.pii import redact_pii
from trackflow.llm.queries import read_table, training_labels
from trackflow.llm.simhash import drop_near_duplicates
from trackflow.llm.tasks import text_or_empty
from trackflow.llm.toxicity import drop_toxic, fit_toxicity
from trackflow.session import materialize_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity >= 0.7. Null or empty texts and non-toxic duplicates are kept."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and adjust ``n_chars``, preserving all rows and nulls."""
    text_length = F.length(text_or_empty())
    redacted = redact_pii(docs.withColumn("n_chars", F.col("n_chars") - text_length))
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences. A null or empty text yields only the EOS token."""
    return pack_documents(docs)


# Every stage processes untruncated texts, accepts null IDs and returns no rows for empty input.
# All stages except the last preserve the input columns, regardless of their names.
PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on a dataset's documents, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
