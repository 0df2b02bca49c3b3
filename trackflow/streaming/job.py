"""Base class for checkpointed streaming jobs, and file stream sources for the fix feed."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackflow.session import new_scratch_path, get_task_count
from trackflow.sources.dataset import SCHEMAS, load

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    Spark replays the last micro-batch after a failure, so every write carries the batch's
    idempotency token and tables skip tokens they have already committed. The token includes the
    query ID because batch IDs reset with a new checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, token: str) -> None:
        """Write one transformed micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, process available data and stop."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store(
                batch_df,
                f"{self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}-{batch_id}",
            )

        return (
            self.transform(stream_df)
            .writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


def read_feed(spark: SparkSession, input_dir: str, files_per_batch: int) -> DataFrame:
    """Stream feed deliveries from a directory of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS["fix_feed"])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def replay_feed(spark: SparkSession, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Replay a dataset's recorded feed as a stream of micro-batches."""
    feed_df = load(spark, data_dir, "fix_feed")
    input_dir = new_scratch_path(spark, "inbox")
    files_per_batch = get_task_count(
        spark, feed_df.count() // num_batches, min_rows=20_000
    )
    # The second key acts as a salt, so a heavily duplicated delivery can span multiple files.
    partitioned_df = feed_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(num_batches * files_per_batch, "delivery_id", "origin")
    partitioned_df.drop("origin").write.parquet(input_dir)
    return read_feed(spark, input_dir, files_per_batch)
