"""Spark session configuration, size limits and storage for intermediate data."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"


@dataclass(frozen=True)
class Limit:
    """A size limit that the session config can override. Limits affect query plans, not results."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows per group in a window or aggregation buffer before the group is split.
GROUP_ROWS = Limit("spark.trackflow.groupRows", 50_000)
# Maximum rows sorted per task, for a window or for collecting groups into arrays.
SORT_ROWS = Limit("spark.trackflow.sortRows", 500_000)
# Maximum rows per NumPy task.
TASK_ROWS = Limit("spark.trackflow.taskRows", 2_000_000)
# Maximum size of a JSON array file that is read by a single task.
FILE_BYTES = Limit("spark.trackflow.fileBytes", 32 * 1024 * 1024)
# Broadcast threshold for the smaller side of a join.
BROADCAST_BYTES = Limit("spark.trackflow.broadcastBytes", 64 * 1024 * 1024)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session tuned for this library. Any other session also works, in any time zone."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Unlike the default type, this one has statistics that let time filters skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Keep a whole slice of a large group in the window's in-memory buffer.
        "spark.sql.windowExec.buffer.in.memory.threshold": str(2 * GROUP_ROWS.default),
        # The default launches one listing task per file in a micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
        # Reuse generated code across iterations and micro-batches. The default cache is too small
        # for one iteration, and an isolated class loader would compile everything twice.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("trackflow").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable case-sensitive column resolution for the whole session."""
    setting = "spark.sql.caseSensitive"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, True)
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing at one task per core for the rest of the session."""
    spark.conf.set(_LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism)


def configure_read_partitions(spark: SparkSession, num_tasks: int | None) -> None:
    """Size input splits for a shuffle into ``num_tasks`` partitions, for the rest of the session.

    Above 200 partitions, a shuffle map task buffers all its rows in memory, and one split of
    highly compressed Parquet can expand to gigabytes. Smaller partition counts need no change.
    """
    bypass_threshold = int(spark.conf.get(_BYPASS_MERGE_THRESHOLD_SETTING, "200"))
    min_partitions = int(
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    if num_tasks and num_tasks > max(bypass_threshold, min_partitions):
        spark.conf.set(_MIN_PARTITIONS_SETTING, num_tasks)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the whole session to list and read hundreds of files per task.

    By default Spark launches one listing task per path and reads at most 32 files per task.
    """
    previous = {
        setting: spark.conf.get(setting)
        for setting in (_LISTING_PARALLELISM_SETTING, _OPEN_COST_SETTING)
    }
    try:
        limit_listing_parallelism(spark)
        spark.conf.set(_OPEN_COST_SETTING, 128 * 1024)
        yield
    finally:
        for setting, value in previous.items():
            spark.conf.set(setting, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which must be accessible to every executor."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="trackflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for results about as large as the input fixes.

    Long loops also need this instead of ``materialize``. A checkpoint inherits the planner's size
    estimate, which soon grows too large to compute with if each iteration joins two tables from
    the previous one.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "intermediate")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of ``materialize_table`` and its row count from the Parquet footers."""
    materialized_df = materialize_table(df)
    return materialized_df, materialized_df.count()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order.

    This keeps cores busy during one step's small stages and stragglers. All steps finish before
    the first error is raised, so a retry never overlaps with the previous attempt.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_task_count(spark: SparkSession, row_count: int, min_rows: int = 2_000) -> int:
    """Return a task count for a CPU-bound stage that uses all cores and respects ``TASK_ROWS``.

    AQE sizes partitions by bytes, so it would coalesce small but expensive rows into one task.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(1, parallelism, math.ceil(row_count / TASK_ROWS.get(spark)))


def get_sort_task_count(spark: SparkSession, row_count: float) -> int | None:
    """Return a task count that bounds the rows sorted per task, or None if one task is enough.

    The count is rounded up to a multiple of the core count. AQE never exceeds the session's
    shuffle partitions, and it sizes them by compressed bytes, which are a small fraction of what
    a sort holds in memory.
    """
    min_tasks = math.ceil(row_count / SORT_ROWS.get(spark))
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(min_tasks / cores) if min_tasks > 1 else None


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a stage's outcomes, using Arrow to bypass Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
