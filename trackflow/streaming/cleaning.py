"""Clean raw files incrementally as they land, as an alternative to the weekly overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackflow.keys import FIX_KEY
from trackflow.operators.groups import first_per_key
from trackflow.plans.bronze.source import core_columns, extra_fields
from trackflow.plans.silver.cleaning import CLEAN_COLUMNS, get_complete_records
from trackflow.plans.silver.table import EXTRA_FIELDS_COLUMN, conform_external_tables
from trackflow.session import (
    run_concurrently,
    limit_listing_parallelism,
    create_local_dataframe,
    many_small_files,
    new_scratch_path,
)
from trackflow.sources.archive import RawArchive, restore_archive
from trackflow.sources.dataset import SCHEMAS, load
from trackflow.sources.json_arrays import JsonArrays
from trackflow.sources.tables import VersionedTable
from trackflow.streaming.job import StreamingJob


class LiveCleanTable(StreamingJob):
    """Deduplicate fixes across files, keeping the first record from the highest object key.

    The input stream comes from ``archive.stream_files``. Each row stores its source object key, so
    a late-arriving older file cannot overwrite newer data. The keys of unreadable and empty files
    are written to ``quarantine`` without failing the stream.
    """

    def __init__(self, archive: RawArchive, root: str) -> None:
        super().__init__(archive.spark, root)
        self.archive = archive
        self.fixes = VersionedTable(
            self.spark, f"{root}/fixes", order_by=FIX_KEY, month_of="fix_time"
        )
        self.quarantine = VersionedTable(self.spark, f"{root}/quarantine")

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query, capping session listing parallelism as every batch lists its files."""
        limit_listing_parallelism(stream_df.sparkSession)
        return super().start(stream_df, **trigger)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available files, then restore the session config once the query stops."""
        with many_small_files(stream_df.sparkSession):
            return super().catch_up(stream_df)

    def store(self, batch_df: DataFrame, token: str) -> None:
        # Safe to collect: a micro-batch contains a bounded number of file paths.
        file_sizes = dict(batch_df.select("path", "length").collect())
        with many_small_files(self.spark):
            parsed_files = self.archive.read(
                list(file_sizes), max(file_sizes.values(), default=0)
            )
            self._merge(parsed_files.staged(), token)

    def _merge(self, parsed_files: JsonArrays, token: str) -> None:
        records_df = parsed_files.records.withColumns(
            {**core_columns(), EXTRA_FIELDS_COLUMN: extra_fields()}
        )
        deduped_df = first_per_key(
            get_complete_records(records_df),
            FIX_KEY,
            [F.desc("object_key"), "record_no"],
        )
        dated_df = deduped_df.withColumn(
            "ingest_date", F.col("landing_date").cast("string")
        )
        cleaned_df = dated_df.select(*CLEAN_COLUMNS, EXTRA_FIELDS_COLUMN, "object_key")

        def quarantine_unreadable_files() -> None:
            unreadable_df = self.archive.unreadable(parsed_files).select("object_key")
            self.quarantine.merge(unreadable_df, ["object_key"], token=token)

        run_concurrently(
            self.spark,
            lambda: self.fixes.merge(
                cleaned_df, FIX_KEY, precedence=["object_key"], token=token
            ),
            quarantine_unreadable_files,
        )

    def read(self) -> DataFrame:
        if not self.fixes.exists():
            return conform_external_tables(
                create_local_dataframe(self.spark, [], SCHEMAS["silver_fixes"])
            )
        return self.fixes.read().drop("object_key")


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire raw archive in three micro-batches and return the cleaned table."""
    files_per_batch = load(spark, data_dir, "bronze_objects").count() // 3 + 1
    archive = restore_archive(spark, data_dir)
    job = LiveCleanTable(archive, new_scratch_path(spark, "live-clean"))
    return job.catch_up(archive.stream_files(files_per_batch)).drop(EXTRA_FIELDS_COLUMN)
