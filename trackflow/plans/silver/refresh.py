"""Refresh the clean table by overwriting each species with its cleaned latest landing day."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.plans.bronze.source import (
    list_catalog_species,
    core_columns,
    extra_fields,
)
from trackflow.plans.silver.cleaning import clean_records
from trackflow.plans.silver.table import (
    EXTRA_FIELDS_COLUMN,
    conform_external_tables,
    create_scratch_clean_table,
)
from trackflow.session import run_concurrently, create_local_dataframe, materialize
from trackflow.sources.archive import RawArchive, restore_archive
from trackflow.sources.dataset import ARCHIVE_CAPTURED_ON, SCHEMAS, load
from trackflow.sources.failures import run_with_failure_isolation
from trackflow.sources.landing import LandingZone
from trackflow.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "species string, status string, error_code string, landing_date date, is_new boolean, "
    "error_message string"
)


def refresh_clean_table(
    source: LandingZone | RawArchive,
    table: VersionedTable,
    species: Sequence[str],
    run_date: date,
    fall_back: bool = False,
) -> DataFrame:
    """Refresh each given species atomically and return one outcome row per species.

    A species keeps its stored rows if it has no files, if its latest day has an unreadable file or
    no valid rows, or on any other error. Failures are isolated per species.
    With ``fall_back``, the latest readable day is used. Only the given species are read.
    """
    spark = table.spark
    species = list(dict.fromkeys(species))
    landing_dates = {}
    failures = {}
    replaced_species = set()

    def refresh_species(labels: list[str]) -> None:
        if labels and failures.keys() >= set(labels):
            return
        latest = source.newest_days(labels, fall_back)
        landing_dates.update(latest.dates)
        failures.update(latest.failures_among(labels))
        records = latest.records.withColumns(
            {**core_columns(), EXTRA_FIELDS_COLUMN: extra_fields()}
        )
        cleaned = clean_records(
            records, latest.reading_order, run_date, keep=[EXTRA_FIELDS_COLUMN]
        )
        # Materialise first: the sort samples its input, which would run the deduplication twice.
        replaced_species.update(
            label for label, *_ in table.replace_partitions(materialize(cleaned))
        )

    failures.update(run_with_failure_isolation(refresh_species, species))
    outcomes = []
    for label in species:
        error_code, message = failures.get(label, (None, None))
        if error_code:
            logger.warning("Kept the stored rows of %s: %s", label, message)
        status = "failed" if error_code else "success"
        outcomes.append(
            (
                label,
                status,
                error_code,
                landing_dates.get(label),
                label in replaced_species,
                message,
            )
        )
    empty_df = create_local_dataframe(spark, [], SCHEMAS["silver_fixes"])
    stored = table.read(zip(species)) if table.exists() else empty_df
    return _with_table_state(
        create_local_dataframe(spark, outcomes, _OUTCOME_SCHEMA), stored
    )


def _with_table_state(outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    table_stats = stored.groupBy("species").agg(
        F.count("*").alias("table_rows"),
        F.max("fix_time").alias("last_fix_time"),
        F.avg("location_lat").alias("mean_latitude"),
    )
    return outcomes.join(table_stats, "species", "left").select(
        *outcomes.drop("is_new").columns,
        F.when(F.col("is_new"), F.col("table_rows"))
        .otherwise(0)
        .alias("records_written"),
        F.zeroifnull("table_rows").alias("table_rows"),
        "last_fix_time",
        "mean_latitude",
    )


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored clean table from the raw archive and report on every catalog species."""
    stored = conform_external_tables(load(spark, data_dir, "silver_fixes"))
    species = list_catalog_species(load(spark, data_dir, "species_catalog"))
    table, archive = run_concurrently(
        spark,
        lambda: create_scratch_clean_table(stored),
        lambda: restore_archive(spark, data_dir),
    )
    return refresh_clean_table(archive, table, species, ARCHIVE_CAPTURED_ON).drop(
        "error_message"
    )
