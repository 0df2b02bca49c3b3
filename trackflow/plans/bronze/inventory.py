"""Inspect the raw archive: list its latest files, read its records and detect schema drift."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions.numeric import parse_number
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.windows import SlicedWindow
from trackflow.plans.bronze.source import list_catalog_species, core_columns
from trackflow.session import materialize, new_scratch_path
from trackflow.sources.archive import RawArchive, restore_archive, with_key_parts
from trackflow.sources.dataset import load
from trackflow.sources.json_arrays import parse_json_arrays
from trackflow.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

_LANDING_DAY_KEYS = ["species", "landing_date"]


def list_latest_objects(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """List the objects from each catalog species' latest landing date, ranked by descending key."""
    catalog_objects = objects.filter(
        F.col("species").isin(list_catalog_species(catalog))
    )
    latest_dates = prepare_lookup(
        catalog_objects.groupBy("species").agg(
            F.max("landing_date").alias("landing_date")
        )
    )
    with_sizes = catalog_objects.withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    latest_objects = materialize(
        with_sizes.drop("payload").join(latest_dates, _LANDING_DAY_KEYS)
    )
    window = SlicedWindow.fit(latest_objects, ["species"], "object_key")
    numbered = window.with_row_number(latest_objects, "number", size_as="object_count")
    ranked_objects = numbered.select(
        "species",
        "object_key",
        "landing_date",
        "landed_at",
        "chunk_no",
        (F.col("object_count") + 1 - F.col("number")).alias("read_order"),
        "payload_bytes",
    )
    missing_species = catalog.select("species").join(
        latest_dates, "species", "left_anti"
    )
    return ranked_objects.unionByName(missing_species, allowMissingColumns=True)


def read_archive(archive: RawArchive, error_table: VersionedTable) -> DataFrame:
    """Read all archived records with their lineage. List unreadable files in ``error_table``."""
    contents = archive.contents().staged()
    error_table.overwrite(
        archive.unreadable(contents).select("object_key", *_LANDING_DAY_KEYS)
    )
    if skipped_count := error_table.read().count():
        logger.warning(
            "Skipped %d unreadable files; they are listed in %s",
            skipped_count,
            error_table.root,
        )

    columns = core_columns()
    columns["ground_speed"] = parse_number(columns["ground_speed"])
    records = contents.records.withColumns(columns)
    return records.select("object_key", "record_no", *_LANDING_DAY_KEYS, *columns)


def profile_fields(objects: DataFrame) -> DataFrame:
    """Count records where each field is present, null or absent, per species and landing date."""
    # Add a null field name to every record to compute the daily total in the same pass.
    field_names = F.array_prepend(F.array_distinct(F.map_keys("fields")), None)
    is_null = F.col("fields")[F.col("field_name")].isNull()
    records = parse_json_arrays(objects, with_key_parts).records
    counts = materialize(
        records.withColumn("field_name", F.explode(field_names))
        .groupBy(*_LANDING_DAY_KEYS, "field_name")
        .agg(
            F.count_distinct("object_key").alias("object_count"),
            F.count("*").alias("present_records"),
            F.count_if(is_null).alias("null_records"),
        )
    )

    def lag_landing_date(*keys: str) -> Column:
        return F.lag("landing_date").over(
            Window.partitionBy(*keys).orderBy("landing_date")
        )

    daily_totals = counts.filter(F.col("field_name").isNull()).select(
        *_LANDING_DAY_KEYS,
        F.col("present_records").alias("records"),
        lag_landing_date("species").alias("previous_day"),
    )
    field_counts = counts.filter(F.col("field_name").isNotNull())
    in_previous_landing = F.col("last_seen").eqNullSafe(F.col("previous_day"))
    return (
        field_counts.withColumn("last_seen", lag_landing_date("species", "field_name"))
        .join(daily_totals, _LANDING_DAY_KEYS)
        .select(
            *counts.columns,
            (F.col("records") - F.col("present_records")).alias("absent_records"),
            (F.col("previous_day").isNotNull() & ~in_previous_landing).alias("is_new"),
        )
    )


def latest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the next refresh's input files with their read order, plus species with no files."""
    objects = with_key_parts(load(spark, data_dir, "bronze_objects"))
    return list_latest_objects(objects, load(spark, data_dir, "species_catalog"))


def bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire raw archive into a single DataFrame of records."""
    error_table = VersionedTable(spark, new_scratch_path(spark, "unreadable-files"))
    return read_archive(restore_archive(spark, data_dir), error_table)


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fields by landing date to detect schema drift in the sources."""
    return profile_fields(load(spark, data_dir, "bronze_objects"))
