"""Publish the clean table for external tools as plain files at a path stable across refreshes."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.keys import ANIMAL_KEY
from trackflow.operators.joins import prepare_lookup
from trackflow.plans.silver.cleaning import CLEAN_COLUMNS, clean_fixes
from trackflow.session import run_concurrently, materialize_table, new_scratch_path
from trackflow.sources.dataset import load
from trackflow.sources.editions import publish_edition

FORMATS = ("parquet", "orc")


def publish_fixes(
    fixes: DataFrame,
    name: str,
    path: str,
    file_format: str = "parquet",
    species: Sequence[str] | None = None,
    individuals: Sequence[str] | None = None,
) -> int:
    """Publish the standard columns as the next edition, optionally filtered by species or individual."""
    for column, allowed_values in (
        ("species", species),
        ("individual_id", individuals),
    ):
        if allowed_values is not None:
            fixes = fixes.filter(F.col(column).isin(list(allowed_values)))
    return publish_edition(fixes.select(*CLEAN_COLUMNS), name, path, file_format)


def summarise_animals(fixes: DataFrame) -> DataFrame:
    """Compute per-animal summary statistics for reconciling copies of the clean table."""
    return fixes.groupBy(*ANIMAL_KEY).agg(
        F.count("*").alias("fix_count"),
        F.count("ground_speed").alias("speed_count"),
        F.count("taxon").alias("taxon_count"),
        F.min("fix_time").alias("first_fix_time"),
        F.max("fix_time").alias("last_fix_time"),
        F.avg("location_lat").alias("mean_lat"),
        F.avg("location_long").alias("mean_lon"),
        F.max("ingest_date").alias("ingest_date"),
    )


def silver_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean table before and after a refresh, and summarise each edition's files."""
    stored = load(spark, data_dir, "silver_fixes")
    cleaned = materialize_table(clean_fixes(spark, data_dir))
    unchanged = stored.join(
        prepare_lookup(cleaned.select("species").distinct()), "species", "left_anti"
    )
    root = new_scratch_path(spark, "published")

    def publish_and_summarise(file_format: str) -> DataFrame:
        path = f"{root}/{file_format}"
        edition_summaries = []
        for fixes in (stored, unchanged.unionByName(cleaned)):
            edition = publish_fixes(
                fixes, f"published_fixes_{file_format}", path, file_format
            )
            labels = F.lit(file_format).alias("table_format"), F.lit(edition).alias(
                "edition_no"
            )
            summary = summarise_animals(spark.read.load(path, file_format)).select(
                *labels, "*"
            )
            edition_summaries.append(materialize_table(summary))
        return reduce(DataFrame.union, edition_summaries)

    summaries = run_concurrently(
        spark, *[partial(publish_and_summarise, fmt) for fmt in FORMATS]
    )
    return reduce(DataFrame.union, summaries)
