"""Data quality checks on sightings, and the quality gate that blocks scoring if any fail."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.plans.bronze.source import list_catalog_species
from trackflow.plans.gold.models import stage_sightings
from trackflow.sources.dataset import load

REQUIRED_COLUMNS = ("individual_id", "fix_time", "latitude", "longitude", "species")


class QualityGateError(RuntimeError):
    """Raised to block scoring when at least one quality check fails."""


def is_unaccepted(accepted_species: Sequence[str]) -> Column:
    """Flag species outside the accepted list. Nulls are handled by the not-null check."""
    return F.col("species").isNotNull() & ~F.col("species").isin(list(accepted_species))


def _check_result_struct(
    name: str, column: str, failures: Column, failing_rows: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(column).alias("column_name"),
        F.zeroifnull(failures).alias("failures"),
        F.zeroifnull(failing_rows).alias("failing_rows"),
        (F.zeroifnull(failures) == 0).alias("passed"),
    )


def run_checks(
    sightings: DataFrame,
    accepted_species: Sequence[str],
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Run all checks in one scan and return a row per check with the overall ``gate_passed``."""
    species_counts = sightings.groupBy("species").agg(
        F.count("*").alias("rows"),
        *[
            F.count_if(F.col(column).isNull()).alias(f"null_{column}")
            for column in required
        ],
    )
    unaccepted_rows = F.when(is_unaccepted(accepted_species), F.col("rows"))
    checks = F.array(
        *[
            _check_result_struct("not_null", c, F.sum(f"null_{c}"), F.sum(f"null_{c}"))
            for c in required
        ],
        _check_result_struct(
            "accepted_values",
            "species",
            F.count(unaccepted_rows),
            F.sum(unaccepted_rows),
        ),
    )
    all_passed = F.forall("checks", lambda check: check["passed"])
    return species_counts.agg(checks.alias("checks")).select(
        F.inline("checks"), all_passed.alias("gate_passed")
    )


def enforce_quality_gate(checks: DataFrame) -> None:
    """Raise ``QualityGateError`` listing the failed checks, if there are any."""
    failures = [
        f"{row.check_name}({row.column_name}) on {row.failing_rows} rows"
        for row in checks.filter(~F.col("passed")).collect()
    ]
    if failures:
        raise QualityGateError(f"Failed checks: {', '.join(failures)}")


def list_unaccepted_labels(
    tables: Mapping[str, DataFrame], catalog: DataFrame
) -> DataFrame:
    """List each table's species labels missing from the catalog, with any likely catalog match."""
    normalized_label = F.lower(F.trim("species")).alias("spelling")
    suggestions = catalog.groupBy(normalized_label).agg(
        F.min("species").alias("likely_label")
    )
    label_dfs = [
        df.select(F.lit(name).alias("table_name"), "species", "individual_id")
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, label_dfs)
        .filter(is_unaccepted(list_catalog_species(catalog)))
        .groupBy("table_name", "species")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("individual_id").alias("animal_count"),
        )
        .select("*", normalized_label)
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six checks on the staged sightings and report whether scoring can proceed."""
    accepted_species = list_catalog_species(load(spark, data_dir, "species_catalog"))
    return run_checks(
        stage_sightings(load(spark, data_dir, "silver_fixes")), accepted_species
    )


def unaccepted_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels in the silver table and the feed that fail the accepted-values check."""
    tables = {
        name: load(spark, data_dir, name) for name in ("silver_fixes", "fix_feed")
    }
    return list_unaccepted_labels(tables, load(spark, data_dir, "species_catalog"))
