"""Load newly added catalog species into the clean table outside the weekly run."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.plans.bronze.ingest import Inputs, run_ingest
from trackflow.plans.bronze.source import list_catalog_species
from trackflow.plans.gold.quality import is_unaccepted
from trackflow.plans.silver.refresh import refresh_clean_table
from trackflow.session import create_local_dataframe
from trackflow.sources.catalog import SourceCatalog
from trackflow.sources.landing import LandingZone
from trackflow.sources.tables import VersionedTable

_STATUS_COLUMNS = ("status", "error_code", "error_message")


def onboard_species(
    inputs: Inputs,
    species: Sequence[str],
    landing_root: str,
    table: VersionedTable,
    run_time: datetime,
) -> DataFrame:
    """Ingest and clean only the given species, and return a report covering all species labels.

    Raises ``CatalogError`` before fetching anything if a species is not in the catalog. A species
    that fails in either stage keeps its existing rows, is reported with its error message, and
    does not block the others.
    """
    selected_inputs = inputs.only(species)
    source_kinds = sorted(
        {row.source_kind for row in selected_inputs.catalog.collect()}
    ) or ["api"]
    ingest_results = run_ingest(selected_inputs, landing_root, run_time, source_kinds)
    ingested_species = [
        row.species
        for row in ingest_results.filter(F.col("status") == "success").collect()
    ]
    landing_zone = LandingZone(inputs.spark, landing_root)
    run_date = run_time.astimezone(UTC).date()
    cleaning_results = refresh_clean_table(
        landing_zone, table, ingested_species, run_date
    ).select("species", *_STATUS_COLUMNS)
    statuses = cleaning_results.union(
        ingest_results.filter(F.col("status") == "failed").select(
            cleaning_results.columns
        )
    )
    results = statuses.join(ingest_results.select("species", "record_count"), "species")
    return _build_onboarding_report(inputs.configured, results, table)


def _build_onboarding_report(
    catalog: SourceCatalog, results: DataFrame, table: VersionedTable
) -> DataFrame:
    """Return one row per species label in the catalog or table. Only catalog labels are accepted."""
    existing_fixes = (
        table.read()
        if table.exists()
        else create_local_dataframe(table.spark, [], "species string")
    )
    return (
        catalog.species.join(
            existing_fixes.groupBy("species").count(), "species", "full"
        )
        .join(catalog.roster_sizes(), "species", "left")
        .join(results, "species", "left")
        .select(
            "species",
            (~is_unaccepted(list_catalog_species(catalog.species))).alias(
                "is_accepted"
            ),
            "source_kind",
            F.zeroifnull("roster_size").alias("roster_size"),
            *_STATUS_COLUMNS,
            "record_count",
            F.zeroifnull("count").alias("table_rows"),
        )
    )
