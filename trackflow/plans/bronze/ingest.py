"""Write raw records from every source to the landing zone and report the outcome per species."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackflow.plans.bronze.exports import build_export_source
from trackflow.plans.bronze.responses import plan_requests, build_web_service_source
from trackflow.plans.bronze.source import Source, list_catalog_species, core_columns
from trackflow.session import (
    run_concurrently,
    create_local_dataframe,
    materialize_table,
    new_scratch_path,
)
from trackflow.sources.catalog import SOURCE_KINDS, SourceCatalog
from trackflow.sources.csv_files import read_export_lines, write_export_files
from trackflow.sources.dataset import SOURCES_CAPTURED_AT, load
from trackflow.sources.failures import Failure, one_by_one
from trackflow.sources.landing import LandingZone
from trackflow.sources.web_service import Transport, fetch_responses

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "species string, source_kind string, status string, error_code string, record_count bigint, "
    "landing_path string, error_message string"
)


@dataclass(frozen=True)
class Inputs:
    """Ingestion inputs: a dataset's catalog and rosters, and the sources they reference.

    Sources default to the dataset's recorded responses and export lines, unless a ``transport`` to
    the live service or per-species ``export_paths`` are given. Data is fetched lazily.
    """

    spark: SparkSession
    data_dir: str
    transport: Transport | None = None
    export_paths: Mapping[str, str] | None = None
    # Maximum number of concurrent requests to the live service.
    connections: int = 8
    # Overrides the dataset's catalog and rosters.
    source_catalog: SourceCatalog | None = None

    @property
    def configured(self) -> SourceCatalog:
        return self.source_catalog or SourceCatalog.of_dataset(
            self.spark, self.data_dir
        )

    @property
    def catalog(self) -> DataFrame:
        return self.configured.species

    def only(self, species: Sequence[str]) -> "Inputs":
        return replace(self, source_catalog=self.configured.only(species))

    def read(self, kinds: Sequence[str]) -> Source:
        """Read all sources of the given kinds and combine their records and failures."""
        readers = {"api": self.web_service, "csv": self.exports}
        sources = run_concurrently(self.spark, *[readers[kind] for kind in kinds])
        failures = {
            label: failure
            for source in sources
            for label, failure in source.failures.items()
        }
        return Source(
            reduce(DataFrame.unionByName, [source.records for source in sources]),
            failures,
        )

    def web_service(self) -> Source:
        requests = plan_requests(self.catalog, self.configured.rosters)
        if self.transport is None:
            return build_web_service_source(
                requests, load(self.spark, self.data_dir, "api_responses")
            )
        responses = fetch_responses(requests, self.transport, self.connections)
        return build_web_service_source(requests, responses)

    def exports(self) -> Source:
        if self.export_paths is None:
            return build_export_source(
                self.catalog, load(self.spark, self.data_dir, "export_lines")
            )
        csv_species = list_catalog_species(self.catalog, "csv")
        paths = {
            label: path
            for label, path in self.export_paths.items()
            if label in csv_species
        }
        lines, read_failures = read_export_lines(self.spark, paths)
        records, failures = build_export_source(self.catalog, lines)
        return Source(records, failures | read_failures)


def run_ingest(
    inputs: Inputs,
    landing_root: str,
    run_time: datetime,
    kinds: Sequence[str] = SOURCE_KINDS,
) -> DataFrame:
    """Ingest the sources of the given kinds in a single write and return one outcome per species.

    A species that fails or has no records writes nothing and does not block the others. Earlier
    landings are preserved, and the write is idempotent for a given ``run_time``.
    """
    is_excluded = F.col("source_kind").isin(
        [kind for kind in SOURCE_KINDS if kind not in kinds]
    )
    catalog = inputs.catalog.filter(~is_excluded).collect()
    zone = LandingZone(inputs.spark, landing_root)
    species_labels = [row.species for row in catalog]
    try:
        records, failures = inputs.read(kinds)
        paths, counts = _land_and_count(zone, records, run_time, species_labels)
    except Exception:
        staged_sources, failures = _read_per_species(inputs, dict(catalog))
        if not failures:
            raise
        paths, counts = {}, {}
        if staged_sources:
            failures |= {
                label: failure
                for source in staged_sources
                for label, failure in source.failures.items()
            }
            records = reduce(
                DataFrame.unionByName, [source.records for source in staged_sources]
            )
            paths, counts = _land_and_count(zone, records, run_time, species_labels)

    outcomes = []
    for species, kind in catalog:
        if counts.get(species):
            logger.info("Landed %d records of %s", counts[species], species)
            outcomes.append(
                (species, kind, "success", None, counts[species], paths[species], None)
            )
        else:
            code, message = failures.get(
                species, Failure("no_data", "Its sources have no records")
            )
            logger.warning("Landed nothing for %s: %s", species, message or code)
            outcomes.append((species, kind, "failed", code, 0, None, message))
    return create_local_dataframe(inputs.spark, outcomes, _OUTCOME_SCHEMA)


def _read_per_species(
    inputs: Inputs, kind_by_species: Mapping[str, str]
) -> tuple[list[Source], dict[str, Failure]]:
    """Isolate the species that caused an unexpected error and stage the records of the rest."""
    staged_sources = []

    def stage_species(species_labels: list[str]) -> None:
        records, failures = inputs.only(species_labels).read(
            [kind_by_species[label] for label in species_labels]
        )
        staged_sources.append(Source(materialize_table(records), failures))

    return staged_sources, one_by_one(stage_species, list(kind_by_species))


def _land_and_count(
    zone: LandingZone,
    records: DataFrame,
    run_time: datetime,
    species_labels: Sequence[str],
) -> tuple[dict[str, str], dict[str, int]]:
    """Write the records and return the landing path and record count per species.

    Counts are observed during the write; a rerun reads them back from storage instead.
    """
    if zone.has_landing(run_time) or not species_labels:
        paths = zone.land(records, run_time)
        return paths, dict(
            zone.landed_at(run_time).groupBy("species").count().collect()
        )
    observation = Observation()
    count_exprs = [
        F.count_if(F.col("species") == label).alias(str(i))
        for i, label in enumerate(species_labels)
    ]
    paths = zone.land(records.observe(observation, *count_exprs), run_time)
    return paths, {
        label: observation.get[str(i)]
        for i, label in enumerate(species_labels)
        if label in paths
    }


def _land_and_read_back(inputs: Inputs, kind: str) -> DataFrame:
    root = new_scratch_path(inputs.spark, "landing")
    run_ingest(inputs, root, SOURCES_CAPTURED_AT, [kind])
    landed = LandingZone(inputs.spark, root).landed_at(SOURCES_CAPTURED_AT)
    return landed.withColumns(core_columns())


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every configured source and report each species' record count or error."""
    root = new_scratch_path(spark, "landing")
    return run_ingest(Inputs(spark, data_dir), root, SOURCES_CAPTURED_AT).drop(
        "error_message"
    )


def ingest_api_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web service responses and return the stored records."""
    return _land_and_read_back(Inputs(spark, data_dir), "api").select(
        "species",
        F.col("source_id").alias("study_id"),
        "individual_local_identifier",
        "record_no",
        "time_text",
        "location_lat",
        "location_long",
        "ground_speed",
    )


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports as CSV files, ingest rows with coordinates and return the stored records."""
    files = write_export_files(load(spark, data_dir, "export_lines"))
    return _land_and_read_back(
        Inputs(spark, data_dir, export_paths=files), "csv"
    ).select(
        "species",
        F.col("source_id").alias("export_id"),
        F.col("record_no").alias("line_no"),
        *core_columns(),
    )
