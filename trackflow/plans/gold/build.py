"""Build the gold models in dependency order, write them and register them as SQL views."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.plans.bronze.source import list_catalog_species
from trackflow.plans.gold.models import (
    REPORT_ORDER,
    build_movements,
    build_weekly_report,
    stage_sightings,
)
from trackflow.plans.gold.quality import run_checks
from trackflow.session import new_scratch_path, get_sort_task_count
from trackflow.sources.dataset import load
from trackflow.sources.tables import VersionedTable


class GoldModels:
    """Gold tables stored under ``root``. Sightings are only a view over the silver table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        database: str | None = None,
    ) -> None:
        def make_table(name: str, order_by: Sequence[str] = ()) -> VersionedTable:
            view = database and f"{database}.{name}"
            return VersionedTable(
                spark, f"{root}/{name}", (), order_by, file_format, view=view
            )

        self.movements = make_table("movements")
        self.weekly_report = make_table("weekly_report", order_by=REPORT_ORDER)

    def build(self, fixes: DataFrame) -> None:
        """Rebuild the models from ``fixes``, overwrite their tables and publish them."""
        self.movements.overwrite(build_movements(stage_sightings(fixes)))
        self._store_report(self.movements.read())
        self.publish(fixes)

    def publish(self, fixes: DataFrame) -> None:
        """Register ``sightings``, ``movements`` and ``weekly_report`` as temporary views."""
        stage_sightings(fixes).createOrReplaceTempView("sightings")
        self.movements.read().createOrReplaceTempView("movements")
        self.weekly_report.read().createOrReplaceTempView("weekly_report")

    def _store_report(self, movements: DataFrame) -> None:
        """Aggregate, sort and write the report, scaling the task count with the input size."""
        num_tasks = get_sort_task_count(movements.sparkSession, movements.count())
        table = self.weekly_report
        report = build_weekly_report(movements, num_tasks)
        if num_tasks:
            table = replace(table, is_input_clustered=True)
            report = report.repartitionByRange(num_tasks, *REPORT_ORDER)
        table.overwrite(report)


def build_gold(
    fixes: DataFrame, accepted_species: Sequence[str], root: str
) -> DataFrame:
    """Build and publish the models and return check results. Failed checks cause no rollback."""
    GoldModels(fixes.sparkSession, root).build(fixes)
    return run_checks(fixes.sparkSession.table("sightings"), accepted_species)


def summarize_models(spark: SparkSession) -> DataFrame:
    """Count rows, animals and fixes per species in each published model."""
    fixes_per_row = {
        "sightings": F.lit(1),
        "movements": F.lit(1),
        "weekly_report": "fix_count",
    }
    summaries = [
        spark.table(model)
        .groupBy(F.lit(model).alias("model_name"), "species")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("individual_id").alias("animal_count"),
            F.sum(fix_count).alias("fixes_covered"),
        )
        for model, fix_count in fixes_per_row.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold layer and summarise the published models."""
    accepted_species = list_catalog_species(load(spark, data_dir, "species_catalog"))
    fixes = load(spark, data_dir, "silver_fixes")
    checks = build_gold(fixes, accepted_species, new_scratch_path(spark, "gold"))
    return summarize_models(spark).withColumn(
        "checks_passed", F.lit(checks.first().gate_passed)
    )
