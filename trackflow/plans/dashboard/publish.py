"""Dashboard stage: publish the map datasets so the front end can read them without Spark."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackflow.plans.dashboard.overview import count_by_cell, map_extract, summarize
from trackflow.plans.dashboard.paths import (
    assemble_paths,
    list_individuals,
    select_points,
)
from trackflow.session import run_concurrently, create_local_dataframe, new_scratch_path
from trackflow.sources.dataset import load
from trackflow.sources.tables import VersionedTable

DATASETS = {
    "summary": summarize,
    "individuals": list_individuals,
    "opening_view": select_points,
    "extract": map_extract,
    "paths": assemble_paths,
    "density": count_by_cell,
}


def publish_dashboard(
    fixes: DataFrame,
    output_dir: str,
    ids: Sequence[str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite each dataset's table under ``output_dir`` and return the row counts and paths.

    ``ids`` selects the individuals in the default view. If ``database`` is given, each dataset is
    also published there as the view ``map_<name>``.
    """
    spark = fixes.sparkSession
    builders = DATASETS | {"opening_view": partial(select_points, ids=ids)}

    def publish_dataset(name: str) -> tuple[str, int, str]:
        table = VersionedTable(
            spark, f"{output_dir}/{name}", view=database and f"{database}.map_{name}"
        )
        table.overwrite(builders[name](fixes))
        (path,) = table.folders()[()]
        return name, table.read().count(), path

    results = run_concurrently(
        spark, *[partial(publish_dataset, name) for name in DATASETS]
    )
    return create_local_dataframe(
        spark, results, "dataset string, row_count bigint, path string"
    )


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard stage and return the row count of each published dataset."""
    output_dir = new_scratch_path(spark, "dashboard")
    return publish_dashboard(load(spark, data_dir, "silver_fixes"), output_dir).drop(
        "path"
    )
