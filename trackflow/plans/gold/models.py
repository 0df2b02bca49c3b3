"""Gold models, each derived from the previous one: sightings, movements and the weekly report."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.functions.numeric import mean6, round6
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.groups import repartition_by_keys
from trackflow.plans.fixes import track_window
from trackflow.session import get_sort_task_count
from trackflow.sources.dataset import load

COORDINATE_COLUMNS = ("latitude", "longitude")
REPORT_ORDER = ("individual_id", "week_start", "species")


def stage_sightings(*silver_tables: DataFrame) -> DataFrame:
    """Union silver tables into the six-column sightings schema, dropping missing coordinates.

    Nothing else is filtered: null IDs and unknown species are left for the quality checks.
    """
    staged = [
        table.select(
            "individual_id",
            "fix_time",
            F.col("location_long").alias("longitude"),
            F.col("location_lat").alias("latitude"),
            "species",
            "ingest_date",
        )
        for table in silver_tables
    ]
    return reduce(DataFrame.unionByName, staged).dropna(subset=list(COORDINATE_COLUMNS))


def with_motion(
    points: DataFrame,
    track: Sequence[str] = ANIMAL_KEY,
    lag_columns: Sequence[str] = (),
) -> DataFrame:
    """Add each point's planar displacement and speed since the previous point in its track.

    The previous point's time, coordinates and ``lag_columns`` are also added as ``prev_<column>``.
    """
    distance = geo.planar_degrees(
        ("prev_latitude", "prev_longitude"), COORDINATE_COLUMNS
    )
    speed = F.try_divide(distance, utc.hours_between("prev_fix_time", "fix_time"))
    return (
        track_window(points, track)
        .with_neighbours(points, ["fix_time", *COORDINATE_COLUMNS, *lag_columns])
        .withColumns({"displacement": distance, "speed_deg_per_hour": speed})
        .withColumns(
            {name: round6(name) for name in ("displacement", "speed_deg_per_hour")}
        )
    )


def build_movements(
    sightings: DataFrame, track: Sequence[str] = ANIMAL_KEY
) -> DataFrame:
    """Add displacement and speed to each sighting. Both are null for a track's first fix.

    Pass ``track=["individual_id"]`` if individual IDs are unique across species.
    """
    return with_motion(sightings, track).select(
        "individual_id",
        "fix_time",
        *COORDINATE_COLUMNS,
        "species",
        "ingest_date",
        "displacement",
        "speed_deg_per_hour",
    )


def build_weekly_report(
    movements: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Aggregate mean position, bounding box and speeds per track and week over fixes with a speed.

    Sparse tracks have nearly as many weeks as fixes. Set ``num_tasks`` from ``get_sort_task_count``
    for the movements to keep the number of groups per task bounded as the input grows.
    """
    with_speed = movements.filter(F.col("speed_deg_per_hour").isNotNull())
    with_speed = with_speed.withColumn("week_start", utc.week_start("fix_time"))
    bounds = [
        F.round(agg_func(axis), 6).alias(f"{name}_{axis}")
        for axis in COORDINATE_COLUMNS
        for name, agg_func in (("min", F.min), ("max", F.max))
    ]
    return (
        (
            repartition_by_keys(with_speed, REPORT_ORDER, num_tasks)
            if num_tasks
            else with_speed
        )
        .groupBy("individual_id", "species", "week_start")
        .agg(
            F.count("*").alias("fix_count"),
            *[mean6(axis).alias(f"avg_{axis}") for axis in COORDINATE_COLUMNS],
            *bounds,
            mean6("speed_deg_per_hour").alias("avg_speed_deg_per_hour"),
            F.max("speed_deg_per_hour").alias("max_speed_deg_per_hour"),
        )
    )


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fixes of all species as a single sightings DataFrame."""
    return stage_sightings(load(spark, data_dir, "silver_fixes"))


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's displacement and speed between consecutive fixes."""
    return build_movements(sightings(spark, data_dir))


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly position and speed statistics per animal, ordered by ID and week."""
    num_tasks = get_sort_task_count(
        spark, load(spark, data_dir, "silver_fixes").count()
    )
    report = build_weekly_report(movements(spark, data_dir), num_tasks)
    if num_tasks:
        return report.repartitionByRange(num_tasks, *REPORT_ORDER).orderBy(
            *REPORT_ORDER
        )
    # A global sort samples its input first. This small shuffle avoids windowing all fixes twice.
    return report.hint("rebalance", *REPORT_ORDER).orderBy(*REPORT_ORDER)
