"""Per-animal map datasets: points, full paths and simplified paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.keys import ANIMAL_KEY, FIX_KEY
from trackflow.operators.simplification import simplify_lines
from trackflow.operators.windows import SlicedWindow
from trackflow.plans.fixes import filter_named_fixes, track_window
from trackflow.sources.dataset import load


def _select_track_points(fixes: DataFrame) -> DataFrame:
    return filter_named_fixes(fixes).select(
        *FIX_KEY,
        F.col("location_lat").alias("lat"),
        F.col("location_long").alias("lon"),
    )


def list_individuals(fixes: DataFrame) -> DataFrame:
    """List distinct individual IDs in code point order, with their species and fix counts."""
    species_labels = F.sort_array(F.collect_list("species")).alias("species_labels")
    return (
        filter_named_fixes(fixes)
        .groupBy(*ANIMAL_KEY)
        .count()
        .groupBy("individual_id")
        .agg(species_labels, F.sum("count").alias("fix_count"))
        .orderBy("individual_id")
    )


def select_points(
    fixes: DataFrame, ids: Sequence[str] | None = None, first: int = 3
) -> DataFrame:
    """Select all points for the given individual IDs and number them chronologically.

    If ``ids`` is None, take up to ``first`` IDs in sorted order.
    """
    if ids is None:
        distinct_ids = (
            filter_named_fixes(fixes)
            .select("individual_id")
            .distinct()
            .orderBy("individual_id")
        )
        ids = [row.individual_id for row in distinct_ids.take(first)]
    selection_no = F.array_position(
        F.lit(list(ids)).cast("array<string>"), F.col("individual_id")
    )
    points = _select_track_points(fixes).filter(F.col("individual_id").isin(list(ids)))
    window = SlicedWindow.fit(
        points, [], F.struct("fix_time", "individual_id", "species")
    )
    return window.with_row_number(
        points.withColumn("selection_no", selection_no.cast("int")), "point_no"
    )


def assemble_paths(fixes: DataFrame, piece_size: int = 2_000) -> DataFrame:
    """Build each animal's chronological (lon, lat) path in chunks small enough to render."""
    points = _select_track_points(fixes)
    chunks = track_window(points).pack(
        points, F.struct("fix_time", "lat", "lon"), piece_size
    )
    return chunks.withColumnRenamed("piece", "points").select(
        *ANIMAL_KEY,
        F.col("piece_no").cast("int"),
        F.size("points").alias("point_count"),
        F.array_min("points.fix_time").alias("start_time"),
        F.array_max("points.fix_time").alias("end_time"),
        F.arrays_zip("points.lon", "points.lat").alias("track_path"),
    )


def simplify_tracks(fixes: DataFrame, tolerance_deg: float = 0.1) -> DataFrame:
    """Simplify tracks so that every dropped fix is within ``tolerance_deg`` of the output line."""
    points = _select_track_points(fixes)
    point = F.struct("fix_time", F.col("lat").alias("y"), F.col("lon").alias("x"))
    simplified_points = simplify_lines(
        track_window(points).blocks(points, point), ANIMAL_KEY, tolerance_deg
    )
    return simplified_points.select(*ANIMAL_KEY, "point.*").toDF(*points.columns)


def individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individuals available in the map's selector."""
    return list_individuals(load(spark, data_dir, "silver_fixes"))


def default_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of the first three individuals for the map's default view."""
    return select_points(load(spark, data_dir, "silver_fixes"))


def track_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's full path for rendering."""
    return assemble_paths(load(spark, data_dir, "silver_fixes"))


def simplified_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return simplified tracks for the map. Unlike random sampling, this preserves their shape."""
    return simplify_tracks(load(spark, data_dir, "silver_fixes"))
