"""Home ranges as minimum convex polygons around the innermost fixes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.functions.numeric import to_millionths, quantile_of_sorted
from trackflow.keys import ANIMAL_KEY, FIX_KEY
from trackflow.operators.groups import LargeGroups, SizeProfile, collect_by
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.quantiles import exact_medians
from trackflow.operators.shapes import convex_hull, ring_area
from trackflow.operators.windows import SlicedWindow
from trackflow.plans.fixes import filter_named_fixes
from trackflow.session import GROUP_ROWS, materialize_table
from trackflow.sources.dataset import load

_ANIMAL_MONTH_KEYS = [*ANIMAL_KEY, "month_start"]
# Maps each centre coordinate column to the axis its median is computed from.
_CENTRE_MEDIANS = {"centre_lat": "y", "centre_lon": "x"}


def compute_monthly_ranges(
    fixes: DataFrame, min_fixes: int = 10, trim_divisor: int = 20
) -> DataFrame:
    """Compute the convex hull home range per animal and month.

    The ``1 / trim_divisor`` fraction of fixes farthest from the median position is excluded.
    """
    points = filter_named_fixes(fixes).select(
        *FIX_KEY,
        utc.month_start("fix_time").alias("month_start"),
        F.col("location_long").alias("x"),
        F.col("location_lat").alias("y"),
    )
    large_groups = LargeGroups.find(
        SizeProfile.of(points.select(*_ANIMAL_MONTH_KEYS)), _ANIMAL_MONTH_KEYS
    )
    trimmed = _trim_small_groups(large_groups.rows_outside(points), trim_divisor)
    if large_groups.count:
        large_group_points = materialize_table(large_groups.rows_in(points))
        trimmed = trimmed.unionByName(
            _trim_large_groups(large_group_points, trim_divisor)
        )
    return (
        trimmed.filter(F.col("fix_count") >= min_fixes)
        .withColumn("outline", convex_hull("enclosed"))
        .withColumn("area_sq_deg", ring_area("outline"))
        .select(
            *_ANIMAL_MONTH_KEYS,
            "fix_count",
            *_CENTRE_MEDIANS,
            "radius_deg",
            "area_sq_deg",
        )
    )


def _retained_count(group_size: Column, trim_divisor: int) -> Column:
    return group_size - F.floor(group_size / trim_divisor)


def _trim_small_groups(points: DataFrame, trim_divisor: int) -> DataFrame:
    """Compute centre, radius and ``enclosed`` points from one array per group, in one shuffle."""
    all_points = F.collect_list(F.struct("fix_time", "x", "y"))
    monthly_points = collect_by(
        points,
        _ANIMAL_MONTH_KEYS,
        F.count("*").alias("fix_count"),
        all_points.alias("points"),
        *[
            F.sort_array(all_points[axis]).alias(f"sorted_{axis}")
            for axis in _CENTRE_MEDIANS.values()
        ],
    ).withColumns(
        {
            name: quantile_of_sorted(f"sorted_{axis}", 0.5)
            for name, axis in _CENTRE_MEDIANS.items()
        }
    )

    def with_radius(point: Column) -> Column:
        radius = geo.planar_degrees(tuple(_CENTRE_MEDIANS), (point["y"], point["x"]))
        return F.struct(radius.alias("radius"), point.alias("point"))

    sorted_by_radius = F.sort_array(F.transform("points", with_radius))
    retained_count = _retained_count(F.col("fix_count"), trim_divisor).cast("int")
    return monthly_points.withColumn(
        "kept", F.slice(sorted_by_radius, 1, retained_count)
    ).select(
        *_ANIMAL_MONTH_KEYS,
        "fix_count",
        *_CENTRE_MEDIANS,
        F.array_max("kept.radius").alias("radius_deg"),
        F.arrays_zip("kept.point.x", "kept.point.y").alias("enclosed"),
    )


def _trim_large_groups(points: DataFrame, trim_divisor: int) -> DataFrame:
    """Trim groups of any size in bounded chunks, keeping only each chunk's convex hull."""
    centres = prepare_lookup(exact_medians(points, _ANIMAL_MONTH_KEYS, _CENTRE_MEDIANS))
    radius = geo.planar_degrees(tuple(_CENTRE_MEDIANS), ("y", "x"))
    points_with_radius = points.join(centres, _ANIMAL_MONTH_KEYS).withColumn(
        "radius", radius
    )
    radius_window = SlicedWindow.fit(
        points_with_radius,
        _ANIMAL_MONTH_KEYS,
        F.struct("radius", "fix_time"),
        rough_order=to_millionths("radius"),
    )

    chunk_size = GROUP_ROWS.get(points.sparkSession)
    remaining_count = (
        _retained_count(F.col("group_size"), trim_divisor)
        - (F.col("piece_no") - 1) * chunk_size
    )
    return (
        radius_window.pack(points_with_radius, F.struct("x", "y", "radius"), chunk_size)
        .filter(remaining_count > 0)
        .withColumn(
            "kept",
            F.slice(
                "piece", 1, F.least(remaining_count, F.lit(chunk_size)).cast("int")
            ),
        )
        .withColumn("outline", convex_hull(F.arrays_zip("kept.x", "kept.y")))
        .groupBy(*_ANIMAL_MONTH_KEYS)
        .agg(
            F.max(F.array_max("kept.radius")).alias("radius_deg"),
            F.flatten(F.collect_list("outline")).alias("enclosed"),
        )
        .join(centres, _ANIMAL_MONTH_KEYS)
    )


def home_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's monthly home range area, robust to occasional position spikes."""
    return compute_monthly_ranges(load(spark, data_dir, "silver_fixes"))
