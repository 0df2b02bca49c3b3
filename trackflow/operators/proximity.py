"""Spatiotemporal self-join that pairs each fix with nearby fixes of other animals."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.joins import broadcast_if_small
from trackflow.session import GROUP_ROWS, materialize, get_task_count

# Cell sizes as multiples of the search radius. Larger cells replicate fewer fixes but compare more.
_SPACE_CELL_FACTOR = 12
_TIME_CELL_FACTOR = 6
# The grid uses integer metres to keep shuffled rows small. This margin covers the rounding error.
_MARGIN_METRES = 2

_POINT_COLUMNS = ("animal", "time", "lat", "lon")


class _Axis(NamedTuple):
    """A grid dimension with its backward and forward search distances."""

    name: str
    back: int
    ahead: int
    cell_size: int

    def cell(self, offset: int = 0) -> Column:
        return F.floor((F.col(self.name) + offset) / self.cell_size)

    def extent(self) -> list[Column]:
        """Return aggregate expressions for a group's minimum and maximum along this axis."""
        return [
            F.min(self.name).alias(f"{self.name}_low"),
            F.max(self.name).alias(f"{self.name}_high"),
        ]

    def reaches_extent(self) -> Column:
        low = F.col(f"{self.name}_low")
        high = F.col(f"{self.name}_high")
        return F.col(self.name).between(low - self.ahead, high + self.back)


def find_contacts(
    fixes: DataFrame, max_km: float, max_minutes: float, same: Sequence[str] = ()
) -> DataFrame:
    """Find each pair of fixes from different animals within both limits, exactly once.

    Returns the animals as structs ``a`` < ``b``, the earlier ``contact_time`` and ``distance_km``.
    The columns in ``same`` must be equal for both fixes.

    Fixes are indexed in a space-time grid, and each probes the cells that overlap its search range.
    A fix is first joined with one bounding box per other *animal* in a cell, and then only with the
    fixes in boxes that are in range. This avoids self-comparisons for a high-frequency tag on a
    nest, and shuffles no pairs for animals that share a cell but are out of range.
    """
    max_micros = round(max_minutes * utc.MICROS_PER_MINUTE)
    xyz_metres = [
        F.floor(km * 1_000).cast("int") for km in geo.cartesian_km(("lat", "lon"))
    ]
    points = fixes.select(
        *same,
        F.struct(*ANIMAL_KEY).alias("animal"),
        F.unix_micros("fix_time").alias("time"),
        F.col("location_lat").alias("lat"),
        F.col("location_long").alias("lon"),
    ).withColumns(dict(zip("xyz", xyz_metres)))
    axes = _build_grid_axes(max_km, max_micros)
    indexed = points.withColumn(
        "cell", F.xxhash64(*same, *[axis.cell() for axis in axes])
    )
    boxes = indexed.groupBy("cell", F.col("animal").alias("other_animal")).agg(
        F.count("*").alias("fixes"),
        *[bound for axis in axes for bound in axis.extent()],
    )
    other_points = indexed.select(
        "cell", *[F.col(name).alias(f"other_{name}") for name in _POINT_COLUMNS]
    )

    animal = F.col("animal")
    other = F.col("other_animal")
    time_diff = F.col("other_time") - F.col("time")
    distance = geo.great_circle_km(("lat", "lon"), ("other_lat", "other_lon"))
    return (
        join_boxes(_explode_to_candidate_cells(points, axes, same), materialize(boxes))
        .filter(
            reduce(and_, [axis.reaches_extent() for axis in axes]) & (animal != other)
        )
        .join(other_points, ["cell", "other_animal"])
        .filter(
            time_diff.between(0, max_micros)
            & ((time_diff > 0) | (animal < other))
            & (distance <= max_km)
        )
        .select(
            F.least(animal, other).alias("a"),
            F.greatest(animal, other).alias("b"),
            F.timestamp_micros("time").alias("contact_time"),
            distance.alias("distance_km"),
        )
    )


def join_boxes(probes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join probes with bounding boxes on ``cell``. Each box has its fix count in ``fixes``.

    A dense cell, such as a roost, is small in bytes but produces very many pairs, so adaptive query
    execution would not split it. Its probes are salted according to the estimated pair count, and
    its boxes are replicated for each salt.
    """
    spark = probes.sparkSession
    max_rows = GROUP_ROWS.get(probes.sparkSession)
    fix_count = F.sum("fixes")
    required_salts = F.ceil(
        F.least(fix_count * (F.count("*") / max_rows), F.sqrt(fix_count))
    )
    hot_cells = materialize(
        boxes.groupBy("cell").agg(required_salts.alias("salts")).filter("salts > 1")
    )
    cell_count, salt_count = hot_cells.agg(F.count("*"), F.sum("salts")).first()
    if cell_count == 0:
        return probes.join(boxes, "cell")

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(broadcast_if_small(hot_cells, cell_count), "cell", "left")
        return (
            df.withColumn("salt", salt).drop("salts").repartition(tasks, "cell", "salt")
        )

    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffle_partitions, get_task_count(spark, salt_count * max_rows))
    salt_buckets = F.coalesce("salts", F.lit(1))
    probes = salt_and_repartition(
        probes, F.pmod(F.xxhash64(*probes.columns), salt_buckets)
    )
    return probes.join(
        salt_and_repartition(boxes, F.explode(F.sequence(F.lit(0), salt_buckets - 1))),
        ["cell", "salt"],
    )


def _build_grid_axes(max_km: float, max_micros: int) -> list[_Axis]:
    # A chord is never longer than its arc, so the same radius is valid along each spatial axis.
    radius = math.ceil(max_km * 1_000) + _MARGIN_METRES
    spatial_axes = [
        _Axis(name, radius, radius, radius * _SPACE_CELL_FACTOR) for name in "xyz"
    ]
    # Only search forward in time, because each pair is found from its earlier fix.
    return [
        *spatial_axes,
        _Axis("time", 0, max_micros, max(1, max_micros) * _TIME_CELL_FACTOR),
    ]


def _explode_to_candidate_cells(
    points: DataFrame, axes: Sequence[_Axis], same: Sequence[str]
) -> DataFrame:
    """Replicate each point for every ``cell`` that may contain one of its contacts."""
    for axis in axes:
        cell_range = F.sequence(axis.cell(-axis.back), axis.cell(axis.ahead))
        points = points.withColumn(f"{axis.name}_cell", F.explode(cell_range))
    return points.withColumn(
        "cell", F.xxhash64(*same, *[f"{axis.name}_cell" for axis in axes])
    )
