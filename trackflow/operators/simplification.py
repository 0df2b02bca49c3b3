"""Douglas-Peucker simplification of polylines of any length.

A segment is split at its farthest point until every dropped point is within the tolerance. Segments
too long for one array are split in Spark, and the rest in NumPy. Both use the same rule, so the
result does not depend on the size threshold between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.kernels.shapes import ALLOWANCE_DECAY, INITIAL_ALLOWANCE
from trackflow.operators.groups import collect_by, collect_ordered_list
from trackflow.operators.joins import join_skewed
from trackflow.operators.shapes import douglas_peucker_indices
from trackflow.session import GROUP_ROWS, materialize, materialize_with_count


def simplify_lines(
    blocks: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Return the keys and each retained ``point``, given ``SlicedWindow.blocks`` of x/y points."""
    lines = blocks.withColumn("allowance", INITIAL_ALLOWANCE * F.col("group_size"))
    is_single_block = F.size("block") == F.col("group_size")
    single_block_vertices = _simplify_segments(
        lines.filter(is_single_block), keys, tolerance
    )
    if lines.filter(~is_single_block).isEmpty():
        return single_block_vertices

    initial_segment = _segment_struct(
        F.struct(*keys), F.lit(0).cast("long"), F.col("group_size") - 1
    )
    points = (
        lines.filter(~is_single_block)
        .select("*", F.posexplode("block").alias("place", "point"))
        .withColumns(
            {"segment": initial_segment, "index": F.col("first_i") + F.col("place")}
        )
        .select("segment", "allowance", "index", "point")
    )
    max_rows = GROUP_ROWS.get(blocks.sparkSession)
    vertices = None
    is_short = F.col("segment.last") - F.col("segment.first") <= max_rows
    point_count = points.count()
    while True:
        points, point_count = materialize_with_count(
            _split(points, tolerance, point_count // max_rows + 1)
        )
        block = collect_ordered_list("point", "index").alias("block")
        short_segments = collect_by(
            points.filter(is_short), ["segment", "allowance"], block
        )
        new_vertices = _simplify_segments(
            short_segments.select("segment.line.*", "allowance", "block"),
            keys,
            tolerance,
        )
        vertices = materialize(
            new_vertices
            if vertices is None
            else vertices.union(new_vertices).distinct()
        )
        points = points.filter(~is_short)
        if points.isEmpty():
            return single_block_vertices.union(vertices.distinct())


def _simplify_segments(
    segments: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    indices = douglas_peucker_indices(
        F.arrays_zip("block.x", "block.y"), "allowance", tolerance
    )
    vertices = F.transform("corners.index", lambda i: F.col("block")[i])
    return segments.withColumn("corners", indices).select(
        *keys, F.explode(vertices).alias("point")
    )


def _segment_struct(line: Column, first: Column, last: Column) -> Column:
    return F.struct(line.alias("line"), first.alias("first"), last.alias("last"))


def _split(points: DataFrame, tolerance: float, segment_count: int) -> DataFrame:
    """Split each segment at a shared point, or keep only its endpoints if within tolerance."""
    index = F.col("index")
    line = F.col("segment.line")
    first = F.col("segment.first")
    last = F.col("segment.last")
    is_endpoint = index.isin(first, last)
    endpoints = (
        points.filter(is_endpoint)
        .groupBy("segment")
        .agg(collect_ordered_list("point", index).alias("ends"))
    )
    distance = _distance_to_segment(F.col("point"), F.col("ends")[0], F.col("ends")[1])
    exceeds_allowance = last - first > F.max("allowance")
    farthest_index = F.max_by(index, F.struct(distance, -index))
    split_index = F.when(exceeds_allowance, F.shiftright(first + last, 1)).otherwise(
        farthest_index
    )
    splits = (
        join_skewed(points, endpoints, "segment", "index", segment_count)
        .groupBy("segment")
        .agg(F.when(F.max(distance) > tolerance, split_index).alias("cut"))
    )
    split_index = F.col("cut")
    halves = F.array(
        _segment_struct(line, first, split_index),
        _segment_struct(line, split_index, last),
    )
    subsegments = F.when(split_index.isNotNull(), halves).when(
        is_endpoint, F.array(_segment_struct(line, index, index))
    )
    return (
        join_skewed(points, splits, "segment", "index", segment_count)
        .select(
            F.explode(subsegments), F.col("allowance") * ALLOWANCE_DECAY, index, "point"
        )
        .toDF(*points.columns)
        .filter(index.between(first, last))
    )


def _distance_to_segment(point: Column, start: Column, end: Column) -> Column:
    (ax, ay), (px, py) = (
        [target[axis] - start[axis] for axis in "xy"] for target in (end, point)
    )
    fraction = F.zeroifnull(F.try_divide(px * ax + py * ay, ax * ax + ay * ay))
    fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return F.hypot(px - fraction * ax, py - fraction * ay)
