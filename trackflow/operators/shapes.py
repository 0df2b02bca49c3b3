"""Planar geometry on array columns of points, each a struct of ``x`` and ``y``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trackflow.functions import ColumnOrName, as_column
from trackflow.kernels import shapes
from trackflow.kernels.ragged import RaggedArray, to_list_array


def convex_hull(points: ColumnOrName) -> Column:
    """Return the convex hull as a closed ring.

    Partial hulls can be merged by taking the hull of their combined vertices.
    """

    @F.arrow_udf("array<struct<x: double, y: double>>")
    def hull_udf(point_arrays: pa.Array) -> pa.Array:
        row_indices, vertices = shapes.convex_hulls(
            RaggedArray.from_arrow(point_arrays)
        )
        return to_list_array(
            row_indices, len(point_arrays), x=vertices[:, 0], y=vertices[:, 1]
        )

    return hull_udf(points)


def ring_area(ring: ColumnOrName) -> Column:
    """Compute the area of a convex ring by fan triangulation from its first vertex."""
    ring = as_column(ring)

    def add_triangle(area: Column, index: Column) -> Column:
        (ax, ay), (bx, by) = (
            [ring[i][c] - ring[0][c] for c in "xy"] for i in (index - 1, index)
        )
        return area + (ax * by - ay * bx) / 2

    return F.abs(
        F.aggregate(F.sequence(F.lit(1), F.size(ring) - 1), F.lit(0.0), add_triangle)
    )


def douglas_peucker_indices(
    points: ColumnOrName, allowance: ColumnOrName, tolerance: float
) -> Column:
    """Return the zero-based ``index`` of each point retained by Douglas-Peucker simplification."""

    @F.arrow_udf("array<struct<index: int>>")
    def simplify_udf(point_arrays: pa.Array, allowances: pa.Array) -> pa.Array:
        lines = RaggedArray.from_arrow(point_arrays)
        retained = np.flatnonzero(
            shapes.douglas_peucker(lines, allowances.to_numpy(), tolerance)
        )
        row_indices = np.searchsorted(lines.starts, retained, side="right") - 1
        return to_list_array(
            row_indices,
            len(point_arrays),
            index=(retained - lines.starts[row_indices]).astype(np.int32),
        )

    return simplify_udf(points, allowance)
