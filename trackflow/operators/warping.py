"""Dynamic time warping (DTW) of many tracks against their templates.

Most tracks fit into a single array and are scored in batches. Longer tracks span several blocks,
which ``long_tracks`` processes from both ends.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.functions import ColumnOrName
from trackflow.kernels import warping
from trackflow.kernels.ragged import RaggedArray, to_list_array
from trackflow.operators.long_tracks import score_long_tracks
from trackflow.operators.windows import SlicedWindow


def dtw_distance(
    x: ColumnOrName,
    y: ColumnOrName,
    window: Column | int = warping.NO_BAND,
    cost: warping.CostFunction = warping.squared_difference,
) -> Column:
    """Return the square root of the optimal warping path cost, or null if either array is empty."""

    @F.arrow_udf("double")
    def distance_udf(xs: pa.Array, ys: pa.Array, windows: pa.Array) -> pa.Array:
        sequences = RaggedArray.from_arrow(xs), RaggedArray.from_arrow(ys)
        path_costs = warping.dtw_costs(*sequences, windows.to_numpy(), cost)
        return pa.array(np.sqrt(path_costs), from_pandas=True)

    return distance_udf(x, y, F.lit(window))


def dtw_path(x: ColumnOrName, y: ColumnOrName, window: int) -> Column:
    """Return the optimal warping path between two non-empty arrays as zero-based (i, j) pairs."""

    @F.arrow_udf("array<struct<i: int, j: int>>")
    def path_udf(xs: pa.Array, ys: pa.Array) -> pa.Array:
        row_indices, i, j = warping.dtw_paths(
            RaggedArray.from_arrow(xs), RaggedArray.from_arrow(ys), window
        )
        return to_list_array(
            row_indices, len(xs), i=i.astype(np.int32), j=j.astype(np.int32)
        )

    return path_udf(x, y)


@dataclass(frozen=True)
class PackedTracks:
    """Tracks sorted once and materialized as bounded-length arrays for repeated scoring."""

    keys: tuple[str, ...]
    # Columns: the keys, ``n_fixes``, the array ``block`` and ``first_i``, its offset in the track.
    blocks: DataFrame
    # Whether any track spans more than one block.
    has_long_tracks: bool

    @classmethod
    def of(
        cls, points: DataFrame, window: SlicedWindow, value_col: str, min_points: int
    ) -> PackedTracks:
        """Pack the window's groups that have at least ``min_points``. Keys must be non-null."""
        blocks = window.blocks(points, value_col).withColumnRenamed(
            "group_size", "n_fixes"
        )
        blocks = blocks.where(F.col("n_fixes") >= min_points)
        return cls(
            window.keys, blocks, not blocks.where(F.col("first_i") > 0).isEmpty()
        )

    def without(self, excluded: DataFrame) -> PackedTracks:
        return replace(
            self, blocks=self.blocks.join(excluded, list(self.keys), "left_anti")
        )

    def warp(self, templates: DataFrame) -> DataFrame:
        """Compute the ``dtw_distance`` from every track to each of its templates.

        ``templates`` comes from ``prepare_lookup`` and has a subset of the keys, the array
        ``template`` and its ``dtw_window``. The result also includes the keys, ``n_fixes`` and the
        templates' other columns.
        """
        join_keys = [key for key in self.keys if key in templates.columns]
        first_blocks = self.blocks.where(F.col("first_i") == 0).drop("first_i")
        pairs = first_blocks.join(templates, join_keys)
        is_single_block = F.size("block") == F.col("n_fixes")
        distance = dtw_distance("block", "template", F.col("dtw_window"))
        scores = pairs.where(is_single_block).withColumn("dtw_distance", distance)
        scores = scores.drop("block", "template")
        if not self.has_long_tracks:
            return scores
        long_pairs = pairs.where(~is_single_block).drop("block")
        long_scores = score_long_tracks(self.blocks, long_pairs, self.keys)
        # This small shuffle gives short tracks their own stage, run in parallel with the long ones.
        return long_scores.unionByName(scores.repartition(*self.keys))
