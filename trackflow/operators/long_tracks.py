"""Exact dynamic time warping (DTW) of tracks that exceed one array and are stored in blocks.

The DTW cost matrix has one row per track point, and each row depends on the previous one. One task
processes the first half forwards and another the second half backwards, each holding one block at
a time. Their results are combined at the midpoint.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.kernels import warping
from trackflow.operators.joins import broadcast_if_small
from trackflow.session import materialize

_HALF_KEYS = ["pair", "half"]


def score_long_tracks(
    blocks: DataFrame, pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace the ``template`` in each row of ``pairs`` with its ``dtw_distance`` from the track.

    ``blocks`` has the keys, the array ``block`` and its offset ``first_i``. ``pairs`` has the keys,
    ``n_fixes``, ``template`` and ``dtw_window``. An empty template gives a null distance.
    """
    pairs = materialize(pairs.withColumn("pair", F.monotonically_increasing_id()))
    pair_count, max_length = pairs.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("template")))
    ).first()
    templates = pairs.select(*keys, "pair", "n_fixes", "template", "dtw_window")
    templates = broadcast_if_small(
        templates.where(F.size("template") > 0), pair_count, max_length
    )
    halves = _split_into_halves(
        blocks.select(*keys, "first_i", "block").join(templates, list(keys)).drop(*keys)
    )

    # Consecutive partition IDs put a track's halves in different tasks; hashes could collide.
    tasks = max(1, 2 * pair_count)
    partition_id = F.pmod(F.hash("pair") + F.col("half"), tasks).cast("int")
    midpoint_costs = (
        halves.repartitionById(tasks, partition_id)
        .sortWithinPartitions(*_HALF_KEYS, "first_i")
        .mapInPandas(_sweep_halves, "pair long, half long, below array<double>")
        .groupBy("pair")
        .agg(
            F.min_by("below", "half").alias("from_start"),
            F.reverse(F.max_by("below", "half")).alias("to_end"),
        )
    )

    def combine_costs(cost_to_end: Column, j: Column) -> Column:
        return F.least(F.get("from_start", j), F.get("from_start", j - 1)) + cost_to_end

    distance = F.sqrt(F.array_min(F.transform("to_end", combine_costs))).alias(
        "dtw_distance"
    )
    return pairs.join(midpoint_costs.select("pair", distance), "pair", "left").drop(
        "pair", "template"
    )


def _split_into_halves(blocks: DataFrame) -> DataFrame:
    """Split each track into halves 0 and 1, reversing the second half and its template."""
    length = F.col("n_fixes")
    midpoint = F.floor(F.col("n_fixes") / 2)
    is_reversed = F.col("half") == 1
    start = F.greatest("first_i", F.when(is_reversed, midpoint))
    stop = F.least(F.col("first_i") + F.size("block"), F.when(~is_reversed, midpoint))
    offset = (start - F.col("first_i")).cast("int")
    block_slice = F.slice("block", offset + 1, (stop - start).cast("int"))

    def reverse_if_needed(values: Column) -> Column:
        return F.when(is_reversed, F.reverse(values)).otherwise(values)

    return (
        blocks.withColumn("half", F.explode(F.lit([0, 1]).cast("array<long>")))
        .where(start < stop)
        .withColumns(
            {
                "first_i": F.when(is_reversed, length - stop).otherwise(start),
                "block": reverse_if_needed(block_slice),
                "template": reverse_if_needed(F.col("template")),
            }
        )
    )


def _sweep_halves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for frame in frames for row in frame.itertuples())
    for key, half_rows in groupby(rows, attrgetter(*_HALF_KEYS)):
        costs = None
        for record in half_rows:
            bounds = warping.band_bounds(
                record.n_fixes, len(record.template), record.dtw_window, record.first_i
            )
            costs = warping.dtw_last_row(costs, record.block, record.template, bounds)
        yield pd.DataFrame([(*key, costs)])
