"""Exact quantiles for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task's memory. This module does so
only for small groups. For a large group, a sketch with a guaranteed rank error gives narrow bounds
around the quantile. Only the few values within the bounds are collected; the rest are counted. This
runs per salt bucket, with a task count that scales with the row count.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.functions.numeric import interpolate_at, quantile_of_sorted
from trackflow.operators.groups import LargeGroups, SizeProfile, collect_by
from trackflow.operators.joins import broadcast_if_small, join_null_safe
from trackflow.session import GROUP_ROWS

_MIN_SKETCH_ACCURACY = 200


class Quantile(NamedTuple):
    """The value of ``column`` at position ``fraction * (n - 1)``, interpolated linearly."""

    column: str
    fraction: float


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    count_as: str = "fix_count",
    profile: SizeProfile | None = None,
) -> DataFrame:
    """Compute each group's row count and medians. ``columns`` maps output to input names."""
    medians = {name: Quantile(column, 0.5) for name, column in columns.items()}
    return exact_quantiles(df, keys, medians, count_as, profile)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    count_as: str,
    profile: SizeProfile | None = None,
) -> DataFrame:
    """Compute each group's row count and the named quantiles of non-null double columns.

    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    df = df.select(*keys, *sorted({quantile.column for quantile in quantiles.values()}))
    profile = profile or SizeProfile.of(df.select(*keys))
    large_groups = LargeGroups.find(profile, keys)
    if large_groups.count == 0:
        return _quantiles_by_sorting(df, keys, quantiles, count_as, profile.tasks)

    # Small groups get null bounds, so all their values are collected.
    bounds = _estimate_quantile_bounds(
        large_groups.rows_in(df), keys, quantiles, large_groups.largest_size
    )
    with_bounds = join_null_safe(
        df, broadcast_if_small(bounds, large_groups.count), keys, "left"
    )
    return _quantiles_by_counting(with_bounds, keys, quantiles, count_as, profile.tasks)


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    count_as: str,
    tasks: int | None,
) -> DataFrame:
    columns = sorted({quantile.column for quantile in quantiles.values()})
    sorted_arrays = [
        F.sort_array(F.collect_list(column)).alias(column) for column in columns
    ]
    quantile_cols = [
        quantile_of_sorted(*quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    groups = collect_by(
        df, keys, F.count("*").alias(count_as), *sorted_arrays, tasks=tasks
    )
    return groups.select(*keys, *quantile_cols, count_as)


def _estimate_quantile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    max_group_size: float,
) -> DataFrame:
    """Compute each group's salt bucket count and a lower and upper bound for each quantile."""
    # The sketch size and the values within the bounds grow only as the square root of group size.
    accuracy = max(_MIN_SKETCH_ACCURACY, int(math.sqrt(max_group_size) / 8))
    # Half of the margin covers the sketch's error, and half the two ranks that are interpolated.
    margin = 2 / accuracy

    def estimate_bounds(quantile: Quantile) -> Column:
        fractions = [
            max(0.0, quantile.fraction - margin),
            min(1.0, quantile.fraction + margin),
        ]
        has_enough_rows = F.count("*") >= 4 * accuracy
        return F.when(
            has_enough_rows, F.percentile_approx(quantile.column, fractions, accuracy)
        )

    return df.groupBy(*keys).agg(
        F.ceil(F.count("*") / GROUP_ROWS.get(df.sparkSession)).alias("_pieces"),
        *[
            estimate_bounds(quantile).alias(f"_bracket_{name}")
            for name, quantile in quantiles.items()
        ],
    )


def _quantiles_by_counting(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    count_as: str,
    tasks: int | None,
) -> DataFrame:
    columns = sorted({quantile.column for quantile in quantiles.values()})
    # Include the partition ID so that a group of identical values is still split.
    salt = F.pmod(F.xxhash64(*columns, F.spark_partition_id()), "_pieces")
    comparisons, summaries, quantile_cols = {}, [], []
    for name, (column, fraction) in quantiles.items():
        side_col = f"_side_{name}"
        comparisons[side_col] = _compare_to_bounds(
            F.col(column), F.col(f"_bracket_{name}")
        )
        summaries.append(
            _partial_quantile_summary(F.col(column), F.col(side_col)).alias(name)
        )
        quantile_cols.append(
            _quantile_from_summaries(F.col("_tallies")[name], fraction).alias(name)
        )

    partials = collect_by(
        df.withColumns({"_piece": salt, **comparisons}),
        [*keys, "_piece"],
        F.count("*").alias(count_as),
        F.struct(*summaries).alias("_tallies"),
        tasks=tasks,
    )
    final_aggs = F.sum(count_as).alias(count_as), F.collect_list("_tallies").alias(
        "_tallies"
    )
    groups = collect_by(partials, keys, *final_aggs, tasks=tasks)
    return groups.select(*keys, *quantile_cols, F.zeroifnull(count_as).alias(count_as))


def _compare_to_bounds(value: Column, bounds: Column) -> Column:
    """Return -1 at or below the lower bound, 1 at or above the upper bound, and 0 otherwise."""
    return F.when(value <= bounds[0], -1).when(value >= bounds[1], 1).otherwise(0)


def _partial_quantile_summary(value: Column, side: Column) -> Column:
    """Aggregate the in-bounds values, the nearest on each side, and the total and below counts."""
    return F.struct(
        F.count(value).alias("count"),
        F.count_if(side < 0).alias("count_below"),
        F.max(F.when(side < 0, value)).alias("below"),
        F.collect_list(F.when(side == 0, value)).alias("inside"),
        F.min(F.when(side > 0, value)).alias("above"),
    )


def _quantile_from_summaries(summaries: Column, fraction: float) -> Column:
    """Compute a group's quantile from an array of one ``_partial_quantile_summary`` per bucket."""
    count, count_below = (
        F.aggregate(summaries[field], F.lit(0).cast("long"), lambda acc, x: acc + x)
        for field in ("count", "count_below")
    )
    candidates = F.sort_array(F.flatten(summaries["inside"]))

    def value_at(rank: Column) -> Column:
        index = rank - count_below
        value = F.coalesce(
            F.get(candidates, index.try_cast("int")), F.array_min(summaries["above"])
        )
        return F.when(index < 0, F.array_max(summaries["below"])).otherwise(value)

    return interpolate_at(value_at, (count - 1) * fraction)
