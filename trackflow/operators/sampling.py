"""Exact-size uniform sampling from groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.operators.groups import window_by
from trackflow.operators.joins import prepare_lookup


def sample_per_group(
    df: DataFrame,
    group_col: str,
    row_key: Sequence[str],
    caps: Sequence[int],
    seed: int,
) -> DataFrame:
    """Sample ``cap`` rows per group without replacement, for each value in ``caps``.

    Smaller groups are returned in full. The rows with the smallest seeded hashes are selected, so
    the sample is independent of input order and partitioning. Row counts per hash range show which
    ranges are fully included, so only the range that crosses the cap is shuffled and ranked.
    """
    # Use about sqrt(row count) hash ranges, so that they are both few and small.
    range_bits = max(1, round(math.log2(df.count() + 1) / 2))
    row_hash = F.xxhash64(F.lit(seed), *row_key)
    bucketed = df.withColumn("_range", F.shiftright(row_hash, 64 - range_bits))

    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("count")
    quotas = prepare_lookup(
        bucketed.groupBy(group_col, "_range")
        .count()
        .withColumn("_before", preceding_count)
        .withColumn("cap", F.explode(F.lit(list(caps))))
        .filter(F.col("_before") < F.col("cap"))
    )
    candidates = bucketed.join(quotas, [group_col, "_range"])
    remaining = F.col("cap") - F.col("_before")
    rank = F.row_number().over(window_by("cap", group_col).orderBy(row_hash, *row_key))
    full_ranges = candidates.filter(F.col("count") <= remaining)
    partial_ranges = candidates.filter(F.col("count") > remaining).withColumn(
        "_place", rank
    )
    columns = ["cap", *df.columns]
    return full_ranges.select(columns).union(
        partial_ranges.filter(F.col("_place") <= remaining).select(columns)
    )
