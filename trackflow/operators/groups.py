"""Grouping helpers: large-group detection, top-N selection and aggregation into arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from trackflow.functions import ColumnOrName, as_column
from trackflow.operators.joins import broadcast_if_small, join_null_safe
from trackflow.session import (
    GROUP_ROWS,
    materialize,
    get_sort_task_count,
    configure_read_partitions,
)

# Expected number of sampled rows for a group that is exactly at the size limit.
PROBES_AT_LIMIT = 16


@dataclass(frozen=True)
class SizeProfile:
    """A small materialized sample that operators share to choose task counts without a scan."""

    probes: DataFrame
    count: int
    rate: float

    @classmethod
    def of(cls, df: DataFrame) -> SizeProfile:
        """Sample ``df`` and, if it is very large, raise the parallelism of subsequent reads."""
        rate = min(1.0, PROBES_AT_LIMIT / GROUP_ROWS.get(df.sparkSession))
        observation = Observation()
        sample = materialize(
            df.sample(rate, seed=0).observe(observation, F.count("*").alias("count"))
        )
        profile = cls(sample, observation.get["count"], rate)
        configure_read_partitions(df.sparkSession, profile.tasks)
        return profile

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SizeProfile:
        """Return the profile after a transformation that filters rows or adds columns."""
        return replace(self, probes=func(self.probes))

    @property
    def is_small(self) -> bool:
        return self.count <= PROBES_AT_LIMIT

    @property
    def tasks(self) -> int | None:
        """The result of ``get_sort_task_count`` for the estimated input row count."""
        return get_sort_task_count(self.probes.sparkSession, self.count / self.rate)


@dataclass(frozen=True)
class LargeGroups:
    """Groups that are too large to collect into one array, as estimated from a sample.

    Callers handle both small and large groups exactly, so misclassifying a borderline group only
    affects performance.
    """

    keys: tuple[str, ...]
    found: DataFrame
    count: int
    largest_size: float

    @classmethod
    def find(cls, profile: SizeProfile, keys: Sequence[str]) -> LargeGroups:
        large_groups = profile.probes.groupBy(*keys).agg(F.count("*").alias("_probes"))
        large_groups = large_groups.filter(F.col("_probes") > PROBES_AT_LIMIT)
        stats = large_groups.agg(F.count("*"), F.zeroifnull(F.max("_probes")))
        count, max_sampled = (0, 0) if profile.is_small else stats.first()
        return cls(
            tuple(keys),
            broadcast_if_small(large_groups, count),
            count,
            max_sampled / profile.rate,
        )

    def rows_in(self, df: DataFrame) -> DataFrame:
        return join_null_safe(df, self.found, self.keys, "left_semi")

    def rows_outside(self, df: DataFrame) -> DataFrame:
        return (
            join_null_safe(df, self.found, self.keys, "left_anti") if self.count else df
        )


def window_by(*keys: str) -> WindowSpec:
    """Return an equivalent of ``Window.partitionBy(keys)`` that sorts about twice as fast.

    Spark's sort compares a prefix of the first key before comparing full rows. Species labels
    nearly always tie on that prefix, whereas a hash of all keys rarely does.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions, or let Spark choose the number."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def collect_by(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, tasks: int | None = None
) -> DataFrame:
    """Aggregate groups of bounded size into arrays.

    Partial aggregation into arrays would not shrink the shuffle, so the rows are repartitioned
    first. The leading hash key speeds up the sort-based aggregation, as in ``window_by``.
    """
    partitioned = repartition_by_keys(df, keys, tasks)
    return (
        partitioned.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def collect_ordered_list(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Collect the values of a bounded-size group into an array sorted by ``order_by``."""
    entry = F.struct(
        as_column(order_by).alias("order"), as_column(value).alias("value")
    )
    return F.sort_array(F.collect_list(entry))["value"]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies small window limits before the shuffle, so each task shuffles at most ``n``
    rows of a hot key.
    """
    row_number = F.row_number().over(window_by(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate to the first row per key; ``dropDuplicates`` would keep an arbitrary row."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
