"""Skew-tolerant window functions over groups of any size.

A standard window sends each group to one task, and one solar-powered tag can produce a third of all
fixes. ``SlicedWindow`` range-partitions large groups into slices, as a sample sort does, evaluates
the window within each slice, and corrects the results using one summary row per slice. The slice
boundaries affect only task balance, never the result. Without large groups it is a standard window.
The task count scales with the row count to keep memory per task bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackflow.functions import ColumnOrName, as_column
from trackflow.operators.groups import (
    PROBES_AT_LIMIT,
    SizeProfile,
    collect_by,
    collect_ordered_list,
    repartition_by_keys,
)
from trackflow.operators.joins import join_null_safe
from trackflow.session import GROUP_ROWS, materialize

# Bounds the size of every broadcast in this module. Past this limit, slices grow in size instead.
MAX_CUTS = 100_000
# Low bits of the 64-bit presort key that hold the order; the high bits hold the slice hash.
_ORDER_BITS = 40

_SLICE, _CUTS, _HASH = "_slice", "_cuts", "_hash"
_RUNNING_FRAME = Window.unboundedPreceding, Window.currentRow
_PRECEDING_FRAME = Window.unboundedPreceding, -1
_UNBOUNDED_FRAME = Window.unboundedPreceding, Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ascending ``order``. Ties stay in one slice.

    Fit it on the cheapest DataFrame with these columns, then apply it to any other that has them.
    """

    keys: tuple[str, ...]
    order: Column
    # Optional integer expression that increases with ``order``. Only used to speed up sorting.
    rough_order: Column | None = None
    cuts: DataFrame | None = None
    most_cuts: int = 0
    # Number of shuffle partitions; None lets Spark decide.
    tasks: int | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: ColumnOrName,
        rough_order: Column | None = None,
        profile: SizeProfile | None = None,
    ) -> SlicedWindow:
        """Find the large groups and their slice boundaries. Reads only key and order columns."""
        spark, unsliced = df.sparkSession, cls(
            tuple(keys), as_column(order), rough_order
        )

        def select_window_columns(input_df: DataFrame) -> DataFrame:
            return input_df.select(*keys, unsliced.order.alias("_order"))

        profile = (
            profile.transform(select_window_columns)
            if profile
            else SizeProfile.of(select_window_columns(df))
        )
        unsliced = replace(unsliced, tasks=profile.tasks)
        if profile.is_small:
            return unsliced

        step = max(PROBES_AT_LIMIT, profile.count // MAX_CUTS)
        samples = F.sort_array(F.collect_set("_order"))
        bounds = F.filter(samples, lambda _, index: (index > 0) & (index % step == 0))
        bounds_df = (
            profile.probes.groupBy(*keys)
            .agg(bounds.alias(_CUTS))
            .filter(F.size(_CUTS) > 0)
        )
        bounds_table = bounds_df.limit(MAX_CUTS).toArrow()
        if bounds_table.num_rows == 0:
            return unsliced
        max_bound_count = pc.max(pc.list_value_length(bounds_table[_CUTS])).as_py()
        return replace(
            unsliced,
            cuts=spark.createDataFrame(bounds_table, bounds_df.schema),
            most_cuts=max_bound_count,
        )

    @property
    def has_large_groups(self) -> bool:
        return self.cuts is not None

    def with_neighbours(
        self,
        df: DataFrame,
        columns: Sequence[str],
        directions: Sequence[str] = ("prev",),
    ) -> DataFrame:
        """Add ``prev_<column>`` (lag) and/or ``next_<column>`` (lead); null at group boundaries."""
        direction_fns = {"prev": (F.lag, F.max_by), "next": (F.lead, F.min_by)}
        local_exprs = {}
        carry_exprs = {}
        boundary_flags = {}
        for direction in directions:
            shift_fn, boundary_agg = direction_fns[direction]
            boundary_flag = f"_no_{direction}_in_slice"
            local_exprs[boundary_flag] = shift_fn(F.lit(False), 1, True).over(
                self._within_slice
            )
            for column in columns:
                name = f"{direction}_{column}"
                local_exprs[name] = shift_fn(column).over(self._within_slice)
                carry_exprs[name] = shift_fn(boundary_agg(column, self.order)).over(
                    self._across_slices
                )
                boundary_flags[name] = boundary_flag

        def merge_carry(name: str, carry: Column) -> Column:
            return F.when(F.col(boundary_flags[name]), carry).otherwise(F.col(name))

        return self._evaluate(df, local_exprs, carry_exprs, merge_carry).drop(
            _SLICE, _HASH, *boundary_flags.values()
        )

    def with_running_sums(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add the running sum of each non-null expression per group, including the current row."""
        return self._accumulate(
            df, exprs, F.sum, lambda local, carry: local + F.zeroifnull(carry)
        )

    def with_running_maxima(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add the running maximum of each expression per group, including the current row."""
        return self._accumulate(df, exprs, F.max, F.greatest)

    def with_row_number(
        self, df: DataFrame, name: str, size_as: str | None = None
    ) -> DataFrame:
        """Add a 1-based bigint row number within each group, and optionally the group size."""
        return self._number(df, name, size_as).drop(_SLICE, _HASH)

    def regroup(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition this window's result for a high-cardinality aggregation.

        ``keys`` must include the window's keys, so a shuffle is needed only if groups were sliced.
        """
        return (
            repartition_by_keys(df, keys, self.tasks)
            if self.has_large_groups and self.tasks
            else df
        )

    def pack(self, df: DataFrame, value: ColumnOrName, chunk_size: int) -> DataFrame:
        """Collect each group's ordered values into consecutive arrays of ``chunk_size``.

        Returns the keys, ``group_size``, the 1-based ``piece_no`` and the array ``piece``.
        """
        chunk_keys = [*self.keys, "group_size", "piece_no"]
        # Aggregating within each slice avoids another row-level shuffle.
        partial_chunks = (
            self._number(df, "_number", "group_size")
            .withColumn("piece_no", F.ceil(F.col("_number") / chunk_size))
            .groupBy(_HASH, *dict.fromkeys([*self._slice_keys, *chunk_keys]))
            .agg(collect_ordered_list(value, "_number").alias("piece"))
        )
        if not self.has_large_groups:
            return partial_chunks.drop(_HASH)
        merged_chunk = F.flatten(collect_ordered_list("piece", _SLICE)).alias("piece")
        return collect_by(partial_chunks, chunk_keys, merged_chunk, tasks=self.tasks)

    def blocks(self, df: DataFrame, value: ColumnOrName) -> DataFrame:
        """Materialize each group's ordered values as arrays of bounded length in a single scan.

        Returns the keys, ``group_size``, the array ``block`` and its offset ``first_i``. Unlike the
        chunks of ``pack``, blocks never span slices, so offsets are corrected from slice sizes.
        """
        block_size = GROUP_ROWS.get(df.sparkSession)
        slice_window = self._within_slice
        row_index = F.row_number().over(slice_window).cast("long") - 1
        slice_size = F.count("*").over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))
        blocks_df = materialize(
            self._gather(self._with_slice(df, "left") if self.has_large_groups else df)
            .withColumns({"_place": row_index, "group_size": slice_size})
            .withColumn("first_i", F.col("_place") - F.col("_place") % block_size)
            .groupBy(_HASH, *self._slice_keys, "group_size", "first_i")
            .agg(collect_ordered_list(value, "_place").alias("block"))
            .drop(_HASH)
        )
        if not self.has_large_groups:
            return blocks_df

        def sum_slice_sizes(frame: tuple[int, int]) -> Column:
            return F.zeroifnull(
                F.sum("group_size").over(self._across_slices.rowsBetween(*frame))
            )

        slices = join_null_safe(
            blocks_df.filter("first_i = 0"), F.broadcast(self.cuts), self.keys
        )
        slice_offsets = slices.select(
            *self._slice_keys,
            sum_slice_sizes(_PRECEDING_FRAME).alias("_before"),
            sum_slice_sizes(_UNBOUNDED_FRAME).alias("_total"),
        )
        return join_null_safe(
            blocks_df, F.broadcast(slice_offsets), self._slice_keys, "left"
        ).select(
            *self.keys,
            F.coalesce("_total", "group_size").alias("group_size"),
            (F.col("first_i") + F.zeroifnull("_before")).alias("first_i"),
            "block",
        )

    def _number(self, df: DataFrame, name: str, size_as: str | None) -> DataFrame:
        local_exprs = {name: F.row_number().over(self._within_slice).cast("long")}
        carry_exprs = {
            name: F.sum(F.count("*")).over(
                self._across_slices.rowsBetween(*_PRECEDING_FRAME)
            )
        }
        if size_as:
            local_exprs[size_as] = F.count("*").over(
                self._within_slice.rowsBetween(*_UNBOUNDED_FRAME)
            )
            carry_exprs[size_as] = F.sum(F.count("*")).over(
                self._across_slices.rowsBetween(*_UNBOUNDED_FRAME)
            )

        def merge_carry(column: str, carry: Column) -> Column:
            local = F.col(column)
            return (
                F.coalesce(carry, local)
                if column == size_as
                else local + F.zeroifnull(carry)
            )

        return self._evaluate(df, local_exprs, carry_exprs, merge_carry)

    def _accumulate(
        self,
        df: DataFrame,
        exprs: Mapping[str, Column],
        agg_fn: Callable,
        combine_fn: Callable,
    ) -> DataFrame:
        running_window = self._within_slice.rowsBetween(*_RUNNING_FRAME)
        preceding_window = self._across_slices.rowsBetween(*_PRECEDING_FRAME)
        local_exprs = {
            name: agg_fn(expr).over(running_window) for name, expr in exprs.items()
        }
        carry_exprs = {
            name: agg_fn(agg_fn(expr)).over(preceding_window)
            for name, expr in exprs.items()
        }
        result = self._evaluate(
            df,
            local_exprs,
            carry_exprs,
            lambda name, carry: combine_fn(F.col(name), carry),
        )
        return result.drop(_SLICE, _HASH)

    def _evaluate(
        self,
        df: DataFrame,
        local_exprs: Mapping[str, Column],
        carry_exprs: Mapping[str, Column],
        merge_carry: Callable[[str, Column], Column],
    ) -> DataFrame:
        """Evaluate ``local_exprs`` per slice, then correct sliced groups with ``merge_carry``.

        A carry is a cross-slice aggregate: the value a slice needs from the rest of its group.
        """
        if not self.has_large_groups:
            return self._gather(df).withColumns(dict(local_exprs))

        summaries = (
            self._with_slice(df, "inner")
            .groupBy(*self._slice_keys)
            .agg(*[carry.alias(f"_seam_{name}") for name, carry in carry_exprs.items()])
        )
        slices = self._gather(self._with_slice(df, "left")).withColumns(
            dict(local_exprs)
        )
        return (
            join_null_safe(slices, F.broadcast(summaries), self._slice_keys, "left")
            .withColumns(
                {
                    name: merge_carry(name, F.col(f"_seam_{name}"))
                    for name in carry_exprs
                }
            )
            .drop(*[f"_seam_{name}" for name in carry_exprs])
        )

    def _gather(self, df: DataFrame) -> DataFrame:
        """Repartition by slice and, given ``rough_order``, presort to speed up the window's sort.

        Spark radix-sorts a single numeric key several times faster than it compares whole rows.
        """
        if not self._slice_keys:
            return df.withColumn(_HASH, F.lit(0))
        partitioned = repartition_by_keys(df, self._slice_keys, self.tasks)
        partitioned = partitioned.withColumn(_HASH, F.xxhash64(*self._slice_keys))
        if self.rough_order is None:
            return partitioned
        order_mask = (1 << _ORDER_BITS) - 1
        order_bits = self.rough_order.bitwiseAND(order_mask)
        return partitioned.sortWithinPartitions(
            F.col(_HASH).bitwiseAND(~order_mask).bitwiseOR(order_bits)
        )

    def _with_slice(self, df: DataFrame, how: str) -> DataFrame:
        """Add each row's slice index: the count of boundaries at or before it, by binary search."""
        if self.keys:
            with_bounds = join_null_safe(df, F.broadcast(self.cuts), self.keys, how)
        else:
            with_bounds = df.withColumn(_CUTS, self.cuts.scalar())
        with_bounds = with_bounds.withColumn(_SLICE, F.lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = F.col(_SLICE) + (1 << bit)
            reaches_bound = F.try_element_at(_CUTS, candidate) <= self.order
            with_bounds = with_bounds.withColumn(
                _SLICE, F.when(reaches_bound, candidate).otherwise(F.col(_SLICE))
            )
        return with_bounds.drop(_CUTS)

    @property
    def _slice_keys(self) -> tuple[str, ...]:
        return (*self.keys, _SLICE) if self.has_large_groups else self.keys

    @cached_property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_HASH, *self._slice_keys).orderBy(self.order)

    @cached_property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)
