"""Tests that distributed operators split large groups across tasks and still give exact results."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force as slow
from tests.support import assert_same_rows, settings, collect_tuples
from trackflow.operators.clustering import cluster_points
from trackflow.operators.graphs import connected_components
from trackflow.operators.joins import join_skewed
from trackflow.operators.proximity import join_boxes
from trackflow.operators.quantiles import Quantile, exact_quantiles
from trackflow.operators.warping import PackedTracks
from trackflow.operators.windows import SlicedWindow
from trackflow.session import GROUP_ROWS, TASK_ROWS, create_local_dataframe


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about a third of its rows on a hot key and a third on a null key."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", None, f"key {n % 90}"]),
            n,
            rng.choice([None, rng.randint(0, n)]),
        )
        for n in range(6_000)
    ]
    return create_local_dataframe(
        spark, rows, "key string, time long, value long"
    ).repartition(4)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_native_window(skewed, any_plan, keys):
    window = SlicedWindow.fit(skewed, keys, "time")
    native_window = Window.partitionBy(*keys)
    ordered_window = native_window.orderBy("time")
    value = F.col("value")
    assert window.has_large_groups == (any_plan == "split")

    def check(actual, *expected_cols):
        assert_same_rows(
            collect_tuples(actual), collect_tuples(skewed.select("*", *expected_cols))
        )

    neighbours = window.with_neighbours(skewed, ["value"], ["prev", "next"])
    check(
        neighbours,
        F.lag(value).over(ordered_window),
        F.lead(value).over(ordered_window),
    )
    numbered = window.with_row_number(skewed, "number", size_as="size")
    check(
        numbered, F.row_number().over(ordered_window), F.count("*").over(native_window)
    )
    term = F.zeroifnull(value)
    check(
        window.with_running_sums(skewed, total=term), F.sum(term).over(ordered_window)
    )
    check(
        window.with_running_maxima(skewed, best=value),
        F.max(value).over(ordered_window),
    )


def test_window_fitted_on_full_data_applies_to_subset(skewed, split_plans):
    subset = skewed.filter(~F.col("time").between(100, 5_000))
    actual = SlicedWindow.fit(skewed, ["key"], "time").with_neighbours(subset, ["time"])
    expected = subset.select(
        "*", F.lag("time").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def test_hot_key_is_distributed_across_partitions(spark, skewed, split_plans):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = SlicedWindow.fit(skewed, ["key"], "time").with_row_number(
            skewed, "number"
        )
        rows = collect_tuples(numbered.withColumn("task", F.spark_partition_id()))
    partition_ids = [row[-1] for row in rows if row[0] == "hot"]
    assert np.bincount(partition_ids).max() < len(partition_ids) / 3


def test_quantiles_are_exact_across_group_sizes_and_distributions(spark, any_plan):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.normal(size=20_001),
        "two camps": np.append(
            rng.normal(-50, 0.01, 5_000), rng.normal(50, 0.01, 5_000)
        ),
        "mostly equal": np.append(np.full(9_000, 0.1), rng.normal(size=1_000)),
        "wide": rng.standard_cauchy(4_000) * 1e12,
        None: rng.random(900),
        "medium": rng.random(100),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([7.0]),
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    fractions = [0.0, 0.1, 0.5, 0.999, 1.0]
    actual = exact_quantiles(
        create_local_dataframe(spark, rows, "key string, value double").repartition(6),
        ["key"],
        {f"q{n}": Quantile("value", fraction) for n, fraction in enumerate(fractions)},
        count_as="size",
    )
    expected = [(key, *np.quantile(v, fractions), len(v)) for key, v in groups.items()]
    assert_same_rows(collect_tuples(actual), expected)


def assert_dtw_matches_brute_force(
    spark, tracks: dict, templates: list, window: int
) -> None:
    """Assert that the DTW distance of every track-template pair matches brute force."""
    rows = [
        ("s", name, n, x) for name, track in tracks.items() for n, x in enumerate(track)
    ]
    points = create_local_dataframe(
        spark, rows, "kind string, name string, order long, value double"
    )
    packed = PackedTracks.of(
        points,
        SlicedWindow.fit(points, ["kind", "name"], "order"),
        "value",
        min_points=10,
    )
    schema = "kind string, width int, template array<double>, dtw_window int"
    actual = packed.warp(
        create_local_dataframe(
            spark, [("s", len(y), y, window) for y in templates], schema
        )
    )
    expected = [
        (name, len(x), len(y), slow.warp(x, y, window)[0] if len(y) else None)
        for name, x in tracks.items()
        for y in templates
    ]
    assert_same_rows(
        collect_tuples(actual, "name", "n_fixes", "width", "dtw_distance"), expected
    )


def test_blockwise_dtw_matches_brute_force_for_long_track(spark):
    rng = np.random.default_rng(0)
    tracks = {
        "long": np.cumsum(rng.normal(size=50_000)) / 50,
        "short": rng.normal(size=12),
    }
    with settings(spark, {GROUP_ROWS.setting: 1_000}):
        assert_dtw_matches_brute_force(
            spark, tracks, [rng.normal(scale=3, size=9)], window=2
        )


def test_blockwise_dtw_handles_mixed_track_and_template_lengths(spark, split_plans):
    rng = np.random.default_rng(1)
    tracks = {
        name: rng.normal(size=n)
        for name, n in [("huge", 301), ("long", 25), ("short", 10)]
    }
    assert_dtw_matches_brute_force(
        spark, tracks, [rng.normal(size=width) for width in (0, 1, 13, 40)], window=3
    )


def test_blockwise_dtw_handles_full_year_template(spark):
    rng = np.random.default_rng(2)
    with settings(spark, {GROUP_ROWS.setting: 100}):
        assert_dtw_matches_brute_force(
            spark, {"huge": rng.normal(size=500)}, [rng.normal(size=366)], window=30
        )


@pytest.mark.parametrize("task_rows", [TASK_ROWS.default, 40])
def test_connected_components_of_chain_star_and_self_loop(spark, task_rows):
    chain = random.Random(0).sample(range(1_000), 1_000)
    edges = [
        *zip(chain, chain[1:]),
        *[(2_000, leaf) for leaf in range(2_001, 2_500)],
        (-1, -1),
    ]
    with settings(spark, {TASK_ROWS.setting: task_rows}):
        actual = collect_tuples(
            connected_components(
                create_local_dataframe(spark, edges, "source long, target long")
            )
        )
    members = [
        sorted(n for n, _ in rows)
        for rows in slow.group(actual, lambda r: r[1]).values()
    ]
    assert sorted(members) == [[-1], list(range(1_000)), list(range(2_000, 2_500))]


def test_clustering_handles_outlier_and_too_few_distinct_points(spark):
    rows = [("outlier", 1e6, 1e6)] + [
        ("outlier", n % 2 + n / 1e3, 0.0) for n in range(40)
    ]
    rows += [("two places", float(n % 2), 5.0) for n in range(8)] + [
        ("one place", 1.0, 1.0)
    ] * 6
    actual = collect_tuples(
        cluster_points(
            create_local_dataframe(spark, rows, "group string, x double, y double"), 3
        )
    )
    sizes = {
        key: len(points)
        for key, points in slow.group(actual, lambda r: (r[0], r[3])).items()
    }
    assert sorted((group, size) for (group, _), size in sizes.items()) == [
        ("one place", 6),
        *[("outlier", size) for size in (1, 20, 20)],
        *[("two places", 4)] * 2,
    ]


def test_skewed_join_matches_left_join_with_or_without_broadcast(
    spark, skewed, any_plan
):
    lookup = create_local_dataframe(
        spark, [("hot", 1), ("key 7", 2), ("unused", 3)], "key string, fact long"
    )
    joined = join_skewed(skewed, lookup, "key", "time", fact_count=3)
    assert_same_rows(
        collect_tuples(joined), collect_tuples(skewed.join(lookup, "key", "left"))
    )


def test_box_join_distributes_hot_cell_across_partitions(spark):
    probes = spark.range(10_000).withColumn(
        "cell", F.greatest(F.col("id") - 9_989, F.lit(0))
    )
    boxes = (
        spark.range(200)
        .select(F.col("id") % 2, "id", F.lit(100))
        .toDF("cell", "box", "fixes")
    )
    pairs = (
        join_boxes(probes.coalesce(1), boxes)
        .groupBy("cell", F.spark_partition_id())
        .count()
    )
    partition_sizes = [count for cell, _, count in collect_tuples(pairs) if cell == 0]
    assert (
        sum(partition_sizes) == 9_990 * 100
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
