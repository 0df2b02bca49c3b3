"""Tests for the dashboard datasets and approximate aggregations that SQL cannot verify exactly."""

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force as slow
from tests.support import at, clean, fix_row, settings, collect_tuples
from trackflow.keys import FIX_KEY
from trackflow.plans.dashboard import overview, paths
from trackflow.plans.movement.travel import approx_speed_quantiles
from trackflow.session import GROUP_ROWS
from trackflow.sources.dataset import load


@pytest.fixture(scope="module")
def fixes(data_dir):
    return slow.read_fixes(data_dir)


def test_extract_has_exact_sample_sizes_and_proportional_strata(spark, data_dir, fixes):
    samples = slow.group(
        collect_tuples(overview.dashboard_extract(spark, data_dir)),
        lambda r: (r[0], r[5]),
    )
    for species, species_fixes in slow.group(fixes, lambda f: f.species).items():
        rows = {(f.name, f.time, f.lat, f.lon, species) for f in species_fixes}
        assert {row[1:] for row in samples[200_000, species]} == rows
        preview = [row[1:] for row in samples[500, species]]
        assert len(preview) == len(set(preview) & rows) == min(500, len(rows))

        for stratum in (lambda row: row[0], lambda row: f"{row[1]:%Y-%m}"):
            counts = Counter(map(stratum, preview))
            for key, size in Counter(map(stratum, rows)).items():
                expected_count = size * len(preview) / len(rows)
                assert (
                    abs(counts[key] - expected_count)
                    <= 5 * math.sqrt(expected_count) + 5
                )


def test_extract_depends_on_seed_but_not_partitioning(spark, awkward_dir, split_plans):
    fixes_df = load(spark, awkward_dir, "silver_fixes")
    baseline, repartitioned, reseeded = (
        set(collect_tuples(overview.map_extract(df, [40], seed)))
        for df, seed in [(fixes_df, 42), (fixes_df.repartition(7), 42), (fixes_df, 43)]
    )
    assert baseline == repartitioned != reseeded


def test_explicit_ids_override_default_selection(spark):
    rows = [
        fix_row(name, at(hours=-n), n)
        for n, name in enumerate(["b", "a", "c", "b", None])
    ]
    selected_df = paths.select_points(clean(spark, rows), ids=["c", "b", "absent"])
    assert sorted(
        collect_tuples(selected_df, "point_no", "individual_id", "selection_no")
    ) == [
        (1, "b", 2),
        (2, "c", 1),
        (3, "b", 2),
    ]


def test_simplified_paths_match_reference_douglas_peucker(spark, awkward_dir):
    expected = [
        f[:5]
        for track in slow.group_tracks(slow.read_fixes(awkward_dir)).values()
        for f in slow.douglas_peucker(track, 0.1)
    ]
    assert sorted(collect_tuples(paths.simplified_paths(spark, awkward_dir))) == sorted(
        expected
    )


def test_long_straight_track_simplifies_to_endpoints(spark):
    step, name = F.col("id"), F.lit("a")
    columns = name, name, F.timestamp_seconds(step), step / 1e4, step / 1e5
    track_df = spark.range(600_000).select(*columns)
    simplified_df = paths.simplify_tracks(
        track_df.toDF(*FIX_KEY, "location_lat", "location_long")
    )
    assert sorted(collect_tuples(simplified_df, "lat")) == [(0,), (59.9999,)]


def test_simplification_is_independent_of_group_row_limit(spark, data_dir, fixes):
    with settings(spark, {GROUP_ROWS.setting: 700}):
        simplified = sorted(collect_tuples(paths.simplified_paths(spark, data_dir)))
    assert simplified == sorted(collect_tuples(paths.simplified_paths(spark, data_dir)))
    retained_keys = {row[:3] for row in simplified}
    assert len(retained_keys) < len(fixes) / 4
    for track in slow.group_tracks(fixes).values():
        vertex_indices = [n for n, f in enumerate(track) if f[:3] in retained_keys]
        assert (vertex_indices[0], vertex_indices[-1]) == (0, len(track) - 1)
        for a, b in pairwise(vertex_indices):
            assert all(
                slow.segment_distance(f, track[a], track[b]) <= 0.1 for f in track[a:b]
            )


def test_approx_animal_counts_are_within_five_percent(spark, data_dir, fixes):
    fixes_by_group = {}
    for f in fixes:
        for species in (f.species, None):
            for period in (f"{f.time:%Y-%m}", f"{f.time:%Y}", "all"):
                fixes_by_group.setdefault((species, period), []).append(f)
    rows = collect_tuples(overview.approx_active_animals(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(fixes_by_group.keys())
    for species, period, fix_count, estimate in rows:
        exact_count = len(slow.group_tracks(fixes_by_group[species, period]))
        assert fix_count == len(fixes_by_group[species, period])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_month_with_only_null_ids_has_zero_animal_estimate(spark):
    merged_df = overview.merge_sketches(
        overview.build_monthly_sketches(clean(spark, [fix_row(None, at(), 1)]))
    )
    assert collect_tuples(merged_df, "fix_count", "animal_estimate") == [(1, 0)] * 6


def test_speed_quantiles_are_within_rank_error(spark, data_dir, fixes):
    speeds = {}
    for track in slow.group_tracks(fixes).values():
        for a, b in pairwise(track):
            hours = (b.time - a.time).total_seconds() / 3600
            speed = math.hypot(b.lat - a.lat, b.lon - a.lon) / hours
            speeds.setdefault((b.species, b.time.month), []).append(speed)
    rows = collect_tuples(approx_speed_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in speeds.items()
    }
    for row in rows:
        for estimate, q in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert slow.is_near_quantile(estimate, speeds[row[:2]], q, rank_error=0.002)
