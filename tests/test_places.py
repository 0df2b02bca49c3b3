"""Tests for home ranges, flyway hubs and encounters against brute-force references."""

import math
from itertools import pairwise
from statistics import median

import numpy as np

from tests import brute_force as slow
from tests.support import assert_same_rows, at, clean, fix_row, collect_tuples
from trackflow.plans.places import encounters, ranges, sites


def test_home_ranges_match_brute_force(spark, awkward_dir, any_plan):
    expected = []
    for animal, track in slow.group_tracks(slow.read_fixes(awkward_dir)).items():
        for month, fixes in slow.group(
            track, lambda f: f.time.date().replace(day=1)
        ).items():
            if len(fixes) >= 10:
                centre = median(f.lat for f in fixes), median(f.lon for f in fixes)
                distances = {f: math.dist((f.lat, f.lon), centre) for f in fixes}
                inliers = sorted(fixes, key=distances.get)[
                    : len(fixes) - len(fixes) // 20
                ]
                area = slow.hull_area((f.lon, f.lat) for f in inliers)
                expected.append(
                    (*animal, month, len(fixes), *centre, distances[inliers[-1]], area)
                )
    assert_same_rows(collect_tuples(ranges.home_ranges(spark, awkward_dir)), expected)


def test_home_range_drops_later_fix_on_distance_tie(spark):
    points = [(4, 0), (0, 1), (0, -2), (0, 4)] + [(0, 0)] * 16
    rows = [fix_row("tie", at(hours=n), *point) for n, point in enumerate(points)]
    rows += [fix_row("still", at(hours=n), 5, 5) for n in range(10)]
    actual = ranges.compute_monthly_ranges(clean(spark, rows))
    assert sorted(
        collect_tuples(actual, "individual_id", "radius_deg", "area_sq_deg")
    ) == [
        ("still", 0, 0),
        ("tie", 4, 6),
    ]


def test_hub_scores_match_exact_pagerank(spark, awkward_dir):
    damping = 0.85
    valid_fixes = [
        f
        for f in slow.read_fixes(awkward_dir)
        if abs(f.lat) <= 90 and abs(f.lon) <= 180 and (f.lat, f.lon) != (0, 0)
    ]
    expected = []
    for species, fixes in slow.group(valid_fixes, lambda f: f.species).items():
        routes = [
            [(math.floor(f.lat), math.floor(f.lon)) for f in track]
            for track in slow.group_tracks(fixes).values()
        ]
        cells = sorted({cell for route in routes for cell in route})
        weights = np.zeros((len(cells), len(cells)))
        for route in routes:
            for src, dst in set(pairwise(route)):
                weights[cells.index(src), cells.index(dst)] += src != dst
        transitions = weights + (weights.sum(axis=1, keepdims=True) == 0)
        transitions /= transitions.sum(axis=1, keepdims=True)
        teleport = np.full(len(cells), 1 - damping) / len(cells)
        ranks = np.linalg.solve(np.eye(len(cells)) - damping * transitions.T, teleport)
        cell_stats = zip(cells, weights.sum(axis=0), weights.sum(axis=1), ranks)
        expected += [
            (species, *cell, int(i), int(o), math.log(r))
            for cell, i, o, r in cell_stats
        ]

    actual = collect_tuples(sites.flyway_hubs(spark, awkward_dir))
    assert_same_rows(
        [(*row[:-1], math.log(row[-1])) for row in actual], expected, tolerance=1e-4
    )


def test_encounters_at_thresholds_and_across_pole(spark):
    degrees_per_km = 180 / math.pi / 6371
    rows = [
        fix_row("a", at(), 10, 10),
        fix_row("in time", at(minutes=30), 10, 10),
        fix_row("too early", at(minutes=-30, microseconds=-1), 10, 10),
        fix_row("b", at(days=1), 20, 10),
        fix_row("near", at(days=1), 20 + 0.9999 * degrees_per_km, 10),
        fix_row("too far", at(days=1), 20 - 1.0001 * degrees_per_km, 10),
        fix_row("c", at(days=2), 89.998, 0),
        fix_row("over the pole", at(days=2), 89.998, 180),
    ]
    actual = encounters.summarize_encounters(clean(spark, rows))
    assert sorted(
        collect_tuples(actual, "individual_a", "individual_b", "contact_count")
    ) == [
        ("a", "in time", 1),
        ("b", "near", 1),
        ("c", "over the pole", 1),
    ]
