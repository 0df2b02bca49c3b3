"""Tests for the corridor scoring variants, compared with brute-force reference implementations."""

import math
from datetime import timedelta
from statistics import fmean, median, pstdev

import pytest

from tests import brute_force as slow
from tests.made_up import migrant
from tests.support import assert_same_rows, at, clean, records, collect_tuples
from trackflow.plans.corridor import (
    periods,
    routes,
    scores,
    similarity,
    template,
    unbiased,
)
from trackflow.plans.runs.scoring import dtw_parameter_sweep
from trackflow.session import create_local_dataframe


@pytest.fixture(scope="module")
def fixes(awkward_dir):
    return slow.read_fixes(awkward_dir)


def flag_distances(spark, distances):
    rows = [("crane", f"c{n}", float(distance)) for n, distance in enumerate(distances)]
    distances_df = create_local_dataframe(
        spark, rows, "species string, individual_id string, dtw_distance double"
    )
    return scores.flag_anomalies(distances_df.repartition(3), ["species"], 2.0)


@pytest.mark.parametrize(
    ("distances", "threshold", "flagged"),
    [
        ([0, 0, 0, 0, 10], 10, 0),
        ([0.1, 0.1, 0.1, 0.1, 0.7], 0.7, 0),
        ([0, 0, 0, 0, 0, 12], 10.944272, 1),
        ([0.1] * 7, 0.1, 0),
    ],
)
def test_only_distances_strictly_above_the_threshold_are_flagged(
    spark, distances, threshold, flagged
):
    rows = records(scores.rank_animals(flag_distances(spark, distances)))
    assert rows[0]["anomaly_threshold"] == pytest.approx(threshold)
    assert sum(row["is_anomaly"] for row in rows) == flagged
    assert (rows[0]["z_score"] is None) == (len(set(distances)) == 1)


def test_equal_distances_fall_in_the_middle_bin_of_a_widened_range(spark):
    bins = sorted(
        collect_tuples(
            scores.build_distance_histogram(flag_distances(spark, [0.3] * 4)).drop(
                "species"
            )
        )
    )
    assert [row[3] for row in bins] == [0] * 10 + [4] + [0] * 9
    assert (bins[0][1], bins[-1][2]) == pytest.approx((-0.2, 0.8))


def test_zero_dtw_window_is_rejected():
    with pytest.raises(ValueError):
        scores.Scoring(window=0)


def test_weekly_scores(spark, awkward_dir, fixes, any_plan):
    def get_week_start(fix):
        return at(str(fix.time.date()), days=-fix.time.weekday())

    distances, fix_counts = {}, {}
    for animal, track in slow.group_tracks(fixes).items():
        corridor = slow.corridor(fixes, animal[0])
        for week_start, week_fixes in slow.group(track, get_week_start).items():
            days = [
                (week_start + timedelta(days=n)).timetuple().tm_yday for n in range(7)
            ]
            if len(week_fixes) >= 10:
                corridor_lats = [corridor[day] for day in days if day in corridor]
                distances[*animal, week_start] = slow.warp(
                    [f.lat for f in week_fixes], corridor_lats
                )[0]
                fix_counts[*animal, week_start] = len(week_fixes)
    anomaly_results = slow.verdicts(distances, lambda key: (key[0], key[2]))
    expected = [
        (*key, fix_counts[key], *result) for key, result in anomaly_results.items()
    ]
    assert expected
    assert_same_rows(
        collect_tuples(periods.weekly_dtw_scores(spark, awkward_dir)), expected
    )


def test_outlier_is_flagged_only_in_its_anomalous_week(spark):
    rows = [f for n in range(7) for f in migrant(str(n), range(1, 15), per_day=2)]
    rows += migrant("x", range(1, 8), per_day=2) + migrant(
        "x", range(8, 15), north=9, per_day=2
    )
    flagged_df = periods.score_weeks(clean(spark, rows)).filter(
        "is_anomaly AND dtw_distance > 5"
    )
    assert collect_tuples(flagged_df, "individual_id", "week_start") == [
        ("x", at("2023-01-09"))
    ]


def test_yearly_scores(spark, awkward_dir, fixes, any_plan):
    expected, flagged_years = [], {}
    for year, year_fixes in slow.group(fixes, lambda f: f.time.year).items():
        for animal, result in slow.verdicts(slow.corridor_scores(year_fixes)).items():
            flagged_years[animal] = flagged_years.get(animal, 0) + result[2]
            fix_count = len(slow.group_tracks(year_fixes)[animal])
            expected.append((*animal, year, fix_count, *result, flagged_years[animal]))
    assert max(flagged_years.values()) == 2
    assert_same_rows(
        collect_tuples(periods.yearly_dtw_anomalies(spark, awkward_dir)), expected
    )


def test_parameter_sweep(spark, awkward_dir, fixes, any_plan):
    expected = []
    for window in (1, 3, 10, 30):
        distances = slow.corridor_scores(fixes, window)
        for species, animals in slow.group(distances, lambda animal: animal[0]).items():
            values = [distances[animal] for animal in animals]
            animal_count, mean, stddev = len(values), fmean(values), pstdev(values)
            for k in (1.5, 2.0, 2.5, 3.0):
                anomaly_count = sum(value > mean + k * stddev for value in values)
                metrics = (
                    animal_count,
                    mean,
                    stddev,
                    mean + k * stddev,
                    anomaly_count,
                    anomaly_count / animal_count,
                )
                expected.append((species, window, k, *metrics))
    assert_same_rows(collect_tuples(dtw_parameter_sweep(spark, awkward_dir)), expected)


def test_leave_one_out(spark, awkward_dir, fixes, any_plan):
    expected = []
    for (species, name), track in slow.group_tracks(fixes, 10).items():
        corridor_lats = list(
            slow.corridor([f for f in fixes if f.name != name], species).values()
        )
        distance = (
            slow.warp(slow.folded(track), corridor_lats, 30)[0]
            if corridor_lats
            else None
        )
        expected.append((species, name, len(track), len(corridor_lats), distance))
    assert any(row[-1] is None for row in expected)
    assert_same_rows(
        collect_tuples(unbiased.leave_one_out_scores(spark, awkward_dir)), expected
    )


def test_iterative_scoring_detects_masked_outlier(spark, awkward_dir, fixes):
    expected = {}
    for remaining in slow.group(fixes, lambda f: f.species).values():
        for iteration in range(1, 6):
            anomaly_results = slow.verdicts(slow.corridor_scores(remaining))
            expected |= {
                animal: (iteration, *result)
                for animal, result in anomaly_results.items()
            }
            flagged = {
                name for (_, name), result in anomaly_results.items() if result[2]
            }
            remaining = [f for f in remaining if f.name not in flagged]
            if not flagged:
                break
    assert expected["crane", "mild stray"][0] > 1 and expected["crane", "mild stray"][3]
    actual = collect_tuples(unbiased.robust_corridor_anomalies(spark, awkward_dir))
    assert_same_rows(actual, [(*animal, *rest) for animal, rest in expected.items()])


def daily_routes(fixes, axis="lat"):
    all_routes = {
        animal: slow.medians_by_key(track, axis=axis)
        for animal, track in slow.group_tracks(fixes).items()
    }
    return {animal: route for animal, route in all_routes.items() if len(route) >= 10}


def test_route_scores_wrap_longitude_at_the_antimeridian(spark, awkward_dir, fixes):
    def squared_distance(a, b):
        return (a[0] - b[0]) ** 2 + math.remainder(a[1] - b[1], 360) ** 2

    expected = []
    longitudes = daily_routes(fixes, "lon")
    for animal, route in daily_routes(fixes).items():
        lat, lon = (slow.corridor(fixes, animal[0], axis) for axis in ("lat", "lon"))
        points = [(route[day], longitudes[animal][day]) for day in route]
        distance, _ = slow.warp(
            points, [(lat[day], lon[day]) for day in route], 30, squared_distance
        )
        expected.append(
            (*animal, len(points), distance, distance / math.sqrt(len(points)))
        )
    assert_same_rows(
        collect_tuples(routes.route_dtw_scores(spark, awkward_dir)), expected
    )


def test_alignment(spark, awkward_dir, fixes):
    expected = []
    for animal, route in daily_routes(fixes).items():
        days, corridor = list(route), slow.corridor(fixes, animal[0])
        _, path = slow.warp(list(route.values()), [corridor[day] for day in days], 30)
        for step, (i, j) in enumerate(path, start=1):
            route_day, corridor_day = days[i], days[j]
            expected.append(
                (
                    *animal,
                    step,
                    route_day,
                    corridor_day,
                    corridor_day - route_day,
                    route[route_day],
                    corridor[corridor_day],
                )
            )
    assert_same_rows(collect_tuples(routes.dtw_alignment(spark, awkward_dir)), expected)


def test_barycenter(spark, awkward_dir, fixes):
    def refine_barycenter(species_routes, corridor):
        cost, aligned = 0.0, []
        for route in species_routes:
            days = list(route)
            distance, path = slow.warp(
                list(route.values()), [corridor[d] for d in days], 30
            )
            cost += distance**2
            aligned += [(days[j], route[days[i]]) for i, j in path]
        by_day = slow.group(aligned, lambda pair: pair[0])
        return cost, {
            day: fmean(lat for _, lat in pairs) for day, pairs in by_day.items()
        }

    expected, all_routes = [], daily_routes(fixes)
    for species, animals in slow.group(all_routes, lambda animal: animal[0]).items():
        species_routes = [all_routes[animal] for animal in animals]
        lats_by_day = {
            d: [r[d] for r in species_routes if d in r]
            for route in species_routes
            for d in route
        }
        corridors = [{day: median(lats) for day, lats in lats_by_day.items()}]
        costs = []
        for _ in range(6):
            cost, refined = refine_barycenter(species_routes, corridors[-1])
            corridors.append(refined)
            costs.append(cost)
        assert costs[5] <= costs[0] + 1e-9
        for day, lats in lats_by_day.items():
            initial_and_final = (
                corridors[0][day],
                corridors[5][day],
                costs[0],
                costs[5],
            )
            expected.append((species, day, len(lats), *initial_and_final))
    assert_same_rows(
        collect_tuples(routes.corridor_barycenter(spark, awkward_dir)), expected
    )


def exact_neighbours(profiles, animal):
    candidates = [
        other for other in profiles if other[0] == animal[0] and other != animal
    ]
    return sorted(
        (slow.warp(profiles[animal], profiles[other])[0], other[1])
        for other in candidates
    )


def test_nearest_neighbours_of_top_outliers(spark, awkward_dir, fixes):
    expected = []
    distances = slow.corridor_scores(fixes)
    profiles = slow.weekly_profiles(fixes)
    for animals in slow.group(distances, lambda animal: animal[0]).values():
        for animal in sorted(animals, key=lambda a: (-distances[a], a))[:10]:
            nearest = enumerate(exact_neighbours(profiles, animal)[:5], start=1)
            expected += [
                (*animal, rank, name, distance) for rank, (distance, name) in nearest
            ]
    assert_same_rows(
        collect_tuples(similarity.similar_tracks(spark, awkward_dir)), expected
    )


def test_approximate_neighbours_are_exact_for_small_populations(
    spark, awkward_dir, fixes
):
    profiles = slow.weekly_profiles(fixes)
    expected = [
        (*animal, rank, name, distance)
        for animal in profiles
        for rank, (distance, name) in enumerate(
            exact_neighbours(profiles, animal)[:5], start=1
        )
    ]
    assert_same_rows(
        collect_tuples(similarity.approx_similar_tracks(spark, awkward_dir)), expected
    )


def test_approximate_neighbours_are_within_tolerance_for_large_populations(spark):
    rows = []
    for n in range(1_000):
        days = range(n * 7 % 130, 360, 17 + n % 6)
        rows += migrant(f"a{n}", days, north=n * 37 % 101 / 10, early=n * 11 % 30)
    profiles = slow.weekly_profiles([slow.Fix(*row[:6]) for row in rows])
    neighbours = collect_tuples(
        similarity.find_approximate_neighbours(clean(spark, rows))
    )
    neighbours_by_animal = slow.group(neighbours, lambda row: row[:2])
    assert all(
        sorted(row[2] for row in neighbours_by_animal[animal]) == [1, 2, 3, 4, 5]
        for animal in profiles
    )

    within_tolerance = []
    for animal in list(profiles)[::50]:
        ground_truth = exact_neighbours(profiles, animal)
        exact_distances = {name: distance for distance, name in ground_truth}
        assert all(
            row[4] == pytest.approx(exact_distances[row[3]])
            for row in neighbours_by_animal[animal]
        )
        within_tolerance += [
            row[4] <= 1.1 * ground_truth[4][0] for row in neighbours_by_animal[animal]
        ]
    assert fmean(within_tolerance) >= 0.95


def test_estimated_corridor_is_within_one_percent_rank_error(spark):
    rows = migrant("dense", [100, 101], per_day=6_000) + migrant(
        None, [5, 100], north=70
    )
    fixes_by_day = slow.group((slow.Fix(*row[:6]) for row in rows), lambda f: f.day)
    estimates = records(template.estimate_corridor(clean(spark, rows).repartition(5)))
    assert {row["day_of_year"]: row["fix_count"] for row in estimates} == {
        day: len(day_fixes) for day, day_fixes in fixes_by_day.items()
    }
    for row in estimates:
        for column, quantile in [
            ("lat", 0.5),
            ("lon", 0.5),
            ("lat_p10", 0.1),
            ("lat_p90", 0.9),
        ]:
            values = [getattr(f, column[:3]) for f in fixes_by_day[row["day_of_year"]]]
            assert slow.is_near_quantile(row[column], values, quantile, rank_error=0.01)
