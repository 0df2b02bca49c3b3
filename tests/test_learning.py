"""Tests that validate fitted models against exact solutions and held-out data."""

import itertools
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as slow
from tests.made_up import migrant
from tests.support import assert_same_rows, at, clean, fix_row, records, collect_tuples
from trackflow.plans.learning import clusters, curves, oddities, taxa
from trackflow.session import create_local_dataframe


@pytest.fixture(scope="module")
def fixes(data_dir):
    return slow.read_fixes(data_dir)


@pytest.fixture(scope="module")
def daily_latitudes(fixes):
    identified_fixes = [f for f in fixes if f.name is not None]
    return slow.medians_by_key(
        identified_fixes, lambda f: (f.species, f.name, f.time.date())
    )


def sum_squared_deviations(values) -> float:
    values = np.asarray(values)
    return float(((values - values.mean(axis=0)) ** 2).sum()) if len(values) else 0.0


def test_seasonal_curves_match_least_squares_fit(spark, data_dir, daily_latitudes):
    def build_design_matrix(days):
        angles = 2 * np.pi * np.outer(days, [1, 2, 3]) / 365.25
        return np.column_stack([np.ones(len(days)), np.sin(angles), np.cos(angles)])

    expected = []
    for species, keys in slow.group(daily_latitudes, lambda key: key[0]).items():
        days = [key[2].timetuple().tm_yday for key in keys]
        lats = [daily_latitudes[key] for key in keys]
        if len(set(days)) >= 180:
            coefficients, (squared_error,), *_ = np.linalg.lstsq(
                build_design_matrix(days), lats
            )
            rmse = np.sqrt(squared_error / len(days))
            curve = enumerate(
                build_design_matrix(range(1, 367)) @ coefficients, start=1
            )
            expected += [
                (species, day, days.count(day), lat, rmse) for day, lat in curve
            ]
    assert_same_rows(
        collect_tuples(curves.seasonal_corridor_model(spark, data_dir)), expected
    )


def test_forecast_outperforms_persistence_baseline_on_held_out_data(
    spark, data_dir, daily_latitudes
):
    rows = collect_tuples(curves.position_forecast(spark, data_dir))
    expected = [
        (species, name, day, lat, daily_latitudes[species, name, day + timedelta(7)])
        for (species, name, day), lat in daily_latitudes.items()
        if day >= date(2024, 7, 1)
        and (species, name, day + timedelta(7)) in daily_latitudes
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    origin, actual, predicted = np.array([row[3:] for row in rows]).T
    assert np.linalg.norm(actual - predicted) <= 0.8 * np.linalg.norm(actual - origin)


def test_forecast_avoids_data_leakage_and_handles_unseen_species(spark):
    def collect_forecasts(rows):
        forecast_df = curves.backtest_forecast(clean(spark, rows), date(2024, 1, 1))
        before_cutoff_df = forecast_df.filter(F.col("origin_date") < date(2024, 4, 1))
        return sorted(
            collect_tuples(
                before_cutoff_df,
                "species",
                "origin_date",
                "origin_lat",
                "predicted_lat",
            )
        )

    rows = migrant("old", range(500)) + migrant("new", range(400, 500), species="kite")
    perturbed_rows = [
        (*r[:3], r[3] - 25, *r[4:]) if r[2] >= at("2024-04-01") else r for r in rows
    ]
    forecasts = collect_forecasts(rows)
    assert forecasts == collect_forecasts(perturbed_rows[::-1])
    assert all(row[2] == row[3] for row in forecasts if row[0] == "kite")


def test_route_clusters_have_near_optimal_sse(spark, awkward_dir, any_plan):
    fixes, offsets = slow.read_fixes(awkward_dir), {}
    corridors = [slow.corridor(fixes, "crane", axis) for axis in ("lat", "lon")]
    for animal, track in slow.group_tracks(
        f for f in fixes if f.species == "crane"
    ).items():
        track_medians = [
            slow.medians_by_key(track, axis=axis) for axis in ("lat", "lon")
        ]
        if len(track_medians[0]) >= 10:
            offsets[animal] = [
                np.median([a[d] - b[d] for d in a])
                for a, b in zip(track_medians, corridors)
            ]

    rows = collect_tuples(clusters.route_clusters(spark, awkward_dir))
    assert_same_rows(
        [row[:4] for row in rows], [(*key, *value) for key, value in offsets.items()]
    )
    rows_by_cluster = slow.group(rows, lambda row: row[4])
    assert sorted(rows_by_cluster) == [1, 2, 3]
    for cluster in rows_by_cluster.values():
        assert np.mean([row[2:4] for row in cluster], axis=0) == pytest.approx(
            cluster[0][5:]
        )

    points = np.array(list(offsets.values()))
    labels = np.array(list(itertools.product([0], *[range(3)] * (len(points) - 1))))
    explained_sum_squares = sum(
        (((labels == c) @ points) ** 2).sum(axis=1)
        / np.maximum(1, (labels == c).sum(axis=1))
        for c in range(3)
    )
    actual_sse = sum(
        sum_squared_deviations([row[2:4] for row in cluster])
        for cluster in rows_by_cluster.values()
    )
    assert actual_sse <= 1.01 * ((points**2).sum() - explained_sum_squares.max())


def test_speed_thresholds_have_near_optimal_sse(spark, data_dir, fixes):
    rows = collect_tuples(clusters.movement_states(spark, data_dir))
    fixes_with_speed = [f for f in fixes if f.name is not None and f.speed is not None]
    assert sorted(row[:4] for row in rows) == sorted(
        (*f[:3], f.speed) for f in fixes_with_speed
    )
    assert all(
        (state == "travel") == (speed > threshold)
        for *_, speed, threshold, state in rows
    )
    for species_rows in slow.group(rows, lambda row: row[0]).values():
        speeds = np.array([row[3] for row in species_rows])
        sse_by_threshold = {
            threshold: sum_squared_deviations(np.log1p(speeds[speeds > threshold]))
            + sum_squared_deviations(np.log1p(speeds[speeds <= threshold]))
            for threshold in set(speeds)
        }
        assert sse_by_threshold[species_rows[0][4]] <= 1.001 * min(
            sse_by_threshold.values()
        )


def test_speed_threshold_requires_two_distinct_speeds_per_species(spark):
    speeds = {"one": [3.0, 3.0, None, float("nan"), -1.0], "two": [3.0, 3.0000001, 3.0]}
    rows = [
        fix_row("a", at(hours=n), 1, 1, s, v)
        for s in speeds
        for n, v in enumerate(speeds[s])
    ]
    labelled_df = clusters.label_movement(clean(spark, rows))
    assert sorted(
        collect_tuples(labelled_df, "species", "speed_cut", "movement_state")
    ) == [
        *[("one", None, "local")] * 2,
        *[("two", 3.0, "local")] * 2,
        ("two", 3.0, "travel"),
    ]


def test_taxon_classifier_meets_minimum_held_out_accuracy(spark, data_root):
    rows = records(taxa.taxon_classifier(spark, str(data_root / "sf0.1")))
    test_rows = [row for row in rows if row["split_name"] == "test"]
    training_labels = {
        (row["species"], row["known_taxon"])
        for row in rows
        if row["split_name"] == "train"
    }
    assert {(row["species"], row["predicted_taxon"]) for row in rows} <= training_labels
    assert len(test_rows) >= 40
    assert (
        fmean(row["predicted_taxon"] == row["known_taxon"] for row in test_rows) >= 0.85
    )


def test_taxon_classifier_uses_only_training_labels(spark):
    rows = (
        migrant("west", range(0, 60, 5), east=175, taxon="western")
        + migrant("east", range(1, 60, 5), east=-170, taxon="eastern")
        + migrant("mislabelled", range(3, 60, 5), east=176, taxon="other")
        + migrant("unseen months", range(200, 260, 5), east=175)
        + migrant("too short", range(9), taxon="short")
        + migrant("no teacher", range(3, 60, 5), species="kite", taxon="milvus")
    )
    predictions_df = taxa.classify_taxa(clean(spark, rows))
    assert sorted(collect_tuples(predictions_df.drop("species"))) == [
        ("east", "train", "eastern", "eastern"),
        ("mislabelled", "test", "other", "western"),
        ("unseen months", "unlabelled", None, "eastern"),
        ("west", "train", "western", "western"),
    ]


def test_detects_injected_anomalies_and_reports_main_cause(spark):
    days = range(0, 365, 2)
    rows = migrant("northern", days, north=8) + migrant("eastern", days, east=15)
    rows += migrant("early", days, early=35) + migrant(
        "alone", days, species="kite", north=20
    )
    for n in range(25):
        rows += migrant(str(n), days, north=n % 5 / 5, east=n % 7 / 5, early=n % 6)
    rows += migrant("brief", range(10), north=30)
    scores_df = oddities.score_trait_anomalies(
        clean(spark, rows + migrant(None, days, north=-30))
    )
    assert scores_df.count() == 30
    assert collect_tuples(
        scores_df.filter("anomaly_score IS NULL"), "individual_id"
    ) == [("brief",)]
    assert dict(
        collect_tuples(scores_df.filter("is_anomaly"), "individual_id", "main_cause")
    ) == {
        "northern": "north_offset_deg",
        "eastern": "east_offset_deg",
        "early": "days_ahead",
    }


def test_only_tracks_outside_both_flyways_are_anomalous(spark):
    days = range(0, 365, 7)
    rows = migrant("between", days, east=6) + migrant("beyond", days, east=19)
    for n in range(30):
        rows += migrant(
            str(n), days, north=n % 5 / 5, east=12 * (n % 3 == 0) + n % 7 / 10
        )
    scores_df = oddities.score_trait_anomalies(clean(spark, rows))
    assert dict(
        collect_tuples(scores_df.filter("is_anomaly"), "individual_id", "main_cause")
    ) == {
        "between": "east_offset_deg",
        "beyond": "east_offset_deg",
    }
    flyway_counts_df = scores_df.filter("NOT is_anomaly").groupBy("flyway_no").count()
    assert dict(collect_tuples(flyway_counts_df)) == {1: 20, 2: 10}


def test_detects_minor_flyway_near_dominant_flyway(spark):
    offsets = [*np.linspace(-1.4, 1.4, 100), *np.linspace(-4.4, -3.6, 20), 15.0]
    rows = [("crane", offset) for offset in offsets]
    animals_df = create_local_dataframe(
        spark, rows, "species string, east_offset_deg double"
    )
    assert collect_tuples(oddities.detect_flyways(animals_df)) == [
        ("crane", pytest.approx([-4, 0], abs=0.1))
    ]
