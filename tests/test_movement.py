"""Tests for stationary tags, legs and migration strategies on synthetic tracks with known results."""

import pytest

from tests.made_up import migrant
from tests.support import at, clean, fix_row, collect_tuples
from trackflow.plans.movement.health import find_stationary_tags
from trackflow.plans.movement.journeys import classify_years, find_legs

KM_PER_DEGREE = 111.194927


def resting(individual_id, days, lat, lon=10.0):
    return [
        fix_row(individual_id, at("2023-01-01", days=day), lat + day % 3 / 1e4, lon)
        for day in days
    ]


def test_flags_only_tags_stationary_through_end_of_track(spark):
    rows = migrant("alive", range(120)) + resting(None, range(60), 5)
    rows += migrant("shed", range(100)) + resting("shed", range(100, 114), 44)
    rows += migrant("too recent", range(100)) + resting(
        "too recent", range(100, 113), 44
    )
    rows += resting("left its nest", range(60), 44) + migrant(
        "left its nest", range(60, 70)
    )
    rows += resting("bad fixes", [*range(20), *range(21, 30)], 7)
    rows += resting("bad fixes", [20, 30], 9)
    stationary_df = find_stationary_tags(clean(spark, rows))
    assert sorted(
        collect_tuples(
            stationary_df, "individual_id", "still_since", "still_days", "days_seen"
        )
    ) == [
        ("bad fixes", at("2023-01-01").date(), 30, 29),
        ("shed", at("2023-01-01", days=100).date(), 14, 14),
    ]


def test_legs_connect_stays_using_shortest_path_across_antimeridian(spark):
    stays = [(0, 10.0, 179.0), (8, 0.0, 179.0), (14, 0.0, -179.0), (20, 0.7, -179.0)]
    rows = [
        fix_row("a", at(days=start_day + day), *coords)
        for start_day, *coords in stays
        for day in range(4)
    ]
    legs_df = find_legs(clean(spark, rows)).orderBy("left_on")
    assert collect_tuples(
        legs_df, "travel_days", "distance_km", "km_per_day", "bearing_deg"
    ) == [
        pytest.approx((5, 10 * KM_PER_DEGREE, 2 * KM_PER_DEGREE, 180)),
        pytest.approx((3, 2 * KM_PER_DEGREE, 2 * KM_PER_DEGREE / 3, 90)),
        pytest.approx((3, 0.7 * KM_PER_DEGREE, 0.7 * KM_PER_DEGREE / 3, 0)),
    ]
    assert collect_tuples(legs_df, "is_journey") == [(True,), (True,), (False,)]


def test_classifies_all_migration_strategies(spark):
    january = range(5)
    july = range(185, 190)
    next_january = range(365, 370)
    rows = resting("resident", [*january, *july], 30) + migrant("winter only", january)
    rows += migrant("migrant", range(0, 400, 5)) + migrant("outbound", range(0, 300, 5))
    rows += migrant("disperser", range(0, 300, 5)) + resting(
        "disperser", next_january, 55
    )
    strategies_df = classify_years(clean(spark, rows))
    assert sorted(
        collect_tuples(strategies_df, "individual_id", "strategy", "track_year")
    ) == [
        (name, name, 2023) for name in ("disperser", "migrant", "outbound", "resident")
    ]
