"""Boundary-value tests with hand-computed expected results."""

from datetime import date

import pytest

from tests.support import at, fix_row, table, collect_tuples, write_dataset
from trackflow.plans.corridor.offsets import off_corridor_episodes
from trackflow.plans.corridor.template import corridor_support
from trackflow.plans.movement.health import position_spikes, tracking_gaps
from trackflow.plans.movement.seasons import migration_timing, stopovers
from trackflow.plans.movement.travel import resampled_tracks
from trackflow.plans.places.encounters import travel_groups
from trackflow.plans.places.sites import gathering_sites
from trackflow.plans.runs.alerts import run_history_trend
from trackflow.plans.silver.audit import (
    audit_cleaning,
    duplicate_conflicts,
    landing_changes,
)
from trackflow.plans.silver.latency import measure_latency
from trackflow.plans.silver.table import clean_table, compare_versions
from trackflow.sources.tables import VersionedTable


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, fixes, *columns):
        data_dir = write_dataset(spark, tmp_path, silver_fixes=fixes)
        return sorted(collect_tuples(query(spark, data_dir), *columns))

    return run_query


def test_episode_requires_48_hours_and_offset_above_five_degrees(run):
    rows = [
        fix_row(f"usual {n}", at(days=day), 0) for n in range(7) for day in range(3)
    ]
    rows += [fix_row("exactly", at(hours=hours), 6) for hours in (0, 48)]
    rows += [
        fix_row("too brief", fix_time, -6)
        for fix_time in (at(), at(hours=48, microseconds=-1))
    ]
    rows += [fix_row("on the edge", at(hours=hours), 5) for hours in (0, 48)]
    actual = run(
        off_corridor_episodes,
        rows,
        "individual_id",
        "side",
        "peak_offset_deg",
        "is_open",
    )
    assert actual == [("exactly", "north", 6, True)]


def test_resampling_only_interpolates_gaps_up_to_50_hours(run):
    rows = [fix_row("exactly", at(), 0), fix_row("exactly", at(hours=50), 50)]
    rows += [
        fix_row("longer", at(), 0),
        fix_row("longer", at(hours=50, microseconds=1), 50),
    ]
    expected = [("exactly", pytest.approx(hours)) for hours in range(0, 50, 6)] + [
        ("longer", 0)
    ]
    assert run(resampled_tracks, rows, "individual_id", "lat") == expected


def test_gap_must_exceed_one_day_and_3_5_times_the_usual_interval(run):
    intervals = {
        "a day": (1, 24),
        "over a day": (1, 25),
        "usual": (10, 35),
        "unusual": (10, 36),
    }
    rows = [
        fix_row(name, at(hours=hours), 1)
        for name, (step, gap) in intervals.items()
        for hours in (0, step, 2 * step, 2 * step + gap)
    ]
    actual = run(tracking_gaps, rows, "individual_id", "gap_hours", "usual_hours")
    assert actual == [("over a day", 25, 1), ("unusual", 36, 10)]


def test_travel_group_link_requires_ten_contact_days(run):
    days = {"a": range(10), "b": range(20), "c": range(10, 29), "d": range(20, 29)}
    rows = [fix_row(name, at(days=day), 5) for name in days for day in days[name]]
    actual = run(
        travel_groups, rows, "individual_id", "group_id", "group_size", "link_count"
    )
    assert actual == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 1, 0),
    ]


def test_spike_requires_a_jump_over_100_km_and_a_return(run):
    tracks = {
        "spike": (1, 1.9, 1),
        "short": (1, 1.89, 1),
        "flight": (1, 3, 5),
        "off": (1, 91, 1),
    }
    rows = [
        fix_row(name, at(hours=n), lat)
        for name in tracks
        for n, lat in enumerate(tracks[name])
    ]
    actual = run(position_spikes, rows, "individual_id", "reason", "jump_km")
    assert actual == [
        ("off", "out_of_range", None),
        ("spike", "spike", pytest.approx(100.07543)),
    ]


def test_gap_over_three_days_splits_a_stay(run):
    lat_by_day = {0: 1, 1: 3, 4: 3.25, 8: 3.25, 10: 3.25, 11: 6, 12: 9, 14: 9, 15: 11}
    rows = [fix_row("a", at(days=day), lat) for day, lat in lat_by_day.items()]
    assert run(stopovers, rows, "arrival_date", "stay_days", "is_stopover") == [
        (date(2024, 1, 2), 4, False),
        (date(2024, 1, 9), 3, False),
        (date(2024, 1, 13), 3, True),
    ]


def test_diagonally_adjacent_cells_with_three_animals_merge_into_one_site(run):
    animal_counts = {(0.1, 0.1): 3, (0.3, 0.3): 3, (0.6, 0.6): 2, (0.8, 0.8): 3}
    rows = [
        fix_row(str(n), at(days=cell[0]), *cell)
        for cell in animal_counts
        for n in range(animal_counts[cell])
    ]
    actual = run(
        gathering_sites, rows, "site_row", "site_col", "cell_count", "fix_count"
    )
    assert actual == [(0, 0, 2, 6), (3, 3, 1, 3)]


def test_dropped_records_are_quarantined_with_first_matching_reason(spark, tmp_path):
    noon = "2024-01-01 12:00:00"
    time_lat_pairs = [("junk", None), (noon, None), (noon, 1.0), (noon, 2.0)]
    raw_rows = [
        (n, "crane", at(), 1, "a", *row, 1.0, *[None] * 3)
        for n, row in enumerate(time_lat_pairs)
    ]
    quarantine = VersionedTable(spark, str(tmp_path))
    audit_cleaning(table(spark, "raw_fixes", raw_rows), quarantine)
    actual = sorted(
        collect_tuples(quarantine.read(), "record_id", "time_text", "reason")
    )
    assert actual == [
        (0, "junk", "bad_time"),
        (1, noon, "no_position"),
        (3, noon, "duplicates"),
    ]


def test_compare_versions_counts_added_removed_and_changed_fixes(spark, tmp_path):
    silver_table = clean_table(spark, str(tmp_path))
    for track in ({0: 1, 40: 1, 80: 1}, {0: 1, 40: 2, 81: 1, 120: 1}):
        rows = [fix_row("a", at(days=day), lat) for day, lat in track.items()]
        silver_table.replace_partitions(table(spark, "silver_fixes", rows))
    assert collect_tuples(compare_versions(silver_table, 1, 2)) == [
        ("crane", "a", 3, 4, 2, 1, 1)
    ]


def write_raw_dataset(spark, folder, records) -> str:
    """Write raw fixes that share one fix time, given as (landed_at, name, lat, lon, speed) tuples."""
    rows = [
        (
            record_id,
            "crane",
            landed_at,
            1,
            name,
            "2023-05-01 12:00:00",
            lat,
            lon,
            speed,
            None,
            None,
        )
        for record_id, (landed_at, name, lat, lon, speed) in enumerate(records)
    ]
    return write_dataset(spark, folder, raw_fixes=rows)


def test_conflicting_duplicates_resolve_to_first_record_of_latest_landing(
    spark, tmp_path
):
    records = [(at(days=-1), "a", 50.0, 0.0, None), (at(), "a", 3.0, 4.0, None)]
    records += [(at(hours=1), "a", lat, 0.0, None) for lat in (0.0, 1.0, 1.0)]
    records += [(at(), "plain repeat", 1.0, 1.0, speed) for speed in "12"]
    conflicts_df = duplicate_conflicts(
        spark, write_raw_dataset(spark, tmp_path, records)
    )
    assert collect_tuples(conflicts_df.drop("species", "fix_time")) == [
        ("a", 4, 3, 2, 5)
    ]


def test_landing_changes_ignores_non_position_updates(spark, tmp_path):
    old_rows = [
        (at(), name, 1.0, 2.0, "1") for name in ("gone", "nudged", "faster", None)
    ]
    new_rows = [(at(days=7), name, 1.0, 2.0, "9") for name in ("fresh", "faster", None)]
    extra_rows = [
        (at(days=7), "nudged", 1.000001, 2.0, "1"),
        (at(days=-7), "ancient", 1.0, 2.0, "1"),
    ]
    changes_df = landing_changes(
        spark, write_raw_dataset(spark, tmp_path, old_rows + new_rows + extra_rows)
    )
    assert sorted(
        collect_tuples(changes_df, "individual_id", "change_kind", "old_lat", "new_lat")
    ) == [
        ("fresh", "added", None, 1),
        ("gone", "removed", 1, None),
        ("nudged", "moved", 1, 1.000001),
    ]


def test_alert_streak_resets_at_exactly_five_percent_and_ignores_failed_runs(
    spark, tmp_path
):
    rates = [0.1, None, 0.3, 0.05, 0.15, float("nan")]
    rows = [
        (
            str(n),
            "e",
            at(days=n),
            "FINISHED" if rate else "FAILED",
            *[None] * 5,
            rate,
            20,
            1,
        )
        for n, rate in enumerate(rates)
    ]
    trend_df = run_history_trend(
        spark, write_dataset(spark, tmp_path, scoring_runs=rows)
    )
    streaks, trailing_rates = zip(
        *collect_tuples(trend_df.orderBy("run_no"), "alert_streak", "trailing_rate")
    )
    assert streaks == (1, 2, 0, 1, 0)
    assert trailing_rates == pytest.approx((0.1, 0.2, 0.15, 0.15, 0.125))


def test_crossing_may_span_seven_days_and_end_on_the_midline(run):
    corridor = {0: 0, 1: 20, 7: 20, 8: 20}
    rows = [
        fix_row(None, at(days=d, hours=h), lat)
        for d, lat in corridor.items()
        for h in range(9)
    ]
    arrivals = {
        "midline": (1, 10),
        "short": (1, 9.99),
        "week": (7, 20),
        "silent": (8, 20),
    }
    for name, (day, lat) in arrivals.items():
        rows += [fix_row(name, at(), 0), fix_row(name, at(days=day), lat)]
    actual = run(
        migration_timing, rows, "individual_id", "direction", "midline_lat", "days_late"
    )
    assert actual == [("midline", "north", 10, -3), ("week", "north", 10, 3)]


def test_corridor_day_is_dominated_when_one_animal_has_over_half_the_fixes(run):
    fix_counts = {("a", 0): 2, ("b", 0): 2, ("a", 1): 1, ("b", 1): 3}
    rows = [
        fix_row(name, at(days=d, hours=h), 1)
        for (name, d), n in fix_counts.items()
        for h in range(n)
    ]
    actual = run(
        corridor_support, rows, "densest_id", "effective_tracks", "is_dominated"
    )
    assert actual == [("a", 2, False), ("b", pytest.approx(1.6), True)]


def test_latency_uses_first_delivery_and_exactly_one_week_is_not_late(spark):
    deliveries = [
        ("a", 2, 1),
        ("a", 500, 2),
        ("b", 168, 1),
        ("b", 500, 1),
        ("c", 169, 1),
    ]
    rows = [
        (delivery_id, at(hours=hours), *fix_row(name, at(), lat)[:6])
        for delivery_id, (name, hours, lat) in enumerate(deliveries)
    ]
    latency_df = measure_latency(table(spark, "fix_feed", rows))
    columns = "fix_count", "hours_p50", "hours_max", "over_a_week_late", "corrected"
    assert collect_tuples(latency_df, *columns) == [(3, 168, 169, 1, 1)]
