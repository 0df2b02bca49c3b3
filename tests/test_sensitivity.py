"""Tests for detection of injected anomalies, against brute-force scoring of perturbed tracks."""

from datetime import timedelta
from statistics import fmean

from tests import brute_force
from tests.support import assert_same_rows, collect_tuples
from trackflow.plans.corridor.sensitivity import planted_stray_recall


def perturbed_tracks(track) -> dict[str, list[float]]:
    def delayed_sort_key(fix):
        return (fix.time + timedelta(hours=1440)).timetuple().tm_yday, fix.time

    latitudes = brute_force.folded(track)
    return {
        "none": latitudes,
        "north": [lat + 10 for lat in latitudes],
        "south": [lat - 10 for lat in latitudes],
        "late": [fix.lat for fix in sorted(track, key=delayed_sort_key)],
        "resident": [track[0].lat] * len(track),
    }


def test_detection_rates_match_brute_force(spark, awkward_dir, any_plan):
    fixes = brute_force.read_fixes(awkward_dir)
    baseline = brute_force.verdicts(brute_force.corridor_scores(fixes))
    scored = []
    for animal, track in brute_force.group_tracks(fixes, 10).items():
        corridor = list(brute_force.corridor(fixes, animal[0]).values())
        _, threshold, was_flagged = baseline[animal]
        for kind, perturbed in perturbed_tracks(track).items():
            distance = brute_force.warp(perturbed, corridor, 30)[0]
            is_flagged = distance > threshold * (1 + 1e-12)
            scored.append(
                (animal[0], kind, threshold, distance, is_flagged, was_flagged)
            )

    expected = []
    for (species, kind, threshold), rows in brute_force.group(
        scored, lambda row: row[:3]
    ).items():
        mean = fmean(row[3] for row in rows)
        flagged = sum(row[4] for row in rows)
        newly_flagged = sum(row[4] and not row[5] for row in rows)
        rate = flagged / len(rows)
        expected.append(
            (species, kind, len(rows), mean, threshold, flagged, rate, newly_flagged)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_tuples(planted_stray_recall(spark, awkward_dir)), expected)


def test_empty_input_returns_no_rates(spark, empty_dir):
    assert planted_stray_recall(spark, empty_dir).isEmpty()
