"""Compare every query that can be expressed in plain SQL with its DuckDB reference query."""

import pytest

from tests.support import assert_matches_reference_sql, assert_same_rows
from trackflow.plans.bronze import checked_append, ingest, inventory, responses
from trackflow.plans.corridor import offsets, scores, template
from trackflow.plans.dashboard import overview, paths, publish
from trackflow.plans.gold import build, incremental, models, quality
from trackflow.plans.movement import health, journeys, seasons, travel
from trackflow.plans.places import encounters, sites
from trackflow.plans.runs import alerts, changes, scoring, weekly
from trackflow.plans.silver import (
    audit,
    cleaning,
    latency,
    merge,
    publishing,
    refresh,
    table,
)
from trackflow.streaming import positions, tracks
from trackflow.streaming.cleaning import stream_bronze_to_silver
from trackflow.streaming.quality import stream_feed_quality

FULL_REFERENCE_QUERIES = [
    responses.fetch_plan,
    ingest.ingest_api_sources,
    ingest.ingest_csv_exports,
    inventory.latest_landing,
    inventory.bronze_records,
    inventory.bronze_schema_drift,
    checked_append.schema_checked_append,
    cleaning.clean_fixes,
    audit.cleaning_audit,
    audit.duplicate_conflicts,
    audit.landing_changes,
    refresh.silver_refresh,
    table.silver_replace_species,
    table.silver_version_diff,
    merge.silver_upsert,
    publishing.silver_publish,
    latency.feed_latency,
    models.sightings,
    models.movements,
    models.weekly_report,
    incremental.weekly_report_incremental,
    quality.quality_gate,
    quality.unaccepted_species,
    build.gold_build,
    template.corridor_template,
    template.corridor_year_shift,
    template.corridor_support,
    scores.dtw_scores,
    scores.corridor_anomalies,
    scores.score_histogram,
    offsets.weekly_corridor_offset,
    offsets.off_corridor_episodes,
    alerts.run_history_trend,
    changes.anomaly_changes,
    weekly.weekly_refresh,
    weekly.weekly_refresh_resume,
    overview.dataset_summary,
    overview.density_grid,
    publish.dashboard_publish,
    paths.individuals,
    paths.default_selection,
    paths.track_paths,
    health.animal_directory,
    health.tracking_gaps,
    health.position_spikes,
    health.dropped_tags,
    travel.daily_travel,
    travel.resampled_tracks,
    seasons.stopovers,
    seasons.migration_timing,
    journeys.migration_legs,
    journeys.migration_strategies,
    encounters.close_encounters,
    encounters.travel_groups,
    sites.gathering_sites,
    stream_bronze_to_silver,
    stream_feed_quality,
    positions.stream_last_position,
    positions.stream_corridor_alerts,
    tracks.stream_movements,
    tracks.stream_weekly_positions,
    tracks.stream_tracking_sessions,
]
# Query -> (reference SQL name, nondeterministic or free-text columns to ignore).
PARTIAL_REFERENCE_QUERIES = {
    ingest.bronze_ingest: ("landing_outcomes", ["landing_path"]),
    scoring.corridor_scoring_run: ("scoring_metrics", ["run_id", "start_time"]),
    alerts.anomaly_alert: ("latest_verdicts", ["message"]),
}

parametrize_queries = pytest.mark.parametrize(
    "query", [*FULL_REFERENCE_QUERIES, *PARTIAL_REFERENCE_QUERIES]
)


def check(spark, dataset_dir, query):
    reference_name, ignored_columns = PARTIAL_REFERENCE_QUERIES.get(
        query, (query.__name__, [])
    )
    assert_matches_reference_sql(
        query(spark, dataset_dir).drop(*ignored_columns), dataset_dir, reference_name
    )


@parametrize_queries
def test_matches_reference_on_sample_dataset(spark, data_dir, query):
    check(spark, data_dir, query)


@parametrize_queries
def test_matches_reference_on_edge_cases_with_large_groups_split(
    spark, awkward_dir, split_plans, query
):
    check(spark, awkward_dir, query)


@parametrize_queries
def test_matches_reference_on_empty_tables(spark, empty_dir, query):
    check(spark, empty_dir, query)


@pytest.mark.parametrize(
    "other", [[], [("a", 1.00001)], [("a", None)], [("a", 1.0)] * 2]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
