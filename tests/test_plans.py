"""Tests for the physical plan properties jobs need to scale, and for scratch data locations."""

import re
import threading
import time
from types import SimpleNamespace

import pytest

from tests.support import settings
from trackflow.operators.joins import prepare_lookup
from trackflow.plans.corridor import (
    periods,
    routes,
    scores,
    similarity,
    template,
    unbiased,
)
from trackflow.plans.dashboard import overview, paths
from trackflow.plans.gold import models, quality
from trackflow.plans.learning import clusters, curves, oddities, taxa
from trackflow.plans.movement import health, travel
from trackflow.plans.places import encounters, ranges, sites
from trackflow.plans.runs import scoring
from trackflow.plans.silver import cleaning
from trackflow.session import (
    BROADCAST_BYTES,
    CHECKPOINT_SETTING,
    GROUP_ROWS,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)
from trackflow.sources.dataset import load


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_weekly_report_shuffles_once_and_reads_five_columns(spark, data_dir, plan_of):
    plan = plan_of(models.build_weekly_report(models.movements(spark, data_dir)))
    assert plan.count("Exchange") == 1
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        (lambda fixes: models.build_movements(models.stage_sightings(fixes)), 3),
        (scores.score_animals, 4),
        (unbiased.peel_anomalies, 1),
    ],
)
def test_split_plans_stay_within_scan_limit(spark, awkward_dir, job, most_scans):
    fixes = load(spark, awkward_dir, "silver_fixes")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with settings(spark, {GROUP_ROWS.setting: 24}):
        assert job(fixes.mapInArrow(count_rows, fixes.schema)).collect()
    assert 0 < rows_read.value <= most_scans * fixes.count()


def test_quality_checks_share_one_scan(spark, data_dir, plan_of):
    assert plan_of(quality.quality_gate(spark, data_dir)).count("FileScan") == 1


def test_landed_at_filter_is_pushed_down(spark, data_dir, plan_of):
    assert "GreaterThanOrEqual(landed_at" in plan_of(
        cleaning.clean_fixes(spark, data_dir)
    )


def test_individual_id_filter_is_pushed_down(spark, data_dir, plan_of):
    assert "In(individual_id" in plan_of(paths.default_selection(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_fixes,
        models.weekly_report,
        template.corridor_template,
        overview.dashboard_extract,
        paths.default_selection,
        health.animal_directory,
        encounters.close_encounters,
    ],
)
def test_relational_jobs_avoid_python_and_cross_joins(
    spark, data_dir, any_plan, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**4, False)])
def test_lookup_is_broadcast_only_below_threshold(spark, plan_of, limit, is_broadcast):
    conf = {BROADCAST_BYTES.setting: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(spark, conf):
        plan = plan_of(
            spark.range(10**6).join(prepare_lookup(spark.range(1_000)), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_concurrent_steps_overlap_and_finish_before_error_propagates(spark):
    barrier = threading.Barrier(2, timeout=60)
    results = []

    def failing_step():
        barrier.wait()
        raise OSError("made-up outage")

    def slow_step():
        barrier.wait()
        time.sleep(0.2)
        results.append(spark.range(3).count())

    with pytest.raises(OSError):
        run_concurrently(spark, failing_step, slow_step)
    assert results == [3]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "query",
    [
        periods.weekly_dtw_scores,
        periods.yearly_dtw_anomalies,
        routes.route_dtw_scores,
        routes.dtw_alignment,
        routes.corridor_barycenter,
        similarity.similar_tracks,
        similarity.approx_similar_tracks,
        template.approx_corridor_template,
        unbiased.leave_one_out_scores,
        unbiased.robust_corridor_anomalies,
        scoring.dtw_parameter_sweep,
        overview.dashboard_extract,
        overview.approx_active_animals,
        paths.simplified_paths,
        travel.approx_speed_quantiles,
        ranges.home_ranges,
        sites.flyway_hubs,
        clusters.route_clusters,
        clusters.movement_states,
        curves.seasonal_corridor_model,
        curves.position_forecast,
        oddities.learned_route_anomalies,
        taxa.taxon_classifier,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
