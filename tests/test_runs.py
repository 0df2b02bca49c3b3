"""Tests for the scoring stage, run log, weekly run and CLI."""

from datetime import date

import pytest

from tests import made_up
from tests.support import (
    assert_matches_reference_sql,
    at,
    records,
    collect_tuples,
    write_dataset,
)
from trackflow import cli
from trackflow.plans.bronze.ingest import Inputs
from trackflow.plans.corridor.scores import Scoring
from trackflow.plans.runs.alerts import anomaly_alert, evaluate_alerts, get_latest_runs
from trackflow.plans.runs.changes import compare_anomaly_flags
from trackflow.plans.runs.scoring import run_scoring, sweep_parameters
from trackflow.plans.runs.storage import Storage
from trackflow.plans.runs.weekly import (
    STAGES,
    OutdatedRunError,
    WeeklyRun,
    weekly_refresh,
    weekly_refresh_resume,
)
from trackflow.session import create_local_dataframe
from trackflow.sources.dataset import load
from trackflow.sources.folders import Folder
from trackflow.sources.run_log import RunLog


class SimulatedCrash(BaseException):
    """Simulated process crash. Extends BaseException so that retry logic cannot catch it."""


@pytest.fixture
def new_run(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    root = str(tmp_path)
    return lambda day=6: WeeklyRun(inputs, Storage(spark, root), date(2025, 4, day))


def test_runs_are_appended_to_log_with_attachments(spark, awkward_dir, tmp_path):
    fixes = load(spark, awkward_dir, "silver_fixes")
    log = RunLog(spark, str(tmp_path))
    assert evaluate_alerts(get_latest_runs(log.runs())).isEmpty()

    strict = run_scoring(fixes, log, start_time=at(days=1))
    lenient = run_scoring(fixes, log, Scoring(3, 9.0, 11), start_time=at())
    crane_runs = {
        row["run_id"]: row for row in records(log.runs().filter("species = 'crane'"))
    }
    assert (
        crane_runs[lenient]["dtw_window"],
        crane_runs[lenient]["anomaly_count"],
    ) == (3, 0)
    assert (
        crane_runs[lenient]["total_individuals"]
        < crane_runs[strict]["total_individuals"]
    )
    assert log.runs("another experiment").isEmpty()

    assert collect_tuples(log.attachment(strict, "anomalies"), "individual_id") == [
        ("far stray",)
    ]
    bins = collect_tuples(
        log.attachment(strict, "histogram").filter("species = 'crane'"), "animal_count"
    )
    assert (len(bins), sum(n for (n,) in bins)) == (
        20,
        crane_runs[strict]["total_individuals"],
    )
    alerts = evaluate_alerts(get_latest_runs(log.runs())).filter("verdict = 'alert'")
    assert collect_tuples(alerts, "run_id", "species") == [(strict, "crane")]


def test_parameter_sweep_logs_one_run_per_combination(spark, awkward_dir, tmp_path):
    log = RunLog(spark, str(tmp_path))
    sweep_parameters(load(spark, awkward_dir, "silver_fixes"), log, [2, 5], [1, 2.5])
    runs = set(
        collect_tuples(log.runs(), "run_id", "dtw_window", "anomaly_threshold_std")
    )
    assert len({run[0] for run in runs}) == len(runs) == 4


def test_alerts_report_anomaly_rate_and_are_empty_without_log(
    spark, awkward_dir, tmp_path
):
    messages = dict(
        collect_tuples(anomaly_alert(spark, awkward_dir), "experiment", "message")
    )
    assert messages["tie"] == "Alert: 5.1% of the animals (2) are off corridor"
    assert messages["boundary"] == "Healthy: 5.0% of the animals are off corridor"
    assert anomaly_alert(spark, str(tmp_path)).isEmpty()


def test_crash_after_each_stage_write_causes_no_data_loss_or_duplicates(
    awkward_dir, new_run, monkeypatch
):
    original_create_json = Folder.create_json
    crashed_markers = set()

    def crash_before_each_marker(folder, name, content):
        if name.startswith("finished-") and name not in crashed_markers:
            crashed_markers.add(name)
            raise SimulatedCrash
        original_create_json(folder, name, content)

    monkeypatch.setattr(Folder, "create_json", crash_before_each_marker)
    for _ in STAGES:
        with pytest.raises(SimulatedCrash):
            new_run().start()
    run = new_run()
    run.start()

    assert [run.finished_in(stage) for stage in STAGES] == [2, 3, 4, 5, 6, 7]
    assert_matches_reference_sql(run.species_summary(), awkward_dir, "weekly_refresh")
    verdicts = sorted(collect_tuples(run.verdicts.read(), "species", "verdict"))
    assert verdicts == [("crane", "healthy"), ("godwit", "alert")]
    assert run.storage.log.runs().count() == len(verdicts)


def test_failed_quality_check_blocks_scoring_for_all_species(spark, tmp_path):
    missing_id = (0, 1_000, "godwit", "2024-05-01 12:00:00,1,2,,1")
    tables = made_up.edge_case_tables() | {
        "export_lines": [*made_up.export_lines(), missing_id]
    }
    folder = write_dataset(spark, tmp_path, **tables)
    summary = weekly_refresh(spark, folder)
    assert set(collect_tuples(summary, "verdict", "total_individuals")) == {
        ("blocked", None)
    }
    assert_matches_reference_sql(summary, folder, "weekly_refresh")
    assert_matches_reference_sql(
        weekly_refresh_resume(spark, folder), folder, "weekly_refresh_resume"
    )


def test_failing_stage_is_retried_twice(new_run, monkeypatch):
    attempts = []

    def flaky_stage(run):
        attempts.append(run)
        if len(attempts) < 6:
            raise OSError("made-up outage")

    monkeypatch.setattr(WeeklyRun, "ingest_stage", flaky_stage)
    with pytest.raises(OSError):
        new_run().start("ingest")
    assert (len(attempts), new_run().finished_in("ingest")) == (3, None)
    for _ in range(2):
        new_run().start("ingest")
    assert (len(attempts), new_run().finished_in("ingest")) == (6, 2)


def test_next_weekly_run_overwrites_tables_and_appends_to_log(awkward_dir, new_run):
    for day in (6, 13):
        run = new_run(day)
        run.start()
    assert_matches_reference_sql(run.species_summary(), awkward_dir, "weekly_refresh")
    assert set(collect_tuples(run.storage.clean.read(), "ingest_date")) == {
        ("2025-04-13",)
    }
    assert set(collect_tuples(run.verdicts.read(), "run_id")) == {
        ("weekly-2025-04-13",)
    }
    assert run.storage.log.runs().select("run_id").distinct().count() == 2


def test_run_is_rejected_after_later_date_is_ingested(new_run):
    new_run(13).start("ingest")
    with pytest.raises(OutdatedRunError):
        new_run(6).start()
    assert not new_run(6).storage.clean.exists()


def test_cli_filters_dashboard_by_species_and_individuals(spark, awkward_dir, tmp_path):
    common_args = [
        "--root",
        str(tmp_path),
        "--table-format",
        "orc",
        "--database",
        "default",
    ]
    assert cli.main(["adopt", f"{awkward_dir}/silver_fixes.parquet", *common_args]) == 0
    assert (
        spark.table("clean_fixes").count()
        == load(spark, awkward_dir, "silver_fixes").count()
    )
    assert (
        cli.main(
            [
                "dashboard",
                "--species",
                "crane",
                "--individuals",
                "far stray",
                *common_args,
            ]
        )
        == 0
    )
    selected = set(
        collect_tuples(spark.table("map_opening_view"), "species", "individual_id")
    )
    assert selected == {("crane", "far stray")}
    assert set(collect_tuples(spark.table("map_paths"), "species")) == {("crane",)}


def test_cli_runs_stages_individually(spark, awkward_dir, tmp_path, capsys):
    root = ["--root", str(tmp_path)]
    data = ["--data", awkward_dir]
    for command in (
        ["ingest", *data],
        ["clean", *data],
        ["model", *data],
        ["score"],
        ["alert"],
    ):
        assert cli.main(command + root) == 0
    assert "Alert: 12.5% of the animals (1)" in capsys.readouterr().out
    assert (
        cli.main(["sql", "SELECT upper(max(species)) FROM weekly_report", *root]) == 0
    )
    assert "GODWIT" in capsys.readouterr().out

    # The feed contains a species that is not in the catalog.
    assert cli.main(["merge", *data, *root]) == 0
    assert cli.main(["weekly", *data, *root]) == cli.EXIT_BLOCKED
    assert (
        Storage(spark, str(tmp_path)).log.runs().select("run_id").distinct().count()
        == 1
    )


def test_cli_runs_streaming_jobs_and_queries(spark, awkward_dir, tmp_path, capsys):
    storage = Storage(spark, str(tmp_path / "store"))
    inbox = str(tmp_path / "inbox")
    common_args = ["--root", storage.root, "--data", awkward_dir]
    load(spark, awkward_dir, "fix_feed").write.parquet(inbox)
    for _ in range(3):
        assert (
            cli.main(["adopt", f"{awkward_dir}/silver_fixes.parquet", *common_args[:2]])
            == 0
        )

    column_by_job = {
        "sessions": "session_end",
        "alerts": "corridor_low",
        "quality": "late_fixes",
    }
    for job, column in column_by_job.items():
        assert cli.main(["stream", job, "--inbox", inbox, *common_args]) == 0
        assert column in capsys.readouterr().out
    assert cli.main(["obsolete", "--root", storage.root]) == 0
    obsolete_paths = [
        path for paths in storage.clean.folders(version=1).values() for path in paths
    ]
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(obsolete_paths)

    assert cli.main(["query", "dataset_summary", *common_args]) == 0
    assert_matches_reference_sql(
        storage.query_result("dataset_summary").read(), awkward_dir, "dataset_summary"
    )


def test_flag_comparison_distinguishes_threshold_change_from_distance_change(spark):
    def make_scores(threshold, **distances):
        rows = [
            ("crane", name, d, threshold, d > threshold)
            for name, d in distances.items()
        ]
        columns = "dtw_distance double, anomaly_threshold double, is_anomaly boolean"
        return create_local_dataframe(
            spark, rows, f"species string, individual_id string, {columns}"
        )

    old = make_scores(
        10.0, calm=1.0, strayed=1.0, overtaken=9.0, back=20.0, still=20.0, gone=20.0
    )
    new = make_scores(
        8.0, calm=1.0, strayed=20.0, overtaken=9.0, back=1.0, still=20.0, fresh=20.0
    )
    changes = compare_anomaly_flags(old, new)
    assert sorted(
        collect_tuples(changes, "individual_id", "change_kind", "is_threshold_effect")
    ) == [
        ("back", "cleared", False),
        ("fresh", "new", False),
        ("gone", "unscored", False),
        ("overtaken", "new", True),
        ("still", "persisting", False),
        ("strayed", "new", False),
    ]
