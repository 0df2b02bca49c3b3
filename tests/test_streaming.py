"""Test that streaming results are unaffected by crashes, restarts and out-of-order input."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.support import (
    assert_matches_reference_sql,
    at,
    fix_row,
    stage_task_counts,
    table,
    collect_tuples,
    write_files,
)
from trackflow.plans.corridor.template import corridor_template
from trackflow.sources.archive import RawArchive
from trackflow.sources.folders import Folder
from trackflow.streaming.cleaning import LiveCleanTable
from trackflow.streaming.job import read_feed
from trackflow.streaming.positions import LiveCorridorAlerts, LiveLastPositions
from trackflow.streaming.quality import LiveFeedQuality
from trackflow.streaming.tracks import LiveMovements, LiveSessions, LiveWeeklyPositions


@pytest.fixture
def crash_prone(monkeypatch):
    """Runs a job to the end, with a made-up crash right after the second write to each table."""
    create_json, crashes = Folder.create_json, []

    def write_then_crash(folder, name, content):
        create_json(folder, name, content)
        if name == "0000000002.json":
            crashes.append(folder.path)
            raise OSError("made-up crash")

    def run_with_restarts(job, stream):
        while True:
            try:
                return job.catch_up(stream)
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)

    monkeypatch.setattr(Folder, "create_json", write_then_crash)
    yield run_with_restarts
    assert crashes


@pytest.fixture
def check(spark, awkward_dir, tmp_path, crash_prone):
    """Return a helper that streams the shuffled feed in three batches and verifies the result."""

    def run_and_verify(job, reference_name):
        feed_rows = made_up.sample_deliveries()
        inbox = str(tmp_path / "inbox")
        random.Random(reference_name).shuffle(feed_rows)
        for start in range(3):
            batch_df = table(spark, "fix_feed", feed_rows[start::3])
            batch_df.coalesce(1).write.mode("append").parquet(inbox)
            result = crash_prone(job, read_feed(spark, inbox, files_per_batch=1))
        assert_matches_reference_sql(result, awkward_dir, reference_name)

    return run_and_verify


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (LiveMovements, "stream_movements"),
        (LiveWeeklyPositions, "stream_weekly_positions"),
        (LiveSessions, "stream_tracking_sessions"),
        (LiveLastPositions, "stream_last_position"),
    ],
)
def test_track_jobs_handle_out_of_order_fixes(
    spark, tmp_path, check, job_type, statement
):
    check(job_type(spark, str(tmp_path / "job")), statement)


def test_alerts_are_emitted_exactly_once(spark, awkward_dir, tmp_path, check):
    job = LiveCorridorAlerts(
        corridor_template(spark, awkward_dir), str(tmp_path / "job")
    )
    check(job, "stream_corridor_alerts")
    assert not job.read().isEmpty()


def test_invalid_records_are_counted_and_quarantined_once(spark, tmp_path, check):
    job = LiveFeedQuality(
        spark, str(tmp_path / "job"), [species for species, _ in made_up.CATALOG]
    )
    check(job, "stream_feed_quality")
    assert sorted(
        reasons for (reasons,) in collect_tuples(job.quarantine.read(), "reasons")
    ) == [
        *[["no_position"]] * 2,
        ["null_ids"],
        ["null_times", "no_position"],
        *[["unaccepted_species"]] * 2,
    ]


def test_clean_job_handles_files_arriving_newest_first(
    spark, awkward_dir, tmp_path, crash_prone
):
    archive = RawArchive(spark, str(tmp_path / "raw"))
    job = LiveCleanTable(archive, str(tmp_path / "job"))
    objects = sorted(made_up.bronze_objects(), reverse=True)
    for batch in (objects[:8], objects[8:10], objects[10:]):
        archive.put(table(spark, "bronze_objects", batch))
        result = crash_prone(job, archive.stream_files(files_per_batch=5))
    assert result.columns[-1] == "extra_fields"
    assert_matches_reference_sql(
        result.drop("extra_fields"), awkward_dir, "stream_bronze_to_silver"
    )
    assert job.quarantine.read().count() == 6


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    num_files = 8 * spark.sparkContext.defaultParallelism + 64
    records = [
        made_up.raw_record(f"bird {n}", "2024-05-01 12:00:00") for n in range(num_files)
    ]
    files = {
        f"crane/2025/03/30/raw_010000_{n}.json": [record]
        for n, record in enumerate(records)
    }
    root = write_files(
        tmp_path / "raw", {key: json.dumps(content) for key, content in files.items()}
    )
    job = LiveCleanTable(RawArchive(spark, root), str(tmp_path / "job"))
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    query = job.start(job.archive.stream_files(num_files))
    query.awaitTermination()

    assert job.read().count() == num_files
    assert (
        max(stage_task_counts(spark, str(query.runId)))
        <= spark.sparkContext.defaultParallelism + 8
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost


def deliveries(spark, first_id, fixes):
    rows = [(first_id + n, at("2025-01-01"), *row[:6]) for n, row in enumerate(fixes)]
    return table(spark, "fix_feed", rows)


def test_late_fix_rewrites_only_its_partition_and_that_of_next_fix(spark, tmp_path):
    job = LiveMovements(spark, str(tmp_path))
    days = [*range(1, 15), *range(400, 414), *range(600, 614)]
    job.store(
        job.transform(deliveries(spark, 0, made_up.migrant("a", days))), "history"
    )
    before = job.result.folders()
    late_df = job.transform(
        deliveries(spark, 1_000, [fix_row("a", at("2023-01-15 23:59:59"), 5)])
    )
    job.store(late_df, "late")

    rewritten_months = {
        key[0] for key, paths in job.result.folders().items() if paths != before[key]
    }
    assert rewritten_months == {"2023-01", "2024-02"}
    scanned_files = job.history.during(
        job.calendar.affected_by(late_df)[1]
    ).inputFiles()
    assert {
        path.partition("by_month=")[2][:7] for path in scanned_files
    } == rewritten_months


def test_fresh_checkpoint_does_not_skip_new_batches(spark, tmp_path):
    job = LiveLastPositions(spark, str(tmp_path / "job"))
    for day in (1, 2):
        inbox, job.root = str(tmp_path / f"inbox-{day}"), str(tmp_path / f"start-{day}")
        deliveries(spark, day, [fix_row("a", at(days=day), day)]).write.parquet(inbox)
        result = job.catch_up(read_feed(spark, inbox, files_per_batch=9))
        assert collect_tuples(result, "location_lat") == [(day,)]
