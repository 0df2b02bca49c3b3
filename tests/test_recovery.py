"""Tests for per-species failures and retries, using synthetic raw files and simulated outages."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.made_up import raw_record
from tests.support import collect_tuples, write_files
from trackflow import cli
from trackflow.plans.bronze.ingest import Inputs
from trackflow.plans.runs.storage import Storage
from trackflow.plans.runs.weekly import WeeklyRun
from trackflow.plans.silver.refresh import refresh_clean_table
from trackflow.plans.silver.retry import retry_failed_species
from trackflow.sources.archive import RawArchive
from trackflow.sources.tables import VersionedTable

TODAY = date(2025, 3, 31)
RESULT = ("species", "error_code", "landing_date", "records_written", "table_rows")


def fixes(count: int) -> str:
    return json.dumps([raw_record("a", f"2024-05-01 0{n}:00:00") for n in range(count)])


@pytest.fixture
def archive(spark, tmp_path):
    files = {
        "crane/2025/03/30/raw_010000.json": fixes(1),
        "goose/2025/03/30/raw_010000.json": fixes(2),
        "heron/2025/03/30/raw_010000_0.json": fixes(5),
        "heron/2025/03/30/raw_010000_1.json": "",
        "heron/2025/03/23/raw_010000.json": "[{",
        "heron/2024/12/31/raw_010000.json": fixes(3),
        "heron/2024/12/30/raw_010000.json": fixes(4),
        "tern/2025/03/30/raw_020000.json": "[1]",
        "tern/2025/03/23/raw_010000.json": "{}",
    }
    return RawArchive(spark, write_files(tmp_path / "raw", files))


def test_retry_reprocesses_only_failed_species(spark, archive, tmp_path, monkeypatch):
    storage = Storage(spark, str(tmp_path / "store"))
    write = VersionedTable.replace_partitions
    table, log = storage.clean, storage.cleaning_log
    species = ["crane", "goose", "heron", "kite", "tern"]

    def write_with_task_failure(self, df):
        fail_on_goose = F.assert_true(
            F.col("species") != "goose", "disk on fire"
        ).isNull()
        return write(self, df.filter(fail_on_goose))

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "replace_partitions", write_with_task_failure)
        first_attempt = log.append(refresh_clean_table(archive, table, species, TODAY))
    assert sorted(collect_tuples(first_attempt, *RESULT)) == [
        ("crane", None, date(2025, 3, 30), 1, 1),
        ("goose", "other", date(2025, 3, 30), 0, 0),
        ("heron", "unreadable", date(2025, 3, 30), 0, 0),
        ("kite", "no_files", None, 0, 0),
        ("tern", "unreadable", date(2025, 3, 30), 0, 0),
    ]
    messages = dict(collect_tuples(first_attempt, "species", "error_message"))
    assert (
        messages["crane"] is None
        and messages["kite"]
        and "disk on fire" in messages["goose"]
    )
    assert (
        "raw_010000_1.json" in messages["heron"]
        and "raw_020000.json" in messages["tern"]
    )

    before = table.folders()
    opened = []
    read = RawArchive.read
    monkeypatch.setattr(
        RawArchive,
        "read",
        lambda self, paths: opened.extend(paths) or read(self, paths),
    )
    assert sorted(
        collect_tuples(retry_failed_species(archive, table, log, TODAY), *RESULT)
    ) == [
        ("goose", None, date(2025, 3, 30), 2, 2),
        ("heron", None, date(2024, 12, 31), 3, 3),
        ("kite", "no_files", None, 0, 0),
        ("tern", "unreadable", date(2025, 3, 30), 0, 0),
    ]
    assert before.items() <= table.folders().items()
    assert not any("/crane/" in path or path.endswith("/12/30") for path in opened)
    assert log.failed_species() == ["kite", "tern"]


def test_cli_retries_specified_species(spark, archive, tmp_path):
    storage = Storage(spark, str(tmp_path / "store"))
    assert storage.cleaning_log.failed_species() == []
    command = [
        "retry",
        "--root",
        storage.root,
        "--archive",
        archive.root,
        "--species",
        "goose",
    ]
    assert cli.main(command) == 0
    log_rows = collect_tuples(
        storage.cleaning_log.read(), "attempt_no", "species", "table_rows"
    )
    assert log_rows == [(1, "goose", 2)]


def test_clean_stage_stays_incomplete_when_all_species_fail(
    spark, awkward_dir, tmp_path
):
    run = WeeklyRun(Inputs(spark, awkward_dir), Storage(spark, str(tmp_path)), TODAY)
    (tmp_path / "silver").write_text("a file where the table's folder belongs")
    with pytest.raises(RuntimeError, match="Every species failed"):
        run.start("clean", retries=0)
    assert run.finished_in("ingest") and not run.finished_in("clean")
