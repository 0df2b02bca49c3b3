"""Tests that a plain Spark session can read the published clean table by path and by name."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, clean, fix_row, collect_tuples
from trackflow import cli
from trackflow.plans.runs.storage import Storage
from trackflow.plans.silver.publishing import FORMATS, publish_fixes
from trackflow.sources.folders import Folder

ROWS = [
    fix_row("007", at(microseconds=1), 1, speed=2.0),
    fix_row("", at(), 2),
    fix_row(None, at(), 3),
    fix_row("007", at(), 4, species="Crane"),
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_readers_see_latest_complete_version(spark, tmp_path, monkeypatch, file_format):
    path = str(tmp_path / "clean fixes")
    fixes = clean(spark, ROWS)
    original_rename = Folder.rename
    reader = spark.newSession()

    def assert_published(expected_rows):
        for published in (
            reader.table("shared_fixes"),
            reader.read.load(path, file_format),
        ):
            assert published.dtypes == fixes.dtypes
            assert_same_rows(collect_tuples(published), expected_rows)

    assert publish_fixes(fixes, "shared_fixes", path, file_format) == 1
    assert_published(ROWS)

    # Inject two failures: one during the write and one between the renames.
    failing_col = F.when(F.col("location_lat") == 4, F.raise_error("disk full")).cast(
        "string"
    )
    with pytest.raises(Exception, match="disk full"):
        publish_fixes(
            fixes.repartition(2).withColumn("taxon", failing_col), "shared_fixes", path
        )

    def fail_draft_rename(folder, name, new_name):
        if "draft-" in name:
            raise OSError("no rename")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="no rename"):
        patched.setattr(Folder, "rename", fail_draft_rename)
        publish_fixes(fixes.limit(1), "shared_fixes", path, file_format)
    assert_published(ROWS)

    assert (
        publish_fixes(fixes, "shared_fixes", path, file_format, ["crane"], ["007", ""])
        == 2
    )
    assert_published(ROWS[:2])


def test_publish_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish_fixes(clean(spark, ROWS), "shared_fixes", str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_cli_publishes_filtered_rows(spark, tmp_path):
    storage = Storage(spark, str(tmp_path / "store"))
    storage.clean.overwrite(clean(spark, ROWS))
    options = ["--species", "Crane", "--individuals", "007", "--format", "orc"]
    command = ["publish", "chosen", str(tmp_path / "out"), "--root", storage.root]
    assert cli.main(command + options) == 0
    assert collect_tuples(spark.table("chosen")) == ROWS[-1:]
