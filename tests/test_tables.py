"""Tests for versioned tables: atomic writes, time travel, schema enforcement, merges and views."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import at, clean, fix_row, collect_tuples
from trackflow.plans.silver.table import clean_table
from trackflow.session import create_local_dataframe
from trackflow.sources.folders import Folder
from trackflow.sources.tables import SchemaMismatchError, VersionedTable


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(
        spark, values, "species string, value long"
    )


@pytest.fixture
def stored(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path / "a [table]"), partition_by=["species"])
    table.overwrite(rows(("crane", 1), ("Crane", 2), ("heron", 3)))
    return table


def test_replace_partitions_preserves_other_partitions_and_old_version(stored, rows):
    assert stored.replace_partitions(rows(("crane", 4), ("kite", 5))) == [
        ("crane",),
        ("kite",),
    ]
    assert stored.replace_partitions(rows()) == []
    assert dict(collect_tuples(stored.read())) == {
        "crane": 4,
        "Crane": 2,
        "heron": 3,
        "kite": 5,
    }
    assert dict(collect_tuples(stored.read(version=1))) == {
        "crane": 1,
        "Crane": 2,
        "heron": 3,
    }


def test_failed_write_is_not_visible_to_readers(spark, stored, rows):
    before = sorted(collect_tuples(stored.read()))
    value = F.when(F.col("id") < 999, F.col("id")).otherwise(
        F.raise_error("made-up crash")
    )
    failing_df = (
        spark.range(1_000).select(F.lit("crane"), value).toDF("species", "value")
    )
    with pytest.raises(PySparkException):
        stored.replace_partitions(failing_df)
    assert sorted(collect_tuples(stored.read())) == before
    stored.append(rows(("kite", 5)))
    assert sorted(collect_tuples(stored.read())) == [*before, ("kite", 5)]


@pytest.mark.parametrize(
    "columns",
    [
        ["species"],
        ["*", "1 AS extra"],
        ["species", "string(value) AS value"],
        ["species", "value AS Value"],
    ],
)
def test_schema_mismatch_is_rejected(stored, rows, columns):
    for write in (stored.append, stored.replace_partitions):
        with pytest.raises(SchemaMismatchError):
            write(rows(("crane", 9)).selectExpr(*columns))
    assert stored.version() == 1


def test_append_matches_columns_by_name_and_is_idempotent_per_token(stored, rows):
    for _ in range(2):
        stored.append(rows(("heron", 9)).select("value", "species"), token="once")
    assert sorted(collect_tuples(stored.read([("heron",)]))) == [
        ("heron", 3),
        ("heron", 9),
    ]


def test_special_partition_values_round_trip(stored, rows):
    values = [
        "",
        " ",
        "007",
        "7",
        "a/b",
        "a=b",
        "50%",
        "a+b",
        "Øsa",
        "*",
        "..",
        "_x",
        "null",
    ]
    stored.overwrite(rows(*[(value, 0) for value in values]))
    assert sorted(stored.folders()) == sorted((value,) for value in values)
    stored.replace_partitions(rows(*[(value, 1) for value in values[::2]]))
    assert sorted(collect_tuples(stored.read())) == sorted(
        (x, 1 - n % 2) for n, x in enumerate(values)
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_marker_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("done.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.create_json("done.json", {"by": "second"})
    assert folder.read_json("done.json") == {"by": "first"}


def test_clean_table_files_are_sorted_by_individual_and_time(spark, tmp_path):
    shuffled = [fix_row(f"a{n * 7 % 5}", at(hours=n * 37 % 101), 1) for n in range(101)]
    clean_table(spark, str(tmp_path)).overwrite(clean(spark, shuffled))
    files = [
        pq.ParquetFile(path).read() for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    keys = [
        (row["individual_id"], row["fix_time"])
        for file in files
        for row in file.to_pylist()
    ]
    assert keys == sorted(row[1:3] for row in shuffled)


def test_merge_applies_upserts_and_deletes_on_write(
    spark, tmp_path, rows, any_plan, capsys
):
    table, expected = VersionedTable(spark, str(tmp_path), partition_by=["species"]), {}
    steps = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["b"]),
        ({None: 3}, []),
        ({"b": 4}, ["a"]),
    ]
    for upserts, deletes in steps:
        table.merge(
            rows(*upserts.items()),
            ["species"],
            removed=rows(*[(k, 0) for k in deletes]),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert sorted(collect_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_merge_precedence_overrides_write_order(stored, rows):
    heron_folders = stored.folders()["heron",]
    stored.merge(
        rows(("crane", 5), ("crane", 4), ("Crane", 1)),
        ["species"],
        precedence=["value"],
    )
    assert sorted(collect_tuples(stored.read())) == [
        ("Crane", 2),
        ("crane", 5),
        ("heron", 3),
    ]
    assert stored.folders()["heron",] == heron_folders


def test_idempotency_tokens_are_stored_outside_version_files(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path))
    for value in (1, 2, 3, 1, 3, 2):
        table.append(rows(("a", value)), token=f"token {value}")
    assert sorted(collect_tuples(table.read(), "value")) == [(1,), (2,), (3,)]
    assert table.version_of("token 1") == 1
    assert "token 1" not in max((tmp_path / "versions").glob("*.json")).read_text()


def test_replacing_species_replaces_all_its_month_partitions(spark, tmp_path):
    table = clean_table(spark, str(tmp_path))
    table.overwrite(clean(spark, [fix_row("a", at(days=40 * n), 1) for n in range(3)]))
    assert table.replace_partitions(clean(spark, [fix_row("b", at(), 1)])) == [
        ("crane", "2024-01")
    ]
    assert collect_tuples(table.read()) == [fix_row("b", at(), 1)]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_catalog_view_exposes_current_version(spark, stored, rows, file_format):
    table = replace(stored, file_format=file_format, view="default.published")
    other_session = spark.newSession()
    table.overwrite(rows(("crane", 1), ("a*b, {c}", 2)))
    table.replace_partitions(rows(("crane", 3)))
    assert sorted(collect_tuples(other_session.table("published"))) == [
        ("a*b, {c}", 2),
        ("crane", 3),
    ]
    table.overwrite(rows())
    assert other_session.table("published").collect() == []


def test_obsolete_folders_excludes_retained_versions(stored, rows):
    old_crane_folders = stored.folders()["crane",]
    stored.replace_partitions(rows(("crane", 4)))
    assert stored.obsolete_folders(keep_versions=2) == []
    assert stored.obsolete_folders(keep_versions=1) == old_crane_folders
    assert dict(collect_tuples(stored.read(version=1)))["crane"] == 1
