"""Tests for extracting extra source fields as typed columns. All raw records are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.made_up import raw_record
from tests.support import collect_tuples, write_dataset, write_files
from trackflow import cli
from trackflow.functions.records import (
    json_records,
    marked_json_records,
    strip_type_marker,
)
from trackflow.plans.runs.storage import Storage
from trackflow.plans.silver import extras
from trackflow.session import create_local_dataframe
from trackflow.sources.archive import RawArchive

NOON = "2024-05-01 12:00:00"


def test_type_marker_round_trip_preserves_source_text(spark):
    strings = ["", "7", "|", "7|", 'a"b\\', "é\n", '": 1, "', "true", "x" * 100_000]
    json_literals = [
        "7",
        "-0",
        "1.50",
        "1e-05",
        "1E400",
        "true",
        '{"k":["|",1.0,null,{"2":"3|"}]}',
        "[]",
    ]
    expected = {json.dumps(text): text for text in strings} | {
        literal: literal for literal in json_literals
    }
    df = create_local_dataframe(
        spark, [(v, f'[{{"1" : {v} }}]') for v in expected], "v string, p string"
    )
    value = strip_type_marker(marked_json_records("p")[0]["1"]).alias("value")
    assert dict(collect_tuples(df.select("v", value))) == expected


def test_invalid_payloads_are_rejected_with_or_without_type_markers(spark):
    invalid_payloads = [
        "[{1:2}]",
        '[{"a":007}]',
        '[{"a":1.}]',
        '[{"a":-}]',
        '[{"a":NaN}]',
        '["a"]',
        '[{"a":"b',
    ]
    df = create_local_dataframe(spark, zip(invalid_payloads), "p string")
    assert df.filter(
        F.coalesce(json_records("p"), marked_json_records("p")).isNotNull()
    ).isEmpty()


def test_infers_types_from_all_records_of_latest_day(spark, tmp_path, any_plan):
    extra_fields = {
        "n": 1,
        "N": "1",
        "x": 2,
        "big": 2**63,
        "ok": True,
        "a.`b` c": 1.5,
        "mix": False,
    }
    records_by_key = {
        "crane/2025/03/23/raw_010000.json": [raw_record("a", NOON, n="older", gone=1)],
        "crane/2025/03/30/raw_020000.json": [
            raw_record(
                "a", NOON, **extra_fields, never=None, species="x", Species="},"
            ),
            raw_record(None, NOON, n=-(2**63)),
        ],
        "crane/2025/03/30/raw_010000.json": [
            raw_record("a", NOON, n=9, loser=1),
            raw_record("dropped", "junk", x=0.5, mix=1),
        ],
        "_goose/2025/03/30/raw_010000.json": [raw_record("g", NOON, n="007")],
        "heron/2025/03/30/raw_010000.json": [raw_record("h", NOON, n=1), 5],
        "tern/2025/03/30/raw_010000.json": [raw_record("t", NOON)],
    }
    dataset_dir = write_dataset(
        spark,
        tmp_path,
        species_catalog=[
            (species, "api") for species in ("crane", "_goose", "heron", "kite", "tern")
        ],
        bronze_objects=[
            (key, json.dumps(records)) for key, records in records_by_key.items()
        ],
    )
    actual = collect_tuples(
        extras.silver_extra_columns(spark, dataset_dir).drop("species", "fix_time")
    )
    assert len(actual) == len(set(actual))
    assert set(actual) == {
        ("a", "n", "bigint", 1, None, None, None),
        ("a", "N", "string", None, None, None, "1"),
        ("a", "x", "double", None, 2.0, None, None),
        ("a", "big", "double", None, 2.0**63, None, None),
        ("a", "ok", "boolean", None, None, True, None),
        ("a", "a.`b` c", "double", None, 1.5, None, None),
        ("a", "mix", "string", None, None, None, "false"),
        ("a", "Species", "string", None, None, None, "},"),
        (None, "n", "bigint", -(2**63), None, None, None),
        ("g", "n", "string", None, None, None, "007"),
    }
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_empty_input_yields_no_extra_values(spark, empty_dir):
    assert extras.silver_extra_columns(spark, empty_dir).isEmpty()


@pytest.fixture
def archive(spark, tmp_path):
    fields_by_species = {"crane": {"tag": 5}, "goose": {"a": 1, "b": 2}}
    files = {
        f"{species}/2025/03/30/raw_010000.json": json.dumps(
            [raw_record("a", NOON, **extra_fields)]
        )
        for species, extra_fields in fields_by_species.items()
    }
    return RawArchive(spark, write_files(tmp_path / "raw", files))


def test_exceeding_column_limit_fails_only_affected_species(
    spark, archive, tmp_path, monkeypatch
):
    monkeypatch.setattr(extras, "MAX_COLUMNS", 1)
    tables = extras.SpeciesTables(spark, str(tmp_path / "tables"))
    failures = extras.refresh_species_tables(
        archive, tables, ["crane", "goose"], date(2025, 4, 1)
    )
    assert list(failures) == ["goose"] and not tables.table("goose").exists()
    assert collect_tuples(tables.table("crane").read(), "tag") == [(5,)]


def test_widen_command_creates_typed_tables(spark, archive, tmp_path, empty_dir):
    storage = Storage(spark, str(tmp_path / "store"))
    path_args = ["--root", storage.root, "--data", empty_dir, "--archive", archive.root]
    assert cli.main(["widen", "--species", "crane", *path_args]) == 0
    assert storage.species_tables.table("crane").read().dtypes[-1] == ("tag", "bigint")
