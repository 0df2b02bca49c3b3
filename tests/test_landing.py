"""Tests for the landing stage and its sources. API responses, URLs and credentials are fake."""

import gzip
import io
import json
import urllib.error
import urllib.request
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.support import at, records, settings, table, collect_tuples
from trackflow.plans.bronze.checked_append import append_matching_batches, batch_table
from trackflow.plans.bronze.ingest import Inputs, run_ingest
from trackflow.plans.bronze.inventory import read_archive
from trackflow.plans.silver.refresh import refresh_clean_table
from trackflow.plans.silver.table import clean_table
from trackflow.session import FILE_BYTES, GROUP_ROWS
from trackflow.sources.archive import RawArchive, restore_archive, with_key_parts
from trackflow.sources.csv_files import read_export_lines, write_export_files
from trackflow.sources.dataset import load
from trackflow.sources.json_arrays import parse_json_arrays
from trackflow.sources.landing import LandingZone
from trackflow.sources.tables import VersionedTable
from trackflow.sources.web_service import HttpTransport
from trackflow.streaming.cleaning import LiveCleanTable


def read_landed_json(folder) -> list[dict]:
    files = Path(folder).rglob("part-*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_ingest_preserves_all_columns_and_appends_idempotently(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    root = str(tmp_path)
    first_run = {
        row["species"]: row
        for row in records(run_ingest(inputs, root, at("2025-04-06")))
    }
    assert {path.name for path in tmp_path.rglob("by_species=*")} == {
        "by_species=crane",
        "by_species=godwit",
    }
    cranes, godwits = (
        read_landed_json(first_run[species]["landing_path"])
        for species in ("crane", "godwit")
    )
    assert 'two\r\nlines, "quoted"' in [
        record["fields"].get("comments") for record in cranes
    ]
    assert {"ground-speed", "ground_speed", "taxon"} <= {
        n for r in godwits for n in r["fields"]
    }

    for run_time in (at("2025-04-06 12:00"), at("2025-04-06")):
        outcomes = records(run_ingest(inputs, root, run_time))
    assert outcomes == list(first_run.values())
    assert len(read_landed_json(root)) == 2 * (len(cranes) + len(godwits))


def test_landing_respects_records_per_file_limit(spark, awkward_dir, tmp_path):
    exported_df = Inputs(spark, awkward_dir).exports().records
    LandingZone(spark, str(tmp_path), records_per_file=10).land(exported_df, at())
    record_counts = [
        len(file.read_text().splitlines()) for file in tmp_path.rglob("part-*.json")
    ]
    assert (max(record_counts), sum(record_counts)) == (10, exported_df.count())


def test_live_sources_are_fetched_in_spark_tasks(spark, awkward_dir, tmp_path):
    attempted_requests = set()

    def fake_transport(study_id, name):
        if name == "forbidden":
            raise TimeoutError("no answer")
        if (study_id, name) not in attempted_requests:
            attempted_requests.add((study_id, name))
            return 503, ""
        return (
            (500, "") if name == "gone" else (200, "timestamp,location_lat\nnoon,1\n")
        )

    export_file = tmp_path / "export.csv"
    export_file.write_text(
        "﻿location-lat,location-long\r\n1,2\r\n3,\r\n", encoding="utf-8"
    )
    export_paths = {"swan": str(export_file), "tern": str(tmp_path / "absent-*.csv")}
    inputs = Inputs(spark, awkward_dir, fake_transport, export_paths)
    outcomes_df = run_ingest(inputs, str(tmp_path / "bronze"), at())
    assert {
        ("crane", None, 5),
        ("heron", "http_error", 0),
        ("swan", None, 1),
        ("tern", "missing_file", 0),
        ("godwit", "no_data", 0),
    } <= set(collect_tuples(outcomes_df, "species", "error_code", "record_count"))


def test_http_transport_requests_single_animal(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (request.full_url, request.get_header("Authorization"), timeout)
        )
        if len(sent_requests) > 1:
            raise urllib.error.HTTPError(request.full_url, 403, "Forbidden", None, None)
        response = io.BytesIO("Ø".encode())
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://tracks.invalid/read", "user", "made-up")
    assert [transport(7, "A & B"), transport(7, "x")] == [
        (200, "Ø"),
        (403, "Forbidden"),
    ]
    query = "entity_type=event&study_id=7&individual_local_identifier=A+%26+B"
    assert sent_requests[0] == (
        f"https://tracks.invalid/read?{query}",
        "Basic dXNlcjptYWRlLXVw",
        60,
    )
    assert "made-up" not in repr(transport)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {n}" * (n % 4) for n in range(1, 3_000)],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        actual = collect_tuples(read_export_lines(spark, {"swan": str(tmp_path)})[0])
    assert sorted(actual) == [
        (export_id, line_no, "swan", line)
        for export_id, lines in enumerate(files.values(), start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_unreadable_archive_files_are_reported(spark, awkward_dir, tmp_path, any_plan):
    error_table = VersionedTable(spark, str(tmp_path))
    read_archive(restore_archive(spark, awkward_dir), error_table)
    assert sorted(
        key for (key,) in collect_tuples(error_table.read(), "object_key")
    ) == [
        "crane/2025/03/23/raw_020000.json",
        "crane/2025/03/23/raw_030000.json",
        "godwit/2025/03/30/raw_010000_1.json",
        "red kite+/2025/03/30/raw_020000.json",
        "red kite+/2025/03/30/raw_030000.json",
        "tern/2025/03/23/raw_040000.json",
    ]


@pytest.mark.parametrize("given_as", ["files", "rows"])
def test_large_json_arrays_parse_correctly_across_partitions(spark, tmp_path, given_as):
    simple_records = [{"n": str(n), "name": "Ø" * (n % 5)} for n in range(800)]
    text = json.dumps(simple_records, separators=(",", ":"), ensure_ascii=False)
    edge_case_records = [
        {"note": '\\"},['},
        *simple_records,
        {"note": '},{"n":"0"},{'},
        {"in": [{}, {"a": 1}]},
    ]
    valid_json = [
        text,
        json.dumps(simple_records, indent=2),
        text.replace("},", "} ,"),
        json.dumps(edge_case_records),
    ]
    # Simulate corruption at the end, middle and start of the payload.
    corrupt_json = [
        text[:-1],
        text + "},",
        text + "]",
        text.replace('"400"', "400x"),
        text[1:],
    ]
    payloads = [
        (f"red kite+/2025/03/30/raw_010000_{chunk_no}.json", content)
        for chunk_no, content in enumerate(valid_json + corrupt_json)
    ]
    for key, content in payloads:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text(content, encoding="utf-8")

    small_partition_config = {
        FILE_BYTES.setting: 1_000,
        GROUP_ROWS.setting: 100,
        "spark.sql.files.maxPartitionBytes": "7001",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_config):
        if given_as == "files":
            contents = RawArchive(spark, str(tmp_path)).contents()
        else:
            objects_df = table(spark, "bronze_objects", payloads)
            contents = parse_json_arrays(objects_df, with_key_parts)
        files_df = contents.files
        records_df = contents.records
        partition_chunks = collect_tuples(
            records_df.select("chunk_no", F.spark_partition_id()).distinct(), "chunk_no"
        )
        assert partition_chunks.count((0,)) > 1 and partition_chunks.count((3,)) > 1
    expected_readable = [True] * len(valid_json) + [False] * len(corrupt_json)
    assert sorted(collect_tuples(files_df, "chunk_no", "is_readable")) == list(
        enumerate(expected_readable)
    )
    assert sorted(collect_tuples(records_df, "chunk_no", "record_no", "fields")) == [
        (
            chunk_no,
            record_no,
            [(k, '[{},{"a":1}]' if k == "in" else v) for k, v in record.items()],
        )
        for chunk_no, content in enumerate(valid_json)
        for record_no, record in enumerate(json.loads(content), start=1)
    ]


@pytest.mark.parametrize("key", ["../2025/03/23/raw_010000.json", "crane/notes.json"])
def test_objects_with_invalid_keys_are_not_written(spark, tmp_path, key):
    RawArchive(spark, str(tmp_path / "archive")).put(
        table(spark, "bronze_objects", [(key, "[]")])
    )
    assert not list(tmp_path.rglob("*.json"))


def test_table_schema_is_enforced_across_appends(spark, tmp_path):
    def append_batches(**batches):
        objects = [
            (f"crane/2025/03/23/{name}.json", json.dumps(b))
            for name, b in batches.items()
        ]
        report_df = append_matching_batches(
            table(spark, "bronze_objects", objects), target_table
        )
        return [row[2:] for row in sorted(collect_tuples(report_df))]

    target_table = batch_table(spark, str(tmp_path))
    base_record = made_up.raw_record("a", "noon")
    assert append_batches(raw_020000=[base_record]) == [("appended", 1, [], [])]
    extra_column_record = base_record | {"tag": None}
    assert append_batches(
        raw_010000=[extra_column_record],
        raw_020000=[base_record],
        raw_030000=[base_record] * 2,
    ) == [
        ("rejected", 0, [], ["tag"]),
        ("appended", 1, [], []),
        ("appended", 2, [], []),
    ]


def test_corrupt_export_fails_only_affected_species(spark, awkward_dir, tmp_path):
    content = gzip.compress(b"location-lat,location-long\n" + b"1,2\n" * 500)
    # Truncate the second file to simulate an incomplete download.
    for species, data in {"swan": content, "tern": content[:-12]}.items():
        (tmp_path / f"{species}.csv.gz").write_bytes(data)
    paths = {
        species: str(tmp_path / f"{species}.csv.gz") for species in ("swan", "tern")
    }
    inputs = Inputs(spark, awkward_dir, export_paths=paths)
    outcomes_df = run_ingest(inputs, str(tmp_path / "raw"), at(), ["csv"])
    outcomes = {row["species"]: row for row in records(outcomes_df)}
    assert (outcomes["swan"]["record_count"], outcomes["tern"]["error_code"]) == (
        500,
        "unreadable",
    )
    assert "tern.csv.gz" in outcomes["tern"]["error_message"]


def test_exports_split_into_small_files_preserve_ids_and_line_numbers(spark):
    rows = [(7, n, "gull: north", f"line {n}") for n in (1, 2, 3, 5, 6, 7, 11)]
    rows += [(9, 2, "_trial", "an export without a header")]
    paths = write_export_files(table(spark, "export_lines", rows), lines_per_file=3)
    files = sorted(Path(paths["gull: north"]).rglob("part-*"))
    assert [len(file.read_text().splitlines()) for file in files] == [3, 4, 2]
    assert {
        row for row in collect_tuples(read_export_lines(spark, paths)[0]) if row[3]
    } == set(rows)


@pytest.mark.parametrize("is_foreign", [False, True])
def test_reads_labels_with_special_characters_and_reports_corrupt_files(
    spark, tmp_path, is_foreign
):
    labels = ["_trial", ".x", "gull: north", "50%"]
    valid_payload = json.dumps([made_up.raw_record("a", "2024-05-01 12:00:00")])
    # Synthetic malformed JSON that a lenient parser would accept, plus a zero-byte file.
    corrupt_payloads = [
        '[{"a":NaN}]',
        '[{"a":1}],null]junk',
        '[{"a":1}],[{"b":2}]]',
        "",
    ]
    corrupt_objects = {
        f"crane/2025/03/30/raw_01000{n}.json": text
        for n, text in enumerate(corrupt_payloads)
    }
    objects = {
        f"{label}/2025/03/30/raw_010000.json": valid_payload for label in labels
    } | corrupt_objects
    archive = RawArchive(spark, str(tmp_path / "raw"))
    if is_foreign:
        for key, text in objects.items():
            (tmp_path / "raw" / key).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "raw" / key).write_text(text)
    else:
        archive.put(table(spark, "bronze_objects", objects.items()))
        job = LiveCleanTable(archive, str(tmp_path / "job"))
        assert set(
            collect_tuples(job.catch_up(archive.stream_files(9)), "species")
        ) == set(zip(labels))
        assert set(collect_tuples(job.quarantine.read())) == set(zip(corrupt_objects))

    error_table = VersionedTable(spark, str(tmp_path / "problems"))
    assert sorted(
        collect_tuples(read_archive(archive, error_table), "species")
    ) == sorted(zip(labels))
    assert sorted(collect_tuples(error_table.read(), "object_key")) == sorted(
        zip(corrupt_objects)
    )
    silver_table = clean_table(spark, str(tmp_path / "silver"))
    outcomes_df = refresh_clean_table(
        archive, silver_table, [*labels, "crane"], date(2025, 4, 6)
    )
    records_written = dict(collect_tuples(outcomes_df, "species", "records_written"))
    assert records_written == dict.fromkeys(labels, 1) | {"crane": 0}


def test_loads_catalog_from_multiline_json(spark, tmp_path):
    catalog = [{"species": "crane", "source_kind": "api"}]
    (tmp_path / "species_catalog.json").write_text(json.dumps(catalog, indent=2))
    assert collect_tuples(load(spark, str(tmp_path), "species_catalog")) == [
        ("crane", "api")
    ]
