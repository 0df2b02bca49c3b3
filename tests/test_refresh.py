"""Tests for refreshing the clean table and gold models, using synthetic raw and corrupt files."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.support import (
    assert_matches_reference_sql,
    at,
    clean,
    fix_row,
    table,
    collect_tuples,
)
from trackflow.plans.gold import models
from trackflow.plans.gold.build import build_gold
from trackflow.plans.gold.incremental import IncrementalReport
from trackflow.plans.gold.quality import QualityGateError, enforce_quality_gate
from trackflow.plans.silver.cleaning import clean_records, landing_order
from trackflow.plans.silver.merge import merge_feed
from trackflow.plans.silver.refresh import refresh_clean_table
from trackflow.plans.silver.table import (
    conform_external_tables,
    clean_table,
    create_scratch_clean_table,
    with_extra_columns,
)
from trackflow.sources.archive import RawArchive
from trackflow.sources.dataset import load

TODAY = date(2025, 4, 6)


def test_report_from_raw_records_matches_hand_computed_values(spark):
    records = [
        ("A", "2024-01-07 22:00:00.000", 10.0, 20.0, "1.5"),
        ("A", "2024-01-07 22:00:00.000", 11.0, 21.0, "2"),
        ("A", "2024-01-07 23:00:00.000", None, 20.0, "1"),
        ("A", "2024-01-07 23:00:00.000", 13.0, 24.0, "-1"),
        ("A", "junk", 13.0, 24.0, "1"),
        ("A", "2024-01-08 01:00:00.000", 13.0, 24.0, "abc"),
        ("A", "2024-01-08 01:00:00.500", 13.0, 25.0, "0"),
        ("B", "2024-01-08 00:00:00.000", 0.0, 179.0, "NaN"),
        ("B", "2024-01-08 02:00:00.000", 0.0, -179.0, "3"),
        (None, "2024-01-08 03:00:00.000", 5.0, 5.0, "3"),
    ]
    raw = [(n, "crane", at(), 1, *row, None, None) for n, row in enumerate(records)]
    fixes = clean_records(
        table(spark, "raw_fixes", raw).repartition(3), landing_order(), TODAY
    )
    speeds = collect_tuples(fixes.orderBy("individual_id", "fix_time"), "ground_speed")
    assert [speed for (speed,) in speeds] == [3, 1.5, None, None, 0, None, 3]

    report = models.build_weekly_report(
        models.build_movements(models.stage_sightings(fixes))
    )
    assert sorted(collect_tuples(report)) == [
        ("A", "crane", at("2024-01-01"), 1, 13, 24, 13, 13, 24, 24, 5, 5),
        ("A", "crane", at("2024-01-08"), 2, 13, 24.5, 13, 13, 24, 25, 3600, 7200),
        ("B", "crane", at("2024-01-08"), 1, 0, -179, 0, 0, -179, -179, 179, 179),
    ]


def test_report_is_sorted_by_individual_and_week(spark, data_dir):
    keys = collect_tuples(
        models.weekly_report(spark, data_dir), "individual_id", "week_start"
    )
    assert keys == sorted(
        keys, key=lambda key: (key[0] is not None, key[0] or "", key[1])
    )


def test_stage_sightings_unions_tables_with_different_optional_columns(spark):
    cranes = clean(
        spark, [fix_row("7", at(), 1), fix_row("7", at(hours=5), float("nan"))]
    )
    kites = clean(spark, [fix_row("7", at(hours=1), 3, species="kite")])
    sightings = models.stage_sightings(
        cranes.drop("taxon"), kites.withColumn("tag", F.lit(1))
    )
    assert collect_tuples(models.build_movements(sightings), "displacement") == [
        (None,),
        (None,),
    ]
    by_individual = models.build_movements(sightings, track=["individual_id"])
    assert dict(collect_tuples(by_individual, "species", "displacement")) == {
        "crane": None,
        "kite": 2,
    }


def test_conforms_external_tables_with_different_schemas(spark):
    cranes = clean(spark, [fix_row("007", at(), 1, speed=2.0, taxon="grus")])
    kites = clean(spark, [fix_row("k", at(days=1), 3, species="kite")]).drop(
        "taxon", "ground_speed"
    )
    kites = kites.withColumnRenamed("fix_time", "timestamp").withColumn(
        "tag.id", F.lit(5)
    )
    assert sorted(collect_tuples(conform_external_tables(cranes, kites))) == [
        (*fix_row("007", at(), 1, speed=2.0, taxon="grus"), []),
        (*fix_row("k", at(days=1), 3, species="kite"), [("tag.id", "5")]),
    ]


def test_refresh_reads_only_latest_landing_day_and_keeps_extra_fields(
    spark, tmp_path, monkeypatch
):
    record = made_up.raw_record("007", "2024-05-01 12:00:00", tag_id=5, individual_id=1)
    files = {
        "crane/2025/03/23/raw_010000.json": "[{",
        "crane/2025/03/30/raw_010000.json": json.dumps([record], indent=2),
        "crane/2025/03/31/notes.txt": "not a landing",
        "heron/2025/03/30/raw_010000_0.json": json.dumps([record]),
        "heron/2025/03/30/raw_010000_1.json": "",
    }
    for key, text in files.items():
        (tmp_path / "raw" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / key).write_text(text)

    archive = RawArchive(spark, str(tmp_path / "raw"))
    opened = []
    read = RawArchive.read
    monkeypatch.setattr(
        RawArchive,
        "read",
        lambda self, paths: opened.extend(paths) or read(self, paths),
    )
    target = clean_table(spark, str(tmp_path / "silver"))
    for _ in range(2):
        results = refresh_clean_table(
            archive, target, ["crane", "heron", "kite"], TODAY
        )
        errors = dict(collect_tuples(results, "species", "error_code"))
        assert errors == {"crane": None, "heron": "unreadable", "kite": "no_files"}
        rows = collect_tuples(
            target.read(), "individual_id", "ingest_date", "extra_fields"
        )
        assert rows == [("007", "2025-04-06", [("tag_id", "5")])]
    assert collect_tuples(
        with_extra_columns(target.read(), {"tag_id": "long"}), "tag_id"
    ) == [(5,)]
    assert opened and all(path.endswith("/03/30") for path in opened)


def test_merge_feed_is_idempotent(spark, awkward_dir):
    target = create_scratch_clean_table(
        load(spark, awkward_dir, "silver_fixes"), by_month=True
    )
    feed = load(spark, awkward_dir, "fix_feed")
    before = target.folders()
    changed = set(target.partition_sizes(merge_feed(target, feed, TODAY)))
    assert {
        key for key, paths in target.folders().items() if paths != before.get(key)
    } == changed
    assert {species for species, _ in changed} & {
        species for species, _ in before.keys() - changed
    }
    assert merge_feed(target, feed, date(2025, 4, 13)).count() == 0
    assert target.version() == 2


def test_incremental_report_handles_out_of_order_and_replayed_feeds(
    spark, awkward_dir, tmp_path
):
    report = IncrementalReport(load(spark, awkward_dir, "silver_fixes"), str(tmp_path))
    report.build()
    deliveries = sorted(made_up.sample_deliveries(), key=lambda row: row[0])
    for batch in (deliveries[200:], deliveries[:200], deliveries[:100]):
        report.apply(table(spark, "fix_feed", batch))
    assert_matches_reference_sql(
        report.read(), awkward_dir, "weekly_report_incremental"
    )


def test_late_fix_updates_own_week_and_week_of_next_fix(spark, tmp_path):
    days = [("a", 0), ("a", 100), ("a", 200), ("a", 300), ("b", 0), ("b", 100)]
    fixes = clean(spark, [fix_row(name, at(days=day), 0) for name, day in days])
    report = IncrementalReport(fixes, str(tmp_path))
    report.build()
    before = report.weeks.folders()
    report.apply(
        table(spark, "fix_feed", [(1, at(), *fix_row("a", at(days=50), 12)[:6])])
    )
    rewritten = {
        key for key, paths in report.weeks.folders().items() if paths != before.get(key)
    }
    assert rewritten == {("2024-02",), ("2024-04",)}
    speeds = collect_tuples(
        report.read().orderBy("individual_id", "week_start"), "max_speed_deg_per_hour"
    )
    assert speeds == [(0.01,), (0.01,), (0,), (0,), (0,)]


def test_rebuild_overwrites_models_even_if_quality_gate_fails(spark, tmp_path):
    valid_rows = [fix_row("a", at(hours=n), n) for n in range(3)]
    enforce_quality_gate(build_gold(clean(spark, valid_rows), ["crane"], str(tmp_path)))
    invalid_rows = [fix_row(None, at(hours=n), n, species="Crane") for n in range(2)]
    with pytest.raises(
        QualityGateError, match=r"not_null\(individual_id\).*accepted_values"
    ):
        enforce_quality_gate(
            build_gold(clean(spark, invalid_rows), ["crane"], str(tmp_path))
        )
    assert collect_tuples(
        spark.sql("SELECT species, fix_count FROM weekly_report")
    ) == [("Crane", 1)]
