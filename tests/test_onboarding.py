"""Tests for the text catalog and species onboarding, using synthetic entries and failures."""

import pytest

from tests import made_up
from tests.support import at, clean, fix_row, collect_tuples, write_files
from trackflow import cli
from trackflow.plans.bronze.ingest import Inputs
from trackflow.plans.runs.onboarding import onboard_species
from trackflow.plans.runs.storage import Storage
from trackflow.plans.silver.table import (
    conform_external_tables,
    create_scratch_clean_table,
)
from trackflow.sources.catalog import CatalogError, SourceCatalog

CRANE = '{"species": "crane", "source_kind": "api"}'
STUDY = '{"study_id": 1, "species": "crane", "individuals": ["007"]}'


def test_catalog_round_trip_preserves_names(spark, data_dir, awkward_dir, tmp_path):
    for index, folder in enumerate((data_dir, awkward_dir)):
        original = SourceCatalog.of_dataset(spark, folder)
        original.write(f"{tmp_path}/{index}")
        loaded = SourceCatalog.read(spark, f"{tmp_path}/{index}")
        assert sorted(collect_tuples(loaded.species)) == sorted(
            collect_tuples(original.species)
        )
        assert sorted(collect_tuples(loaded.rosters)) == sorted(
            collect_tuples(original.rosters)
        )


@pytest.mark.parametrize(
    ("species", "rosters", "reason"),
    [
        (CRANE[:-1], STUDY, "one JSON object"),
        (f"{CRANE}, {CRANE}", STUDY, "one JSON object"),
        (CRANE.replace("api", "ftp"), STUDY, "api or csv"),
        (CRANE.replace('"crane"', "7"), STUDY, "species must be quoted"),
        (f"{CRANE}\n\n{CRANE}", STUDY, "'crane' is listed more than once"),
        (CRANE, STUDY.replace('"007"', '"a", 7'), "quoted names"),
        (CRANE, STUDY.replace("individuals", "animals"), "the fields are"),
        (CRANE, STUDY.replace("1", "1.5"), "whole number"),
    ],
)
def test_malformed_catalog_raises_descriptive_error(
    spark, tmp_path, species, rosters, reason
):
    folder = write_files(
        tmp_path, {"species/a.json": species, "rosters/a.json": rosters}
    )
    with pytest.raises(CatalogError, match=reason):
        SourceCatalog.read(spark, folder)


def test_cli_onboards_species_added_to_catalog(spark, awkward_dir, tmp_path):
    storage = Storage(spark, str(tmp_path / "store"))
    catalog_dir = tmp_path / "catalog"
    common_args = ["--root", storage.root, "--data", awkward_dir]
    onboard_args = [
        "onboard",
        "--species",
        "kite",
        "--catalog",
        str(catalog_dir),
        *common_args,
    ]
    assert cli.main(["catalog", str(catalog_dir), *common_args]) == 0
    assert (
        cli.main(onboard_args) == cli.EXIT_BLOCKED
        and not storage.landing.table.exists()
    )

    species_file = max((catalog_dir / "species").glob("*.json"))
    species_file.write_text(
        CRANE.replace("crane", "kite") + "\n" + species_file.read_text()
    )
    assert cli.main(onboard_args) == 0
    assert (
        collect_tuples(storage.clean.read(), "species", "individual_id")
        == [("kite", "k")] * 2
    )
    assert {species for species, _ in storage.landing.table.folders()} == {"kite"}
    assert cli.main(["model", "--catalog", str(catalog_dir), *common_args]) == 0


def test_onboarding_errors_are_isolated_per_species(spark, awkward_dir, tmp_path):
    def fake_transport(study_id, name):
        if study_id == 2:
            raise KeyError("no such licence")
        status = 403 if name == "forbidden" else 200
        return status, "timestamp,location_lat,location_long\n2024-05-01 12:00:00,1,2"

    catalog = SourceCatalog.of_dataset(spark, awkward_dir)
    species_df = spark.createDataFrame(
        [*made_up.CATALOG, ("kite", "api")], catalog.species.schema
    )
    updated_catalog = SourceCatalog(species_df, catalog.rosters)
    inputs = Inputs(spark, awkward_dir, fake_transport, source_catalog=updated_catalog)
    rows = [
        fix_row(name, at(), 1, species=s)
        for name in "ab"
        for s in ("crane", "Crane", "kite")
    ]
    table = create_scratch_clean_table(conform_external_tables(clean(spark, rows)))

    report = onboard_species(
        inputs, ["crane", "heron", "kite"], str(tmp_path), table, at()
    )
    columns = (
        "species",
        "is_accepted",
        "roster_size",
        "error_code",
        "record_count",
        "table_rows",
    )
    assert sorted(
        collect_tuples(report.filter("status IS NOT NULL OR NOT is_accepted"), *columns)
    ) == [
        ("Crane", False, 0, None, None, 2),
        ("crane", True, 6, "other", 0, 2),
        ("heron", True, 2, "http_error", 0, 0),
        ("kite", True, 1, None, 1, 1),
    ]
    messages = dict(collect_tuples(report, "species", "error_message"))
    assert (
        "no such licence" in messages["crane"]
        and "403 for 'forbidden'" in messages["heron"]
    )
