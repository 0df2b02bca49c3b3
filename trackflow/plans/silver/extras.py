"""Clean tables that store each extra source field as a typed column.

Source schemas differ in both field names and types, so each species has its own table.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.records import (
    is_marked_number,
    marked_json_records,
    strip_type_marker,
)
from trackflow.keys import FIX_KEY
from trackflow.plans.bronze.source import (
    CORE_FIELDS,
    list_catalog_species,
    core_columns,
)
from trackflow.plans.silver.cleaning import CLEAN_COLUMNS, clean_records
from trackflow.plans.silver.table import EXTRA_FIELDS_COLUMN, create_scratch_clean_table
from trackflow.session import (
    run_concurrently,
    exact_names,
    create_local_dataframe,
    materialize_table,
    new_scratch_path,
)
from trackflow.sources.archive import RawArchive, restore_archive
from trackflow.sources.dataset import ARCHIVE_CAPTURED_ON, SCHEMAS, load
from trackflow.sources.failures import Failure, one_by_one
from trackflow.sources.tables import VersionedTable, quoted

logger = logging.getLogger(__name__)

COLUMN_TYPES = ("bigint", "double", "boolean", "string")
# A source above this limit is assumed to encode data in its field names, and its species fails.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class SpeciesTables:
    """One clean table per species under ``root``, ordered by animal and time.

    Read a table within ``exact_names`` if two of its source's fields differ only in case.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def table(self, species: str) -> VersionedTable:
        root = f"{self.root}/species-{quote(species, safe='')}"
        return VersionedTable(
            self.spark, root, (), ["individual_id", "fix_time"], self.file_format
        )


def infer_extra_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type per species and extra field ``name`` from its type-marked values.

    Quoted strings are never numeric. Nulls fit any type, and an all-null field defaults to string.
    """
    value = F.col("value")
    is_integer = (
        value.rlike(r"\A-?\d+\|\z")
        & strip_type_marker(value).try_cast("bigint").isNotNull()
    )
    column_type = (
        F.when(F.count(value) == 0, "string")
        .when(F.count_if(is_integer) == F.count(value), "bigint")
        .when(F.bool_and(is_marked_number(value)), "double")
        .when(F.bool_and(value.isin("true", "false")), "boolean")
        .otherwise("string")
    )
    values = records.select(
        "species", F.explode(EXTRA_FIELDS_COLUMN).alias("name", "value")
    )
    return values.groupBy("species", "name").agg(column_type.alias("column_type"))


def refresh_species_tables(
    archive: RawArchive, tables: SpeciesTables, species: Sequence[str], run_date: date
) -> dict[str, Failure]:
    """Overwrite each species' table with its cleaned latest landing day and return the failures.

    The schema is inferred from all of that day's records, including dropped ones. A species that
    fails or has no valid rows keeps its table. All species are parsed and cleaned in one pass.
    """
    latest = replace(archive, parse=marked_json_records).newest_days(species)
    extras = F.map_filter(
        "fields", lambda name, _: ~name.isin(*CORE_FIELDS, *CLEAN_COLUMNS)
    )
    unmarked_fields = F.transform_values(
        "fields", lambda _, value: strip_type_marker(value)
    )
    records = latest.records.withColumns(
        {EXTRA_FIELDS_COLUMN: extras, "fields": unmarked_fields}
    )
    typed = records.withColumns(core_columns())
    cleaned = clean_records(
        typed, latest.reading_order, run_date, keep=[EXTRA_FIELDS_COLUMN]
    )
    staging_table, inferred_types = run_concurrently(
        tables.spark,
        lambda: create_scratch_clean_table(cleaned),
        lambda: materialize_table(infer_extra_column_types(records)),
    )

    def write_species_table(labels: list[str]) -> None:
        (label,) = labels
        fields = (
            inferred_types.filter(F.col("species") == label)
            .drop("species")
            .take(MAX_COLUMNS + 1)
        )
        if len(fields) > MAX_COLUMNS:
            raise ValueError(f"The source has more than {MAX_COLUMNS} different fields")
        columns = [
            strip_type_marker(F.col(EXTRA_FIELDS_COLUMN)[name]).cast(dtype).alias(name)
            for name, dtype in sorted(fields)
        ]
        tables.table(label).overwrite(
            staging_table.read([labels]).select(*CLEAN_COLUMNS, *columns)
        )

    write_tasks = [
        partial(one_by_one, write_species_table, partition)
        for partition in staging_table.folders()
    ]
    failures = latest.failures_among(species)
    with exact_names(tables.spark):
        for write_failures in run_concurrently(tables.spark, *write_tasks):
            failures |= write_failures
    for label, failure in failures.items():
        logger.warning("Kept the table of %s: %s", label, failure.message)
    return failures


def extra_values(fixes: DataFrame) -> DataFrame:
    """Unpivot a species' table to a common schema with one row per fix and non-null extra field."""
    entry_fields = {"column_name": "string", "column_type": "string"}
    entry_fields |= {f"{dtype}_value": dtype for dtype in COLUMN_TYPES}
    entry_schema = ", ".join(f"{name}: {dtype}" for name, dtype in entry_fields.items())
    entries = [
        F.struct(
            F.lit(name),
            F.lit(column_type),
            *[
                F.col(quoted(name)) if dtype == column_type else F.lit(None)
                for dtype in COLUMN_TYPES
            ],
        ).cast(f"struct<{entry_schema}>")
        for name, column_type in fixes.dtypes
        if name not in CLEAN_COLUMNS
    ]
    unpivoted = fixes.select(
        *FIX_KEY, F.inline(F.array(*entries).cast(f"array<struct<{entry_schema}>>"))
    )
    return unpivoted.dropna(
        how="all", subset=[f"{dtype}_value" for dtype in COLUMN_TYPES]
    )


def silver_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw archive into typed tables and return their extra fields in long format."""
    species = list_catalog_species(load(spark, data_dir, "species_catalog"))
    tables = SpeciesTables(spark, new_scratch_path(spark, "species-tables"))
    refresh_species_tables(
        restore_archive(spark, data_dir), tables, species, ARCHIVE_CAPTURED_ON
    )
    with exact_names(spark):
        species_dfs = [
            table.read() for table in map(tables.table, species) if table.exists()
        ]
        unpivoted_dfs = map(
            extra_values,
            species_dfs or [create_local_dataframe(spark, [], SCHEMAS["silver_fixes"])],
        )
        return materialize_table(reduce(DataFrame.union, unpivoted_dfs))
