"""Clean table storage: layout, per-species partition overwrites and version diffs."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackflow.keys import ANIMAL_KEY, FIX_KEY
from trackflow.operators.joins import join_null_safe
from trackflow.plans.fixes import POSITION_COLUMNS
from trackflow.plans.silver.cleaning import clean_fixes
from trackflow.session import run_concurrently, new_scratch_path
from trackflow.sources.dataset import SCHEMAS, load
from trackflow.sources.tables import VersionedTable

# A fix counts as changed when any of these columns differs.
MEASUREMENT_COLUMNS = (*POSITION_COLUMNS, "ground_speed")
# Map column that preserves source fields outside the standard schema.
EXTRA_FIELDS_COLUMN = "extra_fields"

_OPTIONAL_COLUMNS = ("ground_speed", "taxon")


def clean_table(
    spark: SparkSession,
    root: str,
    file_format: str = "parquet",
    view: str | None = None,
    by_month: bool = True,
) -> VersionedTable:
    """Return the clean table, partitioned by species and sorted by animal and time for file skipping.

    Monthly partitions keep a merge from rewriting a species' full history. They are unnecessary
    if species are only ever overwritten in full.
    """
    sort_columns = ["individual_id", "fix_time"]
    month_of = "fix_time" if by_month else None
    table = VersionedTable(spark, root, ["species"], sort_columns, file_format)
    return replace(table, month_of=month_of, view=view)


def with_extra_columns(fixes: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Extract the given extra fields as typed columns. Values that cannot be cast become null."""
    return fixes.withColumns(
        {
            name: F.col(EXTRA_FIELDS_COLUMN)[name].try_cast(dtype)
            for name, dtype in types.items()
        }
    )


def conform_external_tables(*tables: DataFrame) -> DataFrame:
    """Conform externally cleaned tables (e.g. one per species) to the clean schema and union them.

    ``timestamp`` is accepted as an alias for ``fix_time``, missing optional columns become null,
    and any additional columns are stored as strings in the extra fields map.
    """
    schema = StructType.fromDDL(SCHEMAS["silver_fixes"])

    def conform_schema(fixes: DataFrame) -> DataFrame:
        fixes = fixes.withColumnRenamed("timestamp", "fix_time").withColumns(
            {
                name: F.lit(None)
                for name in _OPTIONAL_COLUMNS
                if name not in fixes.columns
            }
        )
        extra_names = [name for name in fixes.columns if name not in schema.names]
        string_values = F.array(
            *[F.col(f"`{name}`").cast("string") for name in extra_names]
        )
        extras = F.map_from_arrays(F.lit(extra_names), string_values).cast(
            "map<string,string>"
        )
        typed_columns = [F.col(field.name).cast(field.dataType) for field in schema]
        return fixes.select(*typed_columns, extras.alias(EXTRA_FIELDS_COLUMN))

    return reduce(DataFrame.unionByName, map(conform_schema, tables))


def create_scratch_clean_table(
    fixes: DataFrame, by_month: bool = False
) -> VersionedTable:
    """Create a scratch clean table from ``fixes``, keeping their order unless ``by_month`` is set."""
    spark = fixes.sparkSession
    table = clean_table(spark, new_scratch_path(spark, "clean"), by_month=by_month)
    # Monthly partitioning needs the sort's shuffle, or every task would write to every partition.
    (table if by_month else replace(table, order_by=())).overwrite(fixes)
    return table


def with_stored_prefix(fixes: DataFrame, *columns: str) -> DataFrame:
    """Select the fix key, plus the measurements and ``columns`` aliased as ``stored_<name>``."""
    return fixes.select(
        *FIX_KEY,
        *[F.col(c).alias(f"stored_{c}") for c in (*MEASUREMENT_COLUMNS, *columns)],
    )


def differs_from_stored() -> Column:
    return reduce(
        or_, [~F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in MEASUREMENT_COLUMNS]
    )


def compare_versions(
    table: VersionedTable, old_version: int, new_version: int
) -> DataFrame:
    """Count the fixes added, removed and changed per animal between two table versions.

    Partitions with the same files in both versions are counted without a join.
    """
    old_folders = table.folders(old_version)
    new_folders = table.folders(new_version)
    unchanged_partitions = {
        key for key, folders in old_folders.items() if new_folders.get(key) == folders
    }
    changed_partitions = (
        old_folders.keys() | new_folders.keys()
    ) - unchanged_partitions

    old = with_stored_prefix(table.read(changed_partitions, old_version))
    new = table.read(changed_partitions, new_version)
    compared = join_null_safe(new, old, FIX_KEY, "full").select(
        *ANIMAL_KEY,
        F.col("stored_location_lat").isNotNull().alias("in_old"),
        F.col("location_lat").isNotNull().alias("in_new"),
        differs_from_stored().alias("differs"),
    )
    unchanged = table.read(unchanged_partitions, new_version).select(
        *ANIMAL_KEY, F.lit(True), F.lit(True), F.lit(False)
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    return (
        compared.union(unchanged)
        .groupBy(*ANIMAL_KEY)
        .agg(
            F.count_if(in_old).alias("rows_before"),
            F.count_if(in_new).alias("rows_after"),
            F.count_if(~in_old).alias("added"),
            F.count_if(~in_new).alias("removed"),
            F.count_if(in_old & in_new & F.col("differs")).alias("changed"),
        )
    )


def _publish_latest_landing(spark: SparkSession, data_dir: str) -> VersionedTable:
    stored = load(spark, data_dir, "silver_fixes")
    table, cleaned = run_concurrently(
        spark,
        lambda: create_scratch_clean_table(stored),
        lambda: clean_fixes(spark, data_dir),
    )
    table.replace_partitions(cleaned)
    return table


def silver_replace_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after overwriting the partitions of the newly cleaned species."""
    return _publish_latest_landing(spark, data_dir).read()


def silver_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-animal changes from the partition overwrite to expose silent data loss."""
    table = _publish_latest_landing(spark, data_dir)
    return compare_versions(table, table.version() - 1, table.version())
