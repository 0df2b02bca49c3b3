"""Append raw batches only when their columns match the schema of their species."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators.groups import first_per_key
from trackflow.session import materialize, new_scratch_path
from trackflow.sources.dataset import load
from trackflow.sources.json_arrays import JsonArrays, parse_json_arrays
from trackflow.sources.tables import VersionedTable


def batch_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table partitioned by species. Schemas vary by species, so records are maps."""
    return VersionedTable(spark, root, partition_by=["species"])


def append_matching_batches(objects: DataFrame, table: VersionedTable) -> DataFrame:
    """Append batches that exactly match their species' columns and return a per-batch report.

    For a species not yet in the table, the first valid batch by object key defines the schema.
    Batches already in the table are not appended again.
    """
    incoming = parse_json_arrays(objects, _with_species).staged()
    batches = materialize(_summarize_batches(incoming))
    valid_batches = batches.filter(F.col("columns").isNotNull()).select(
        "object_key", "species", "columns"
    )
    candidates = valid_batches.withColumn("is_stored", F.lit(False))
    if table.exists():
        existing_batches = (
            table.read().filter(F.col("record_no") == 1).select(valid_batches.columns)
        )
        candidates = candidates.unionByName(
            existing_batches.withColumn("is_stored", F.lit(True))
        )
        valid_batches = valid_batches.join(existing_batches, "object_key", "left_anti")

    first_batches = first_per_key(
        candidates, ["species"], [F.desc("is_stored"), "object_key"]
    )
    expected_schemas = materialize(
        first_batches.select("species", F.col("columns").alias("expected"))
    )
    accepted = valid_batches.join(expected_schemas, "species").filter(
        F.col("columns") == F.col("expected")
    )
    records = incoming.records.join(
        accepted.select("object_key", "columns"), "object_key"
    )
    # Store the column list on each batch's first record for schema checks in later calls.
    table.append(
        records.withColumn("columns", F.when(F.col("record_no") == 1, F.col("columns")))
    )

    row_counts = table.read().groupBy("object_key").agg(F.count("*").alias("found"))
    return _build_append_report(
        batches.join(expected_schemas, "species", "left").join(
            row_counts, "object_key", "left"
        )
    )


def _with_species(objects: DataFrame) -> DataFrame:
    return objects.withColumn("species", F.substring_index("object_key", "/", 1))


def _summarize_batches(incoming: JsonArrays) -> DataFrame:
    """Return each batch with its sorted field names in ``columns``; null if it has no records."""
    batch_columns = (
        incoming.records.select(
            "object_key", F.explode_outer(F.map_keys("fields")).alias("name")
        )
        .distinct()
        .groupBy("object_key")
        .agg(F.sort_array(F.collect_list("name")).alias("columns"))
    )
    return incoming.files.join(batch_columns, "object_key", "left")


def _build_append_report(batches: DataFrame) -> DataFrame:
    status = (
        F.when(~F.col("is_readable"), "unreadable")
        .when(F.col("columns").isNull(), "empty")
        .when(F.col("columns") == F.col("expected"), "appended")
        .otherwise("rejected")
    )

    def diff_columns(left: str, right: str) -> Column:
        return F.when(status == "rejected", F.array_except(left, right)).otherwise(
            F.array()
        )

    return batches.select(
        "object_key",
        "species",
        status.alias("status"),
        F.zeroifnull("found").alias("rows_appended"),
        diff_columns("expected", "columns").alias("missing_columns"),
        diff_columns("columns", "expected").alias("extra_columns"),
    )


def schema_checked_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw objects to an empty table with schema checks and report each one's outcome."""
    table = batch_table(spark, new_scratch_path(spark, "batches"))
    return append_matching_batches(load(spark, data_dir, "bronze_objects"), table)
