"""Audit the cleaning of raw records and detect changes between consecutive weekly snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.keys import FIX_KEY
from trackflow.operators.groups import first_per_key
from trackflow.operators.joins import join_null_safe, prepare_lookup
from trackflow.plans.fixes import POSITION_COLUMNS
from trackflow.plans.silver.cleaning import (
    LANDING_DAY_KEYS,
    get_complete_records,
    has_position,
    landing_order,
    filter_latest_landing_days,
)
from trackflow.session import materialize_table, new_scratch_path
from trackflow.sources.dataset import load
from trackflow.sources.tables import VersionedTable

DROP_REASONS = ("bad_time", "no_position", "duplicates")


def audit_cleaning(raw: DataFrame, quarantine: VersionedTable) -> DataFrame:
    """Count records by cleaning outcome for each species and landing day.

    Dropped records are written to ``quarantine`` in their raw form, with a ``reason`` column.
    """
    dated = raw.withColumn("landing_date", utc.date("landed_at"))
    complete = get_complete_records(
        dated.withColumn("had_speed", F.col("ground_speed").isNotNull())
    )
    deduplicated = materialize_table(
        first_per_key(complete, [*FIX_KEY, "landing_date"], landing_order()).select(
            *LANDING_DAY_KEYS,
            "record_id",
            F.lit("kept").alias("reason"),
            (F.col("had_speed") & F.col("ground_speed").isNull()).alias("lost_speed"),
            F.col("individual_id").isNull().alias("is_unnamed"),
        )
    )
    drop_reason = (
        F.when(utc.parse_instant("time_text").isNull(), "bad_time")
        .when(~has_position(), "no_position")
        .otherwise("duplicates")
    )
    # Join on the unique record id to avoid skew from heavily duplicated fixes.
    quarantine.overwrite(
        dated.join(deduplicated, "record_id", "left_anti").withColumn(
            "reason", drop_reason
        )
    )

    dropped = quarantine.read().select(*LANDING_DAY_KEYS, "reason")
    return (
        deduplicated.unionByName(dropped, allowMissingColumns=True)
        .groupBy(*LANDING_DAY_KEYS)
        .agg(
            F.count("*").alias("raw_records"),
            *[
                F.count_if(F.col("reason") == name).alias(name)
                for name in (*DROP_REASONS, "kept")
            ],
            F.count_if("lost_speed").alias("speeds_nulled"),
            F.count_if("is_unnamed").alias("null_ids"),
        )
    )


def find_conflicts(records: DataFrame) -> DataFrame:
    """Return fixes with conflicting positions, along with the record that deduplication keeps."""
    complete = get_complete_records(records)
    conflict_keys = (
        complete.groupBy(*FIX_KEY)
        .agg(*[(F.min(axis) != F.max(axis)).alias(axis) for axis in POSITION_COLUMNS])
        .filter(F.col("location_lat") | F.col("location_long"))
    )
    conflicts = materialize_table(
        join_null_safe(
            complete,
            prepare_lookup(conflict_keys.select(*FIX_KEY)),
            FIX_KEY,
            "left_semi",
        ).select(*FIX_KEY, *POSITION_COLUMNS, "landed_at", "record_id")
    )
    deduplicated = first_per_key(conflicts, FIX_KEY, landing_order()).select(
        *FIX_KEY,
        F.col("record_id").alias("kept_record_id"),
        F.col("location_lat").alias("kept_lat"),
        F.col("location_long").alias("kept_lon"),
    )
    return (
        join_null_safe(
            conflicts.groupBy(*FIX_KEY, *POSITION_COLUMNS).count(),
            deduplicated,
            FIX_KEY,
        )
        .groupBy(*FIX_KEY)
        .agg(
            F.sum("count").alias("record_count"),
            F.count("*").alias("position_count"),
            F.min("kept_record_id").alias("kept_record_id"),
            F.max(geo.planar_degrees(("kept_lat", "kept_lon"), POSITION_COLUMNS)).alias(
                "max_offset_deg"
            ),
        )
    )


def diff_latest_landings(raw: DataFrame) -> DataFrame:
    """Return the fixes added, removed or moved between each species' two latest landing days."""
    recent = filter_latest_landing_days(raw, days=2)
    comparable_species = prepare_lookup(
        recent.filter(F.col("day_rank") == 2).select("species").distinct()
    )
    records = get_complete_records(
        recent.join(comparable_species, "species", "left_semi")
    )
    snapshots = first_per_key(records, [*FIX_KEY, "day_rank"], landing_order())
    pivoted = snapshots.groupBy(*FIX_KEY).agg(
        *[
            F.max(F.when(F.col("day_rank") == rank, F.col(column))).alias(
                f"{prefix}_{axis}"
            )
            for prefix, rank in (("old", 2), ("new", 1))
            for axis, column in zip(("lat", "lon"), POSITION_COLUMNS)
        ]
    )
    has_moved = (F.col("old_lat") != F.col("new_lat")) | (
        F.col("old_lon") != F.col("new_lon")
    )
    change_kind = (
        F.when(F.col("old_lat").isNull(), "added")
        .when(F.col("new_lat").isNull(), "removed")
        .when(has_moved, "moved")
    )
    return pivoted.filter(change_kind.isNotNull()).select(
        *FIX_KEY,
        change_kind.alias("change_kind"),
        "old_lat",
        "old_lon",
        "new_lat",
        "new_lon",
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained record counts and drop counts by reason for each landing day."""
    quarantine = VersionedTable(spark, new_scratch_path(spark, "quarantine"))
    return audit_cleaning(load(spark, data_dir, "raw_fixes"), quarantine)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landing day's fixes whose duplicates have conflicting positions."""
    return find_conflicts(
        filter_latest_landing_days(load(spark, data_dir, "raw_fixes"))
    )


def landing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change set between the previous and latest full snapshots."""
    return diff_latest_landings(load(spark, data_dir, "raw_fixes"))
