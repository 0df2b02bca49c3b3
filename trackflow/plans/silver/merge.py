"""Upsert new, late-arriving and corrected fixes from the feed into the clean table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.numeric import non_negative_or_null
from trackflow.keys import FIX_KEY
from trackflow.operators.groups import first_per_key
from trackflow.operators.joins import broadcast_if_small, prepare_lookup
from trackflow.plans.fixes import filter_named_fixes
from trackflow.plans.silver.cleaning import CLEAN_COLUMNS, has_position
from trackflow.plans.silver.table import (
    MEASUREMENT_COLUMNS,
    with_stored_prefix,
    differs_from_stored,
    create_scratch_clean_table,
)
from trackflow.session import materialize_with_count
from trackflow.sources.dataset import SOURCES_CAPTURED_AT, load
from trackflow.sources.tables import VersionedTable


def get_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Keep deliveries with an individual id, timestamp and position, and sanitise their speed."""
    valid = filter_named_fixes(feed).filter(
        F.col("fix_time").isNotNull() & has_position()
    )
    return valid.withColumn("ground_speed", non_negative_or_null("ground_speed"))


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per fix. Corrections have a higher delivery id than the original."""
    return first_per_key(deliveries, FIX_KEY, [F.desc("delivery_id")])


def _find_changes(
    stored: DataFrame, feed: DataFrame, ingest_date: date
) -> tuple[DataFrame, int]:
    """Return the rows to insert or update, tagged with ``merge_action``, and their count."""
    deliveries = get_valid_deliveries(feed)
    # Most deliveries are past the table's high-water mark; only the rest can match a stored fix.
    max_fix_time = stored.agg(F.max("fix_time")).scalar()
    late_keys = prepare_lookup(
        deliveries.filter(F.col("fix_time") <= max_fix_time).select(*FIX_KEY).distinct()
    )
    passthrough_columns = [
        c
        for c in stored.columns
        if c not in (*FIX_KEY, *MEASUREMENT_COLUMNS, "ingest_date")
    ]
    matched = with_stored_prefix(
        stored.join(late_keys, list(FIX_KEY), "left_semi"), *passthrough_columns
    )

    action = F.when(F.col("stored_location_lat").isNull(), "inserted").otherwise(
        "updated"
    )
    return materialize_with_count(
        deduplicate_deliveries(deliveries)
        .join(matched, list(FIX_KEY), "left")
        .filter(differs_from_stored())
        .select(
            *FIX_KEY,
            *MEASUREMENT_COLUMNS,
            *[
                F.col(f"stored_{column}").alias(column)
                for column in passthrough_columns
            ],
            F.lit(ingest_date.isoformat()).alias("ingest_date"),
            action.alias("merge_action"),
        )
    )


def merge_feed(table: VersionedTable, feed: DataFrame, ingest_date: date) -> DataFrame:
    """Atomically upsert new and changed fixes, and return their keys and ``merge_action``.

    Only partitions with changes are rewritten, so merging the same feed again is a no-op.
    """
    changes, change_count = _find_changes(table.read(), feed, ingest_date)
    table.merge(changes.drop("merge_action"), FIX_KEY)
    return broadcast_if_small(changes.select(*FIX_KEY, "merge_action"), change_count)


def preview_merge(stored: DataFrame, feed: DataFrame, ingest_date: date) -> DataFrame:
    """Return the table as ``merge_feed`` would leave it, without copying or writing stored rows."""
    changes, change_count = _find_changes(stored, feed, ingest_date)
    unchanged = stored.join(
        broadcast_if_small(changes.select(*FIX_KEY), change_count),
        list(FIX_KEY),
        "left_anti",
    )
    return unchanged.unionByName(changes.drop("merge_action"))


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and return the clean table with each row's ``merge_action``."""
    table = create_scratch_clean_table(
        load(spark, data_dir, "silver_fixes"), by_month=True
    )
    actions = merge_feed(
        table, load(spark, data_dir, "fix_feed"), SOURCES_CAPTURED_AT.date()
    )
    merged = table.read().join(actions, list(FIX_KEY), "left")
    return merged.select(*CLEAN_COLUMNS, "merge_action").fillna(
        {"merge_action": "kept"}
    )
