"""Cleaning rules that turn raw records into typed, complete and deduplicated fixes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.functions.numeric import is_finite, non_negative_or_null, parse_number
from trackflow.keys import FIX_KEY
from trackflow.operators.groups import first_per_key, top_n_per_key
from trackflow.operators.joins import broadcast_if_small
from trackflow.plans.fixes import POSITION_COLUMNS
from trackflow.session import materialize
from trackflow.sources.dataset import RAW_FIXES_CAPTURED_ON, load

CLEAN_COLUMNS = (*FIX_KEY, *POSITION_COLUMNS, "ground_speed", "taxon", "ingest_date")
LANDING_DAY_KEYS = ("species", "landing_date")


def normalize_records(records: DataFrame) -> DataFrame:
    """Parse the timestamp, sanitise the speed, and replace the provider's id with the animal name."""
    return records.withColumns(
        {
            "individual_id": F.col("individual_local_identifier"),
            "fix_time": utc.parse_instant("time_text"),
            "ground_speed": non_negative_or_null(parse_number("ground_speed")),
        }
    )


def has_position() -> Column:
    """Check that both coordinates are finite. Out-of-range values pass so they can be reported."""
    return is_finite("location_lat") & is_finite("location_long")


def get_complete_records(records: DataFrame) -> DataFrame:
    """Return the normalised records that have both a timestamp and a position."""
    return normalize_records(records).filter(
        F.col("fix_time").isNotNull() & has_position()
    )


def clean_records(
    records: DataFrame,
    order_by: Sequence[Column],
    ingest_date: date,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the first complete record per fix by ``order_by``, with the clean and ``keep`` columns.

    Incomplete records are dropped before deduplication so they cannot displace a valid duplicate.
    Null individual ids are retained and compare as equal; the quality gate reports them.
    """
    deduplicated = first_per_key(get_complete_records(records), FIX_KEY, order_by)
    with_ingest_date = deduplicated.withColumn(
        "ingest_date", F.lit(ingest_date.isoformat())
    )
    return with_ingest_date.select(*CLEAN_COLUMNS, *keep)


def landing_order() -> list[Column]:
    """Return the deduplication order for ``raw_fixes``: latest landing first, then record order."""
    return [F.desc("landed_at"), F.asc("record_id")]


def filter_latest_landing_days(raw: DataFrame, days: int = 1) -> DataFrame:
    """Return records from each species' latest landing days; ``day_rank`` 1 is the most recent.

    Every landing is a full snapshot, so most of ``raw`` belongs to older days. The ``landed_at``
    predicate is pushed down to the scan to skip those files, which the join alone would not do.
    """
    dated = raw.withColumn("landing_date", utc.date("landed_at"))
    landings = dated.groupBy(*LANDING_DAY_KEYS).agg(F.min("landed_at").alias("began"))
    latest_days = materialize(
        top_n_per_key(landings, ["species"], [F.desc("landing_date")], days, "day_rank")
    )
    day_count, cutoff_micros = latest_days.agg(
        F.count("*"), F.unix_micros(F.min("began"))
    ).first()
    recent = dated.filter(
        F.col("landed_at") >= F.timestamp_micros(F.lit(cutoff_micros or 0))
    )
    return recent.join(
        broadcast_if_small(latest_days.drop("began"), day_count), list(LANDING_DAY_KEYS)
    )


def clean_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fixes from each species' latest landing day."""
    latest_records = filter_latest_landing_days(load(spark, data_dir, "raw_fixes"))
    return clean_records(latest_records, landing_order(), RAW_FIXES_CAPTURED_ON)
