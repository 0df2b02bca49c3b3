"""The input tables of a telemetry dataset: a folder with one Parquet path per table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from trackflow.session import create_local_dataframe
from trackflow.sources.folders import Folder

SCHEMAS = {
    "species_catalog": "species string, source_kind string",
    "study_rosters": "study_id bigint, species string, individuals array<string>",
    "api_responses": (
        "request_id bigint, study_id bigint, individual_local_identifier string, "
        "requested_at timestamp, http_status int, payload string"
    ),
    "export_lines": "export_id bigint, line_no bigint, species string, line_text string",
    "bronze_objects": "object_key string, payload string",
    "raw_fixes": (
        "record_id bigint, species string, landed_at timestamp, individual_id bigint, "
        "individual_local_identifier string, time_text string, location_lat double, "
        "location_long double, ground_speed string, taxon string, field_note string"
    ),
    "silver_fixes": (
        "species string, individual_id string, fix_time timestamp, location_lat double, "
        "location_long double, ground_speed double, taxon string, ingest_date string"
    ),
    "fix_feed": (
        "delivery_id bigint, received_at timestamp, species string, individual_id string, "
        "fix_time timestamp, location_lat double, location_long double, ground_speed double"
    ),
    "scoring_runs": (
        "run_id string, experiment string, start_time timestamp, run_status string, "
        "dtw_window int, anomaly_threshold_std double, mean_dtw_distance double, "
        "std_dtw_distance double, anomaly_threshold double, anomaly_rate double, "
        "total_individuals bigint, anomaly_count bigint"
    ),
}
_EDITABLE = ("species_catalog", "study_rosters")

# The tables were captured in different weeks. Jobs take the as-of time as an argument; the built-in
# queries pass these values so that their results do not depend on the run date.
RAW_FIXES_CAPTURED_ON = date(2025, 3, 17)
ARCHIVE_CAPTURED_ON = date(2025, 3, 31)
SOURCES_CAPTURED_AT = datetime(2025, 4, 6, tzinfo=UTC)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table with its declared schema.

    The catalog and rosters are maintained by hand, so each may be a JSON array in ``<table>.json``.
    """
    reader = spark.read.schema(SCHEMAS[table])
    if table in _EDITABLE and (Folder(spark, data_dir) / f"{table}.json").exists():
        return reader.json(f"{data_dir}/{table}.json", multiLine=True, mode="FAILFAST")
    return reader.parquet(f"{data_dir}/{table}.parquet")


def load_if_present(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like ``load``, but return an empty DataFrame if the table's Parquet path does not exist."""
    if (Folder(spark, data_dir) / f"{table}.parquet").exists():
        return load(spark, data_dir, table)
    return create_local_dataframe(spark, [], SCHEMAS[table])
