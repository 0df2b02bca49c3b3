"""Plan one request per animal from the source catalog and parse the responses into raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.records import (
    csv_fields,
    csv_records,
    csv_values,
    deduplicate_header_names,
)
from trackflow.operators.joins import prepare_lookup
from trackflow.plans.bronze.source import Source, list_catalog_species
from trackflow.session import materialize
from trackflow.sources.dataset import load
from trackflow.sources.failures import Failure
from trackflow.sources.web_service import STATUS_NO_DATA, STATUS_OK

_NAME_FIELD = "individual_local_identifier"
_REQUEST_KEYS = ("individual_id", "study_id")


def plan_requests(catalog: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return one request per distinct animal on each roster of a web service species."""
    return (
        rosters.filter(F.col("species").isin(list_catalog_species(catalog, "api")))
        .select("species", "study_id", F.explode("individuals").alias("individual_id"))
        .filter(F.col("individual_id").isNotNull())
        .distinct()
    )


def resolve_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Determine each request's outcome from its latest attempt, without reading payloads."""
    attempts = responses.groupBy(
        "study_id", F.col(_NAME_FIELD).alias("individual_id")
    ).agg(
        F.count("*").alias("attempts"),
        F.max_by("http_status", "request_id").alias("last_status"),
        F.max_by("requested_at", "request_id").alias("last_requested_at"),
        F.max("request_id").alias("request_id"),
    )
    status = F.col("last_status")
    outcome = (
        F.when(status.isNull(), "unanswered")
        .when(status == STATUS_OK, "fetched")
        .when(status == STATUS_NO_DATA, "skipped")
        .otherwise("refused")
    )
    return requests.join(attempts, ["study_id", "individual_id"], "left").withColumns(
        {"attempts": F.zeroifnull("attempts"), "outcome": outcome}
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each CSV payload into raw records using the payload's own header.

    The requested animal identifier overrides the one in the payload, which can be wrong.
    """
    lines = responses.select(
        "species", "study_id", "individual_id", csv_records("payload").alias("lines")
    )
    header = deduplicate_header_names(csv_values(F.get("lines", 0)))
    records = (
        lines.withColumn("header", header)
        .select("*", F.posexplode_outer("lines").alias("record_no", "line"))
        .drop("lines")
        .filter(F.col("record_no") > 0)
        # Rebalance to avoid skew: one animal's payload can hold most of the records.
        .hint("rebalance")
    )
    other_fields = F.map_filter(
        csv_fields("header", "line"), lambda name, _: name != _NAME_FIELD
    )
    return records.select(
        "species",
        F.col("study_id").alias("source_id"),
        F.col("record_no").cast("long"),
        F.map_concat(
            other_fields, F.create_map(F.lit(_NAME_FIELD), "individual_id")
        ).alias("fields"),
    )


def build_web_service_source(requests: DataFrame, responses: DataFrame) -> Source:
    """Return the fetched records. A refused request fails its whole species with ``http_error``."""
    outcomes = materialize(resolve_request_outcomes(requests, responses))
    error_message = F.format_string(
        "Status %d for '%s' of study %d", "last_status", *_REQUEST_KEYS
    )
    refused = (
        outcomes.filter(F.col("outcome") == "refused")
        .groupBy("species")
        .agg(F.min(error_message))
    )
    failures = {
        label: Failure("http_error", message) for label, message in refused.collect()
    }
    fetched = outcomes.filter(
        (F.col("outcome") == "fetched") & ~F.col("species").isin(list(failures))
    )
    payloads = responses.select("request_id", "payload").join(
        prepare_lookup(fetched), "request_id"
    )
    return Source(decode_responses(payloads), failures)


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every planned request, its outcome and whether its species is blocked from ingestion."""
    requests = plan_requests(
        load(spark, data_dir, "species_catalog"), load(spark, data_dir, "study_rosters")
    )
    outcomes = materialize(
        resolve_request_outcomes(requests, load(spark, data_dir, "api_responses"))
    )
    is_blocked = F.bool_or(F.col("outcome") == "refused").alias("species_blocked")
    blocked_flags = prepare_lookup(outcomes.groupBy("species").agg(is_blocked))
    return outcomes.join(blocked_flags, "species").drop("request_id")
