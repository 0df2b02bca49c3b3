"""Parse CSV export lines into raw records using each file's own header."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.functions.numeric import parse_number
from trackflow.functions.records import csv_fields, csv_values, deduplicate_header_names
from trackflow.operators.joins import broadcast_if_small
from trackflow.plans.bronze.source import Source, list_catalog_species
from trackflow.plans.fixes import POSITION_COLUMNS
from trackflow.session import materialize
from trackflow.sources.failures import Failure

# Maps export column names to their web service equivalents.
HEADER_RENAMES = {
    "location-lat": "location_lat",
    "location-long": "location_long",
    "individual-local-identifier": "individual_local_identifier",
    "individual-taxon-canonical-name": "taxon",
}
_EXPORT_KEYS = ["species", "export_id"]


def parse_export_headers(
    lines: DataFrame, renames: Mapping[str, str] = HEADER_RENAMES
) -> DataFrame:
    """Return one row per export with its normalised ``header``; null if line 1 is missing."""
    rename_map = F.create_map(*map(F.lit, chain(*renames.items()))).cast(
        "map<string,string>"
    )
    names = F.transform(
        csv_values("line_text"), lambda name: F.coalesce(rename_map[name], name)
    )
    header_lines = lines.filter(F.col("line_no") == 1).select(
        *_EXPORT_KEYS, "line_text"
    )
    return (
        header_lines.unionByName(
            lines.select(*_EXPORT_KEYS).distinct(), allowMissingColumns=True
        )
        .groupBy(*_EXPORT_KEYS)
        .agg(F.max("line_text").alias("line_text"))
        .withColumn("names", names)
        .select(*_EXPORT_KEYS, deduplicate_header_names("names").alias("header"))
    )


def build_export_source(
    catalog: DataFrame, lines: DataFrame, renames: Mapping[str, str] = HEADER_RENAMES
) -> Source:
    """Build a source from all export records that have numeric coordinates.

    An export missing either coordinate column fails its whole species with ``missing_column``.
    Headers are broadcast when small enough, so a large export keeps its input partitioning.
    """
    lines = lines.filter(F.col("species").isin(list_catalog_species(catalog, "csv")))
    headers = materialize(parse_export_headers(lines, renames))
    has_required_columns = F.array_size(
        F.array_except(F.lit(list(POSITION_COLUMNS)), "header")
    ).eqNullSafe(0)
    header_width = (
        F.array_size("header") * 2 + F.octet_length(F.array_join("header", "")) / 8
    )
    agg_exprs = (
        F.bool_and(has_required_columns),
        F.count("*"),
        F.zeroifnull(F.ceil(F.max(header_width))),
    )
    by_species = headers.groupBy("species").agg(*agg_exprs)
    header_stats = by_species.toDF("species", "usable", "files", "width").collect()
    header_failure = Failure(
        "missing_column", "An export has no header with both coordinates"
    )
    failures = {row.species: header_failure for row in header_stats if not row.usable}
    max_width = max((row.width for row in header_stats), default=0)
    headers = broadcast_if_small(
        headers, sum(row.files for row in header_stats), max_width
    )

    def has_coordinates(fields: Column) -> Column:
        lat, lon = (parse_number(fields[name]) for name in POSITION_COLUMNS)
        return lat.isNotNull() & lon.isNotNull()

    # A plain filter would be pushed below the projection and parse each line several times.
    valid_fields = F.explode(
        F.filter(F.array(csv_fields("header", "line_text")), has_coordinates)
    )
    records = (
        lines.filter((F.col("line_no") > 1) & ~F.col("species").isin(list(failures)))
        .join(headers, _EXPORT_KEYS)
        .select(
            "species",
            F.col("export_id").alias("source_id"),
            F.col("line_no").alias("record_no"),
            valid_fields.alias("fields"),
        )
    )
    return Source(records, failures)
