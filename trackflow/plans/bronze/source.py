"""Definitions shared by all source kinds: catalog lookup, raw records and their core fields."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.functions.numeric import parse_number
from trackflow.sources.failures import Failure

# Source fields that either become columns in the cleaned table or are dropped during cleaning.
CORE_FIELDS = (
    "individual_id",
    "individual_local_identifier",
    "timestamp",
    "location_lat",
    "location_long",
    "ground_speed",
    "taxon",
)


class Source(NamedTuple):
    """Raw records and per-species failures from reading one kind of source."""

    # ``species``, ``source_id``, ``record_no`` and the ``fields`` map. Excludes failed species.
    records: DataFrame
    failures: dict[str, Failure]


def list_catalog_species(
    catalog: DataFrame, source_kind: str | None = None
) -> list[str]:
    """List the configured species. Collecting is safe: the catalog does not grow with the data."""
    rows = catalog.collect()
    return sorted(row.species for row in rows if source_kind in (None, row.source_kind))


def core_columns() -> dict[str, Column]:
    """Extract the core columns from the ``fields`` map. Only coordinates are parsed here."""
    fields = F.col("fields")
    return {
        "individual_local_identifier": fields["individual_local_identifier"],
        "time_text": fields["timestamp"],
        "location_lat": parse_number(fields["location_lat"]),
        "location_long": parse_number(fields["location_long"]),
        "ground_speed": fields["ground_speed"],
        "taxon": fields["taxon"],
    }


def extra_fields() -> Column:
    """Return all non-core fields as a map."""
    return F.map_filter("fields", lambda name, _: ~name.isin(*CORE_FIELDS))
