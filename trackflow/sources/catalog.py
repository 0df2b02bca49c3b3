"""The source catalog as text that a person can edit, with one JSON object per line.

    <folder>/species/*.json    {"species": "crane", "source_kind": "api"}
    <folder>/rosters/*.json    {"study_id": 7, "species": "crane", "individuals": ["007", "Ada"]}

Add a line to any file, or add a file. Rosters grow with the animals, so Spark checks them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackflow.functions.records import json_records
from trackflow.session import run_concurrently, materialize_table
from trackflow.sources.dataset import SCHEMAS, load
from trackflow.sources.folders import Folder

SOURCE_KINDS = ("api", "csv")
# Hadoop's default local file system writes checksum files, so it rejects files edited by hand.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class CatalogError(ValueError):
    """The catalog is malformed or is missing a requested species."""


@dataclass(frozen=True)
class SourceCatalog:
    """The source type for each species and the animals to fetch from each study."""

    species: DataFrame
    rosters: DataFrame

    @classmethod
    def of_dataset(cls, spark: SparkSession, data_dir: str) -> SourceCatalog:
        return cls(
            load(spark, data_dir, "species_catalog"),
            load(spark, data_dir, "study_rosters"),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> SourceCatalog:
        """Read a validated snapshot. ``CatalogError`` reports a bad line, its file and the reason."""
        common_rules = {
            "species must be quoted text": _json_field_type("species") == "STRING"
        }
        species_rules = common_rules | {
            "source_kind must be api or csv": F.col("entry.source_kind").isin(
                *SOURCE_KINDS
            )
        }
        name_list_types = ("VOID", "ARRAY<VOID>", "ARRAY<STRING>")
        roster_rules = common_rules | {
            "study_id must be a whole number": _json_field_type("study_id") == "BIGINT",
            "individuals must be a list of quoted names": _json_field_type(
                "individuals"
            ).isin(*name_list_types),
        }
        root = Folder(spark, folder)
        tables = run_concurrently(
            spark,
            lambda: _read_entries(
                root / "species", SCHEMAS["species_catalog"], species_rules
            ),
            lambda: _read_entries(
                root / "rosters", SCHEMAS["study_rosters"], roster_rules
            ),
        )
        return cls(*tables)

    def write(self, folder: str) -> None:
        """Write the catalog as JSON Lines. Fail if a catalog already exists in ``folder``."""
        for name, df in (("species", self.species), ("rosters", self.rosters)):
            df.write.options(**_NO_CHECKSUM_OPTIONS).json(
                f"{folder}/{name}", compression="none"
            )

    def only(self, species: Sequence[str]) -> SourceCatalog:
        """Filter the catalog to ``species``, raising ``CatalogError`` if any is not listed."""
        selected_df = self.species.filter(F.col("species").isin(list(species)))
        if unknown := set(species) - {row.species for row in selected_df.collect()}:
            raise CatalogError(f"The catalog does not list {sorted(unknown)}")
        return replace(self, species=selected_df)

    def roster_sizes(self) -> DataFrame:
        """Count the distinct (study, individual) pairs for each species that has a roster."""
        individual_count = F.array_size(
            F.array_distinct(F.array_compact("individuals"))
        )
        return self.rosters.groupBy("species").agg(
            F.sum(individual_count).alias("roster_size")
        )


def _json_field_type(field: str) -> Column:
    """Return the JSON type of a field in ``line``. Missing and null fields are both ``VOID``."""
    value = F.try_variant_get(F.try_parse_json("line"), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))


def _read_entries(folder: Folder, schema: str, rules: dict[str, Column]) -> DataFrame:
    """Parse non-blank lines into rows, enforcing ``rules`` and uniqueness of the first field."""
    if not folder.exists():
        raise CatalogError(f"The catalog has no folder {folder.path}")
    columns = StructType.fromDDL(schema).names
    text_df = folder.spark.read.text(folder.pattern).filter(F.col("value").rlike(r"\S"))
    lines_df = materialize_table(
        text_df.select(F.col("value").alias("line"), "_metadata.file_path")
    )
    lines_df = lines_df.withColumn("entry", F.from_json("line", schema))

    objects = json_records(F.concat(F.lit("["), "line", F.lit("]")))
    fields = F.map_keys(F.get(objects, 0))
    known_fields = F.array_intersect(fields, F.lit(columns))
    rules = {
        "a line must be one JSON object": F.array_size(objects) == 1,
        f"the fields are {', '.join(columns)}, once each": F.size(known_fields)
        == F.size(fields),
    } | rules
    failed_rule = F.coalesce(
        *[
            F.when(~condition.eqNullSafe(True), rule)
            for rule, condition in rules.items()
        ]
    )
    validation_df = lines_df.select(
        "file_path", failed_rule.alias("fault"), F.left("line", F.lit(200))
    )
    if violation := validation_df.filter(F.col("fault").isNotNull()).first():
        raise CatalogError("{}: {}: {}".format(*violation))

    entries_df = lines_df.select("entry.*")
    if (
        duplicate := entries_df.groupBy(columns[0])
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise CatalogError(
            f"{folder.path}: {columns[0]} {duplicate[0]!r} is listed more than once"
        )
    return entries_df
