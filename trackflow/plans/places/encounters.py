"""Pairwise animal encounters and flock detection from repeated contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.graphs import connected_components
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.proximity import find_contacts
from trackflow.plans.fixes import filter_plausible_fixes
from trackflow.session import materialize
from trackflow.sources.dataset import load

CONTACT_KM = 1.0
CONTACT_MINUTES = 30


def summarize_encounters(
    fixes: DataFrame, max_km: float = CONTACT_KM, max_minutes: float = CONTACT_MINUTES
) -> DataFrame:
    """Return one summary row per pair of animals, of any species, with at least one contact."""
    pair_columns = [
        F.col(f"{side}.{field}").alias(f"{name}_{side}")
        for side in "ab"
        for name, field in zip(("species", "individual"), ANIMAL_KEY)
    ]
    return (
        find_contacts(filter_plausible_fixes(fixes), max_km, max_minutes)
        .groupBy(*pair_columns)
        .agg(
            F.count("*").alias("contact_count"),
            F.count_distinct(utc.date("contact_time")).alias("contact_days"),
            F.min("contact_time").alias("first_contact"),
            F.max("contact_time").alias("last_contact"),
            F.min("distance_km").alias("min_distance_km"),
        )
    )


def find_flocks(fixes: DataFrame, min_contact_days: int = 10) -> DataFrame:
    """Assign each animal to a group using connected components of repeated same-species contacts."""
    fixes = filter_plausible_fixes(fixes)
    edges = materialize(
        find_contacts(fixes, CONTACT_KM, CONTACT_MINUTES, same=["species"])
        .groupBy("a", "b")
        .agg(F.count_distinct(utc.date("contact_time")).alias("days"))
        .filter(F.col("days") >= min_contact_days)
        .withColumns({"source": F.to_json("a"), "target": F.to_json("b")})
    )
    members = materialize(
        edges.select(F.explode(F.array("a", "b")).alias("animal"))
        .groupBy("animal")
        .agg(F.count("*").alias("link_count"))
        .select("animal.*", "link_count", F.to_json("animal").alias("node"))
        .join(connected_components(edges), "node")
    )
    groups = members.groupBy("component").agg(
        F.min("individual_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        fixes.select(*ANIMAL_KEY)
        .distinct()
        .join(
            members.join(prepare_lookup(groups), "component"), list(ANIMAL_KEY), "left"
        )
        .select(
            *ANIMAL_KEY,
            F.coalesce("group_id", "individual_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.zeroifnull("link_count").alias("link_count"),
        )
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of animals recorded within 1 km and 30 minutes of each other."""
    return summarize_encounters(load(spark, data_dir, "silver_fixes"))


def travel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flock membership. Tracks within a flock are not independent evidence for a corridor."""
    return find_flocks(load(spark, data_dir, "silver_fixes"))
