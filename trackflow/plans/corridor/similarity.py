"""Track similarity search using the DTW distance between weekly latitude profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.groups import collect_by, collect_ordered_list, top_n_per_key
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.neighbours import find_nearest_sequences
from trackflow.operators.quantiles import exact_medians
from trackflow.operators.warping import dtw_distance
from trackflow.plans.corridor.scores import DEFAULT_SCORING_CONFIG, score_animals
from trackflow.plans.fixes import LATITUDE, filter_named_fixes
from trackflow.session import run_concurrently, materialize, get_task_count
from trackflow.sources.dataset import load


def build_weekly_profiles(fixes: DataFrame) -> DataFrame:
    """Compute each scorable animal's median latitude per seven-day bucket, pooled across years."""
    bucketed_fixes = filter_named_fixes(fixes).withColumn(
        "block", utc.week_of_year("fix_time")
    )
    profiles = collect_by(
        exact_medians(bucketed_fixes, [*ANIMAL_KEY, "block"], LATITUDE),
        ANIMAL_KEY,
        collect_ordered_list("lat", "block").alias("profile"),
        F.sum("fix_count").alias("fix_count"),
        tasks=get_task_count(fixes.sparkSession, fixes.count()),
    )
    return profiles.filter(F.col("fix_count") >= DEFAULT_SCORING_CONFIG.min_fixes).drop(
        "fix_count"
    )


def find_outlier_neighbours(
    fixes: DataFrame, num_outliers: int = 10, num_neighbours: int = 5
) -> DataFrame:
    """Find the exact nearest neighbours of the animals farthest from each species' corridor.

    Profiles are compared only with their species' top outliers, so the cost is linear in the
    number of animals.
    """
    profiles, scores = run_concurrently(
        fixes.sparkSession,
        lambda: materialize(build_weekly_profiles(fixes)),
        lambda: score_animals(fixes),
    )
    outlier_order = [F.desc("dtw_distance"), "individual_id"]
    outliers = top_n_per_key(scores, ["species"], outlier_order, num_outliers, "place")
    outliers = prepare_lookup(
        profiles.join(outliers, list(ANIMAL_KEY), "left_semi"), utc.MAX_WEEKS_OF_YEAR
    )
    distances = (
        profiles.toDF("species", "neighbour_id", "other_profile")
        .join(outliers, "species")
        .filter(F.col("neighbour_id") != F.col("individual_id"))
        .withColumn("profile_distance", dtw_distance("profile", "other_profile"))
    )
    neighbour_order = ["profile_distance", "neighbour_id"]
    return top_n_per_key(
        distances, ANIMAL_KEY, neighbour_order, num_neighbours, "neighbour_rank"
    ).select(*ANIMAL_KEY, "neighbour_rank", "neighbour_id", "profile_distance")


def find_approximate_neighbours(fixes: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find approximate nearest neighbours within each species without comparing all pairs."""
    profiles = build_weekly_profiles(fixes).toDF("group", "id", "sequence")
    return (
        find_nearest_sequences(profiles, num_neighbours, utc.MAX_WEEKS_OF_YEAR)
        .select("group", "id", "rank", "neighbour", "distance")
        .toDF(*ANIMAL_KEY, "neighbour_rank", "neighbour_id", "profile_distance")
    )


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top outliers' neighbours to distinguish isolated cases from alternative routes."""
    return find_outlier_neighbours(load(spark, data_dir, "silver_fixes"))


def approx_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of each animal's track."""
    return find_approximate_neighbours(load(spark, data_dir, "silver_fixes"))
