"""Unsupervised clustering of each species' routes into flyways and speeds into two states."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions import geo
from trackflow.functions.numeric import non_negative_or_null
from trackflow.keys import ANIMAL_KEY, FIX_KEY
from trackflow.operators.clustering import cluster_points
from trackflow.operators.joins import prepare_lookup
from trackflow.plans.corridor.routes import MIN_ROUTE_DAYS
from trackflow.plans.corridor.template import join_routes_to_corridor
from trackflow.plans.fixes import LATITUDE_AND_LONGITUDE, filter_named_fixes
from trackflow.sources.dataset import load

_SPEED_BINS = 16_384


def cluster_routes(
    fixes: DataFrame, num_clusters: int = 3, min_animals: int = 6
) -> DataFrame:
    """Cluster each species' animals by their median offset from the species corridor."""
    # An animal has at most 366 daily offsets, so Spark's built-in median is safe here.
    offsets = (
        join_routes_to_corridor(fixes, LATITUDE_AND_LONGITUDE)
        .repartition(*ANIMAL_KEY)
        .groupBy(F.col("species").alias("group"), "individual_id")
        .agg(
            F.median(F.col("lat") - F.col("corridor_lat")).alias("y"),
            F.median(geo.wrap_longitude(F.col("lon") - F.col("corridor_lon"))).alias(
                "x"
            ),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= MIN_ROUTE_DAYS)
    )
    clustered = cluster_points(offsets, num_clusters)
    centroids = clustered.groupBy("group", "cluster").agg(
        F.avg("y").alias("centre_lat_offset"),
        F.avg("x").alias("centre_lon_offset"),
        F.sum(F.count("*")).over(Window.partitionBy("group")).alias("animals"),
    )
    centroids = prepare_lookup(centroids.filter(F.col("animals") >= min_animals))
    return clustered.join(centroids, ["group", "cluster"]).select(
        F.col("group").alias("species"),
        "individual_id",
        F.col("y").alias("lat_offset"),
        F.col("x").alias("lon_offset"),
        (F.col("cluster") + 1).alias("cluster_no"),
        "centre_lat_offset",
        "centre_lon_offset",
    )


def fit_speed_thresholds(speeds: DataFrame) -> DataFrame:
    """Find the ``speed_cut`` per species that best splits log speeds in two (Otsu's method).

    Evaluates every bin boundary of a fine histogram, so the fixes are aggregated but never sorted.
    """
    log_speed = F.log1p("ground_speed")
    ranges = speeds.groupBy("species").agg(
        F.min(log_speed).alias("low"), F.max(log_speed).alias("high")
    )
    bins = (
        speeds.join(prepare_lookup(ranges), "species")
        .groupBy(
            "species",
            F.width_bucket(log_speed, "low", "high", _SPEED_BINS).alias("bin"),
        )
        .agg(F.count("*").alias("n"), F.max("ground_speed").alias("speed_cut"))
        .withColumn("total", F.col("n") * F.col("bin"))
    )
    species_window = Window.partitionBy("species")
    slow_sums = {
        name: F.sum(name).over(species_window.orderBy("bin")) for name in ("n", "total")
    }
    fast_sums = {
        name: F.sum(name).over(species_window) - slow_sums[name] for name in slow_sums
    }
    split_score = sum(
        F.try_divide(sums["total"] ** 2, sums["n"]) for sums in (slow_sums, fast_sums)
    )
    return (
        bins.withColumn("explained", split_score)
        .filter(F.col("explained").isNotNull())
        .groupBy("species")
        .agg(F.max(F.struct("explained", "speed_cut"))["speed_cut"].alias("speed_cut"))
    )


def label_movement(fixes: DataFrame) -> DataFrame:
    """Label fixes with a valid speed as ``travel`` above the species threshold, else ``local``."""
    speeds = filter_named_fixes(fixes).filter(
        non_negative_or_null("ground_speed").isNotNull()
    )
    state = F.when(F.col("ground_speed") > F.col("speed_cut"), "travel").otherwise(
        "local"
    )
    return speeds.join(
        prepare_lookup(fit_speed_thresholds(speeds)), "species", "left"
    ).select(*FIX_KEY, "ground_speed", "speed_cut", state.alias("movement_state"))


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each species' distinct flyways, which one median corridor would misrepresent."""
    return cluster_routes(load(spark, data_dir, "silver_fixes"))


def movement_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify fixes as local movement or travel using a speed threshold fitted per species."""
    return label_movement(load(spark, data_dir, "silver_fixes"))
