"""Dynamic time warping (DTW) on daily positions, so results are not weighted by sampling rate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.kernels.warping import squared_degrees
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.groups import collect_by
from trackflow.operators.joins import broadcast_if_small
from trackflow.operators.quantiles import exact_medians
from trackflow.operators.warping import dtw_distance, dtw_path
from trackflow.plans.corridor.scores import DEFAULT_SCORING_CONFIG
from trackflow.plans.corridor.template import (
    CORRIDOR_DAY_KEYS,
    join_routes_to_corridor,
    build_yearly_routes,
)
from trackflow.plans.fixes import LATITUDE, LATITUDE_AND_LONGITUDE
from trackflow.session import materialize, get_task_count
from trackflow.sources.dataset import load

MIN_ROUTE_DAYS = 10


def _collect_route_days(
    daily_positions: DataFrame, fixes: DataFrame, *value_cols: str | Column
) -> DataFrame:
    """Collect a sorted ``days`` array for each animal with at least ``MIN_ROUTE_DAYS`` days."""
    sorted_days = F.sort_array(
        F.collect_list(F.struct("day_of_year", *value_cols))
    ).alias("days")
    num_tasks = get_task_count(fixes.sparkSession, fixes.count())
    return collect_by(daily_positions, ANIMAL_KEY, sorted_days, tasks=num_tasks).filter(
        F.size("days") >= MIN_ROUTE_DAYS
    )


def score_routes(
    fixes: DataFrame, window: int = DEFAULT_SCORING_CONFIG.window
) -> DataFrame:
    """Compute each animal's lat/lon DTW distance from the corridor over its observed days."""
    routes = _collect_route_days(
        join_routes_to_corridor(fixes, LATITUDE_AND_LONGITUDE),
        fixes,
        F.struct("lat", "lon").alias("own"),
        F.struct("corridor_lat", "corridor_lon").alias("corridor"),
    )
    distance = dtw_distance("days.own", "days.corridor", window, squared_degrees)
    return routes.select(
        *ANIMAL_KEY, F.size("days").alias("n_days"), distance.alias("dtw_distance")
    ).withColumn("distance_per_day", F.col("dtw_distance") / F.sqrt("n_days"))


def align_routes(
    fixes: DataFrame, window: int = DEFAULT_SCORING_CONFIG.window
) -> DataFrame:
    """Return each animal's optimal DTW path, mapping its track days to corridor days."""
    routes = _collect_route_days(
        join_routes_to_corridor(fixes, LATITUDE), fixes, "lat", "corridor_lat"
    )
    track_point = F.col("days")[F.col("cell.i")]
    corridor_point = F.col("days")[F.col("cell.j")]
    return (
        routes.withColumn("path", dtw_path("days.lat", "days.corridor_lat", window))
        .select("*", F.posexplode_outer("path").alias("step", "cell"))
        .select(
            *ANIMAL_KEY,
            (F.col("step") + 1).alias("step_no"),
            track_point["day_of_year"].alias("track_day"),
            corridor_point["day_of_year"].alias("corridor_day"),
            (corridor_point["day_of_year"] - track_point["day_of_year"]).alias(
                "days_ahead"
            ),
            track_point["lat"].alias("track_lat"),
            corridor_point["corridor_lat"].alias("corridor_lat"),
        )
    )


def average_routes(
    fixes: DataFrame, window: int = DEFAULT_SCORING_CONFIG.window, iterations: int = 5
) -> DataFrame:
    """Compute each species' average route using DTW barycenter averaging (Petitjean 2011).

    The corridor is initialized to the median of the animals' routes. Each iteration aligns all
    routes with it and updates each corridor day to the mean of its aligned points. An update never
    increases the cost, defined as the sum of the routes' squared DTW distances.
    """
    routes = materialize(
        _collect_route_days(build_yearly_routes(fixes, LATITUDE), fixes, "lat")
    )
    daily_positions = routes.select("species", F.inline("days"))
    initial_corridor = materialize(
        exact_medians(daily_positions, CORRIDOR_DAY_KEYS, {"lat": "lat"}, "track_count")
    )
    species_count = initial_corridor.select("species").distinct().count()

    # Each iteration computes the previous corridor's cost, so the final cost needs an extra one.
    corridors = [initial_corridor]
    for _ in range(iterations + 1):
        daily_latitudes = broadcast_if_small(
            _collect_daily_latitudes(corridors[-1]), species_count, utc.MAX_DAYS_OF_YEAR
        )
        corridors.append(
            materialize(_realign(routes.join(daily_latitudes, "species"), window))
        )

    def sum_cost(corridor: DataFrame, output_col: str) -> DataFrame:
        return corridor.groupBy("species").agg(F.sum("cost_before").alias(output_col))

    return (
        initial_corridor.select(
            *CORRIDOR_DAY_KEYS, "track_count", F.col("lat").alias("start_lat")
        )
        .join(corridors[-2].select(*CORRIDOR_DAY_KEYS, "lat"), CORRIDOR_DAY_KEYS)
        .join(sum_cost(corridors[1], "start_cost"), "species")
        .join(sum_cost(corridors[-1], "final_cost"), "species")
    )


def _collect_daily_latitudes(corridor: DataFrame) -> DataFrame:
    """Collect each species' latitudes into an array indexed by day of year."""
    lat_by_day = F.map_from_entries(
        F.collect_list(F.struct("day_of_year", "lat"))
    ).alias("by_day")
    day_indices = F.sequence(F.lit(0), F.lit(utc.MAX_DAYS_OF_YEAR))
    daily_latitudes = F.transform(day_indices, lambda day: F.col("by_day")[day]).alias(
        "calendar"
    )
    return (
        corridor.groupBy("species").agg(lat_by_day).select("species", daily_latitudes)
    )


def _realign(routes: DataFrame, window: int) -> DataFrame:
    corridor_lats = F.transform(
        "days", lambda day: F.col("calendar")[day["day_of_year"]]
    )
    track_lat = F.col("days")[F.col("i")]["lat"]
    residual = track_lat - F.col("corridor")[F.col("j")]
    return (
        routes.select("species", "days", corridor_lats.alias("corridor"))
        .withColumn("path", dtw_path("days.lat", "corridor", window))
        .select("*", F.inline_outer("path"))
        .groupBy(
            "species", F.col("days")[F.col("j")]["day_of_year"].alias("day_of_year")
        )
        .agg(
            F.avg(track_lat).alias("lat"),
            F.sum(residual * residual).alias("cost_before"),
        )
    )


def route_dtw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corridor distances that include longitude and are independent of sampling rate."""
    return score_routes(load(spark, data_dir, "silver_fixes"))


def dtw_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each animal's route with its species' corridor to compare timing and latitude."""
    return align_routes(load(spark, data_dir, "silver_fixes"))


def corridor_barycenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DTW-averaged corridors, which account for differences in departure date."""
    return average_routes(load(spark, data_dir, "silver_fixes"))
