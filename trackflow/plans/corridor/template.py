"""Build species corridors: the median position of each species on each day of the year."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.groups import SizeProfile
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.quantiles import Quantile, exact_medians, exact_quantiles
from trackflow.plans.fixes import LATITUDE, LATITUDE_AND_LONGITUDE, filter_named_fixes
from trackflow.session import run_concurrently, materialize
from trackflow.sources.dataset import load

CORRIDOR_DAY_KEYS = ["species", "day_of_year"]


def with_day_of_year(fixes: DataFrame) -> DataFrame:
    return fixes.withColumn("day_of_year", utc.day_of_year("fix_time"))


def build_corridor(
    fixes: DataFrame,
    median_cols: Mapping[str, str] = LATITUDE_AND_LONGITUDE,
    population: Sequence[str] = ("species",),
    profile: SizeProfile | None = None,
) -> DataFrame:
    """Compute the exact median position per population and observed day of year, across years.

    All fixes are weighted equally, including those with no individual ID and those from tracks
    too short to score.
    """
    group_keys = [*population, "day_of_year"]
    profile = profile and profile.transform(with_day_of_year)
    return exact_medians(
        with_day_of_year(fixes), group_keys, median_cols, profile=profile
    )


def build_corridor_lookup(
    fixes: DataFrame, median_cols: Mapping[str, str]
) -> DataFrame:
    """Build a lookup table of ``corridor_``-prefixed medians to join on ``CORRIDOR_DAY_KEYS``."""
    prefixed_cols = {f"corridor_{name}": column for name, column in median_cols.items()}
    return prepare_lookup(build_corridor(fixes, prefixed_cols).drop("fix_count"))


def build_yearly_routes(fixes: DataFrame, median_cols: Mapping[str, str]) -> DataFrame:
    """Compute daily medians per animal, giving at most 366 rows each at any sampling rate."""
    return build_corridor(filter_named_fixes(fixes), median_cols, population=ANIMAL_KEY)


def join_routes_to_corridor(
    fixes: DataFrame, median_cols: Mapping[str, str]
) -> DataFrame:
    """Join each animal's daily medians to its species' corridor by day of year."""
    routes, corridor = run_concurrently(
        fixes.sparkSession,
        lambda: build_yearly_routes(fixes, median_cols),
        lambda: build_corridor_lookup(fixes, median_cols),
    )
    return routes.join(corridor, CORRIDOR_DAY_KEYS)


def estimate_corridor(fixes: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the corridor and its width in one pass, with rank error at most ``1 / accuracy``."""
    lat_percentiles = F.percentile_approx("location_lat", [0.1, 0.5, 0.9], accuracy)
    return (
        with_day_of_year(fixes)
        .groupBy(*CORRIDOR_DAY_KEYS)
        .agg(
            F.count("*").alias("fix_count"),
            lat_percentiles[1].alias("lat"),
            F.percentile_approx("location_long", 0.5, accuracy).alias("lon"),
            lat_percentiles[0].alias("lat_p10"),
            lat_percentiles[2].alias("lat_p90"),
        )
    )


def build_monthly_corridor(fixes: DataFrame) -> DataFrame:
    """Compute monthly latitude quantiles per species, weighting all animals equally."""
    fixes_with_month = filter_named_fixes(fixes).withColumn(
        "month_start", utc.month_start("fix_time")
    )
    animal_medians = materialize(
        exact_medians(fixes_with_month, [*ANIMAL_KEY, "month_start"], LATITUDE)
    )
    quantiles = {
        "lat_p10": Quantile("lat", 0.1),
        "lat_median": Quantile("lat", 0.5),
        "lat_p90": Quantile("lat", 0.9),
    }
    monthly_stats = exact_quantiles(
        animal_medians, ["species", "month_start"], quantiles, "animal_count"
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("species").orderBy(month_index).rangeBetween(-12, -12)
    )
    yoy_shift = F.col("lat_median") - F.first("lat_median").over(prior_year_window)
    return monthly_stats.select(
        "species",
        "month_start",
        "animal_count",
        *quantiles,
        yoy_shift.alias("shift_deg"),
    )


def measure_support(fixes: DataFrame) -> DataFrame:
    """Count the tracks contributing to each corridor day and flag days dominated by one track.

    ``effective_tracks`` is the effective sample size: the equivalent number of equally sampled
    tracks. A track with over half of a day's fixes bounds the median to its own range, regardless
    of the other tracks. Fixes with no individual ID count as one track per species.
    """
    counts_per_track = (
        with_day_of_year(fixes).groupBy(*CORRIDOR_DAY_KEYS, "individual_id").count()
    )
    total_count = F.sum("count")
    max_count = F.max("count")
    densest_track = F.min(
        F.struct((-F.col("count")).alias("sparseness"), "individual_id")
    )
    return counts_per_track.groupBy(*CORRIDOR_DAY_KEYS).agg(
        total_count.alias("fix_count"),
        F.count("*").alias("track_count"),
        (total_count**2 / F.sum(F.col("count") ** 2)).alias("effective_tracks"),
        densest_track["individual_id"].alias("densest_id"),
        (max_count / total_count).alias("densest_share"),
        (2 * max_count > total_count).alias("is_dominated"),
    )


def corridor_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species' median position by day of year."""
    return build_corridor(load(spark, data_dir, "silver_fixes"))


def approx_corridor_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fast approximation of each corridor with daily p10 and p90 latitudes."""
    return estimate_corridor(load(spark, data_dir, "silver_fixes"))


def corridor_year_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species' monthly latitude range and its year-over-year shift."""
    return build_monthly_corridor(load(spark, data_dir, "silver_fixes"))


def corridor_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track counts per corridor day, flagging days dominated by one densely sampled tag."""
    return measure_support(load(spark, data_dir, "silver_fixes"))
