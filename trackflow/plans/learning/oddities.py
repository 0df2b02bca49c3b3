"""Complementary anomaly detection that adds longitude, timing and pace, and reports the cause.

Each animal is summarised by four traits, measured against its species' baseline for the same weeks
of the year. Many species use several parallel flyways, so these are detected first and an animal's
longitude is compared with the nearest one. The spread of each trait is estimated from the species'
quartiles, which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.keys import ANIMAL_KEY, ANIMAL_WEEK_KEY
from trackflow.operators.groups import window_by
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.quantiles import Quantile, exact_medians, exact_quantiles
from trackflow.plans.fixes import filter_plausible_fixes
from trackflow.session import materialize, materialize_table
from trackflow.sources.dataset import load

# Minimum spread per trait, so that small differences do not produce extreme scores in a
# species with near-zero variance.
TRAITS = {
    "north_offset_deg": 0.5,
    "east_offset_deg": 0.5,
    "days_ahead": 3.0,
    "log_pace": 0.2,
}
# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
# Ridge penalty in (degrees per day)^2. Shrinks the timing of animals never observed migrating.
_TIMING_RIDGE = 0.05
# Half-width of a flyway, in half-degree longitude bins.
_FLYWAY_HALF_WIDTH = 3
_SEASON_KEYS = ["species", "week_of_year"]
# Medians of a longitude's sine and cosine stay meaningful across the antimeridian.
_POSITION_MEDIANS = {name: name for name in ("lat", "lon_sin", "lon_cos")}


def _decode_longitude(prefix: str = "") -> Column:
    return F.degrees(F.atan2(f"{prefix}lon_sin", f"{prefix}lon_cos"))


def _compute_weekly_positions(fixes: DataFrame) -> DataFrame:
    """Compute each animal's weekly median position and ``pace`` (km from the previous week's)."""
    longitude = F.radians("location_long")
    points = filter_plausible_fixes(fixes).withColumns(
        {
            "week_start": utc.week_start("fix_time"),
            "lat": F.col("location_lat"),
            "lon_sin": F.sin(longitude),
            "lon_cos": F.cos(longitude),
        }
    )
    animal_window = window_by(*ANIMAL_KEY).orderBy("week_start")
    prev_pos = tuple(F.lag(axis).over(animal_window) for axis in ("lat", "lon"))
    hours = utc.hours_between(F.lag("week_start").over(animal_window), "week_start")
    return (
        exact_medians(points, ANIMAL_WEEK_KEY, _POSITION_MEDIANS)
        .withColumns(
            {"lon": _decode_longitude(), "week_of_year": utc.week_of_year("week_start")}
        )
        .withColumn(
            "pace",
            F.when(hours == 7 * 24, geo.great_circle_km(prev_pos, ("lat", "lon"))),
        )
    )


def _compute_seasonal_baselines(weekly_positions: DataFrame) -> DataFrame:
    """Compute baseline position, pace and daily northward ``drift`` by species and week of year."""
    positions = exact_medians(
        weekly_positions,
        _SEASON_KEYS,
        {f"usual_{name}": name for name in _POSITION_MEDIANS},
    )
    paces = weekly_positions.groupBy(*_SEASON_KEYS).agg(
        F.avg("pace").alias("usual_pace")
    )
    rolling_window = (
        Window.partitionBy("species").orderBy("week_of_year").rangeBetween(-2, 2)
    )
    drift = F.zeroifnull(
        F.regr_slope("usual_lat", 7 * F.col("week_of_year")).over(rolling_window)
    )
    return (
        positions.drop("fix_count").join(paces, _SEASON_KEYS).withColumn("drift", drift)
    )


def compute_traits(fixes: DataFrame) -> DataFrame:
    """Compute each animal's north and east offsets, timing and pace relative to the baseline."""
    weekly_positions = materialize_table(_compute_weekly_positions(fixes))
    lat_offset = F.col("lat") - F.col("usual_lat")
    drift = F.col("drift")
    expected_km = F.sum(F.when(F.col("pace").isNotNull(), F.col("usual_pace")))
    # An early animal is north of the baseline during northward migration and south on the return.
    days_ahead = F.covar_pop(lat_offset, drift) / (
        F.var_pop(drift) + _TIMING_RIDGE / F.count("*")
    )
    return (
        weekly_positions.join(
            prepare_lookup(_compute_seasonal_baselines(weekly_positions)), _SEASON_KEYS
        )
        .repartition(*ANIMAL_KEY)
        .groupBy(*ANIMAL_KEY)
        .agg(
            F.count("*").alias("weeks_tracked"),
            F.avg(lat_offset).alias("north_offset_deg"),
            F.avg(geo.wrap_longitude(F.col("lon") - _decode_longitude("usual_"))).alias(
                "east_offset_deg"
            ),
            days_ahead.alias("days_ahead"),
            F.zeroifnull(F.log((F.sum("pace") + 1_000) / (expected_km + 1_000))).alias(
                "log_pace"
            ),
        )
    )


def detect_flyways(animals: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Return each species' ``flyways`` as an array of longitude offsets, from west to east.

    Flyways are histogram peaks with at least two animals and ``min_share`` of the species. The
    highest peak is always included. A histogram has at most 720 bins, so windows over it are safe.
    """
    bins = animals.groupBy(
        "species", F.floor(2 * F.col("east_offset_deg")).alias("bin")
    ).agg(F.count("*").alias("animals"), F.sum("east_offset_deg").alias("offsets"))
    species_window = Window.partitionBy("species")
    band_window = species_window.orderBy("bin").rangeBetween(
        -_FLYWAY_HALF_WIDTH, _FLYWAY_HALF_WIDTH
    )
    band_count = F.col("traffic")
    rank_key = F.struct("traffic", "animals", "bin")
    min_count = F.greatest(F.lit(2), min_share * F.sum("animals").over(species_window))
    is_flyway = (rank_key == F.max(rank_key).over(band_window)) & (
        (band_count >= min_count) | (rank_key == F.max(rank_key).over(species_window))
    )
    return (
        bins.withColumn("traffic", F.sum("animals").over(band_window))
        .withColumn("middle", F.sum("offsets").over(band_window) / band_count)
        .withColumn("is_flyway", is_flyway)
        .filter("is_flyway")
        .groupBy("species")
        .agg(F.sort_array(F.collect_list("middle")).alias("flyways"))
    )


def _with_nearest_flyway(animals: DataFrame) -> DataFrame:
    """Add the nearest flyway as ``flyway_no`` and make ``east_offset_deg`` relative to it."""

    def build_candidate(centre: Column, index: Column) -> Column:
        offset = F.col("east_offset_deg") - centre
        return F.struct(
            F.abs(offset).alias("away"), index.alias("index"), offset.alias("offset")
        )

    return (
        animals.join(prepare_lookup(detect_flyways(animals)), "species")
        .withColumn("nearest", F.array_min(F.transform("flyways", build_candidate)))
        .withColumn("east_offset_deg", F.col("nearest.offset"))
        .withColumn("flyway_no", F.col("nearest.index") + 1)
        .drop("flyways", "nearest")
    )


def score_trait_anomalies(
    fixes: DataFrame, threshold: float = 5.0, min_animals: int = 6, min_weeks: int = 4
) -> DataFrame:
    """Score each animal's distance from its species' median traits, in robust standard deviations.

    Anomalies are only flagged in species with at least ``min_animals`` scored animals. Animals seen
    in fewer than ``min_weeks`` weeks get a null score and are excluded from flyway detection.
    """
    traits = materialize(compute_traits(fixes))
    is_short_track = F.col("weeks_tracked") < min_weeks
    unscored = traits.filter(is_short_track).select(*ANIMAL_KEY, "weeks_tracked")
    animals = _with_nearest_flyway(traits.filter(~is_short_track))
    quartiles = {f"{t}_q{q}": Quantile(t, q / 4) for t in TRAITS for q in (1, 2, 3)}
    species_stats = prepare_lookup(
        exact_quantiles(animals, ["species"], quartiles, "animals"), len(quartiles)
    )

    def abs_z_score(trait: str) -> Column:
        spread = (F.col(f"{trait}_q3") - F.col(f"{trait}_q1")) / _NORMAL_IQR
        return F.abs(F.col(trait) - F.col(f"{trait}_q2")) / F.greatest(
            spread, F.lit(TRAITS[trait])
        )

    score = F.sqrt(sum(abs_z_score(trait) ** 2 for trait in TRAITS))
    causes = [
        F.struct(abs_z_score(t).alias("size"), F.lit(t).alias("trait")) for t in TRAITS
    ]
    scored = animals.join(species_stats, "species").select(
        *animals.columns,
        score.alias("anomaly_score"),
        F.greatest(*causes)["trait"].alias("main_cause"),
        ((score > threshold) & (F.col("animals") >= min_animals)).alias("is_anomaly"),
    )
    return scored.unionByName(unscored, allowMissingColumns=True).fillna(
        {"is_anomaly": False}
    )


def learned_route_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each animal's route, timing and pace are for its species."""
    return score_trait_anomalies(load(spark, data_dir, "silver_fixes"))
