"""Migration legs between stays and yearly migration strategy classification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.groups import window_by
from trackflow.operators.quantiles import exact_medians
from trackflow.plans.fixes import LATITUDE_AND_LONGITUDE, filter_plausible_fixes
from trackflow.plans.movement.seasons import find_stays
from trackflow.sources.dataset import load

# Shorter distances count as local movement within a home range.
MIN_JOURNEY_KM = 100.0
# In either hemisphere, migrants are settled at opposite ends of their route in these months.
_JANUARY, _JULY = 1, 7


def find_legs(fixes: DataFrame, min_km: float = MIN_JOURNEY_KM) -> DataFrame:
    """Return legs between consecutive stays, flagging those of at least ``min_km`` as journeys."""
    by_date = window_by(*ANIMAL_KEY).orderBy("arrival_date")
    origin = ("from_lat", "from_lon")
    destination = ("to_lat", "to_lon")
    legs = find_stays(filter_plausible_fixes(fixes)).select(
        *ANIMAL_KEY,
        F.lag("departure_date").over(by_date).alias("left_on"),
        F.col("arrival_date").alias("arrived_on"),
        F.lag("centre_lat").over(by_date).alias("from_lat"),
        F.lag("centre_lon").over(by_date).alias("from_lon"),
        F.col("centre_lat").alias("to_lat"),
        F.col("centre_lon").alias("to_lon"),
    )
    return (
        legs.withColumn("travel_days", F.datediff("arrived_on", "left_on"))
        .withColumn("distance_km", geo.great_circle_km(origin, destination))
        .filter(F.col("left_on").isNotNull())
        .withColumn("km_per_day", F.col("distance_km") / F.col("travel_days"))
        .withColumn("bearing_deg", geo.bearing_degrees(origin, destination))
        .withColumn("is_journey", F.col("distance_km") >= min_km)
    )


def classify_years(
    fixes: DataFrame, min_km: float = MIN_JOURNEY_KM, max_return_ratio: float = 0.25
) -> DataFrame:
    """Classify each animal's migration strategy for every year with both January and July fixes.

    ``migration_km`` is the distance between the median January and July positions, and
    ``return_km`` is the distance between that January's position and the next January's. An animal
    is a ``resident`` if ``migration_km`` is below ``min_km``. Otherwise it is a ``migrant`` if
    ``return_km`` is at most ``max_return_ratio * migration_km``, a ``disperser`` if it is greater,
    and ``outbound`` if there are no fixes for the next January.
    """
    fix_date = utc.date("fix_time")
    seasonal_fixes = (
        filter_plausible_fixes(fixes)
        .withColumns({"track_year": F.year(fix_date), "month": F.month(fix_date)})
        .filter(F.col("month").isin(_JANUARY, _JULY))
    )
    median_positions = exact_medians(
        seasonal_fixes, [*ANIMAL_KEY, "track_year", "month"], LATITUDE_AND_LONGITUDE
    )
    by_month = window_by(*ANIMAL_KEY).orderBy(F.col("track_year") * 12 + F.col("month"))

    def compute_displacement_km(month_offset: int) -> Column:
        offset_window = by_month.rangeBetween(month_offset, month_offset)
        later_position = F.first("lat").over(offset_window), F.first("lon").over(
            offset_window
        )
        return geo.great_circle_km(("lat", "lon"), later_position)

    strategy = (
        F.when(F.col("migration_km") < min_km, "resident")
        .when(F.col("return_km").isNull(), "outbound")
        .when(F.col("return_km") <= max_return_ratio * F.col("migration_km"), "migrant")
        .otherwise("disperser")
    )
    distances = {
        "migration_km": compute_displacement_km(6),
        "return_km": compute_displacement_km(12),
    }
    return (
        median_positions.withColumns(distances)
        .filter((F.col("month") == _JANUARY) & F.col("migration_km").isNotNull())
        .select(*ANIMAL_KEY, "track_year", *distances, strategy.alias("strategy"))
    )


def migration_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every leg between two stays with its distance, duration, speed and bearing."""
    return find_legs(load(spark, data_dir, "silver_fixes"))


def migration_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each animal and year as resident, migrant, disperser or outbound."""
    return classify_years(load(spark, data_dir, "silver_fixes"))
