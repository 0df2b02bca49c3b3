"""Migration phases: stays, stopovers and the timing of northward and southward crossings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import geo
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.groups import window_by
from trackflow.operators.joins import prepare_lookup
from trackflow.plans.corridor.template import build_corridor
from trackflow.plans.fixes import (
    LATITUDE,
    LATITUDE_AND_LONGITUDE,
    compute_daily_positions,
)
from trackflow.session import materialize
from trackflow.sources.dataset import load

# Consecutive observed days belong to the same stay if within these time and distance limits.
STAY_MAX_GAP_DAYS = 3
STAY_MAX_STEP_DEG = 0.5
STAY_MIN_DAYS = 3
# A stopover is a short stay with a long flight both before and after it.
STOPOVER_MAX_DAYS = 21
STOPOVER_MIN_FLIGHT_DEG = 2.0
# The midline crossing date cannot be determined across a longer tracking gap.
CROSSING_MAX_GAP_DAYS = 7


def find_stays(fixes: DataFrame) -> DataFrame:
    """Sessionize each animal's daily positions into stays and flag the stopovers."""
    by_date = window_by(*ANIMAL_KEY).orderBy("date")
    neighbour_columns = {
        f"{prefix}_{column}": offset_fn(column).over(by_date)
        for prefix, offset_fn in (("prev", F.lag), ("next", F.lead))
        for column in ("date", "lat", "lon")
    }
    prev_position = ("prev_lat", "prev_lon")
    next_position = ("next_lat", "next_lon")
    is_same_stay = (F.datediff("date", "prev_date") <= STAY_MAX_GAP_DAYS) & (
        geo.planar_degrees(prev_position, ("lat", "lon")) < STAY_MAX_STEP_DEG
    )
    stays = (
        compute_daily_positions(fixes, LATITUDE_AND_LONGITUDE, by_animal=True)
        .withColumns(neighbour_columns)
        .withColumn(
            "stay_no", F.sum(F.when(is_same_stay, 0).otherwise(1)).over(by_date)
        )
        .groupBy(*ANIMAL_KEY, "stay_no")
        .agg(
            F.min("date").alias("arrival_date"),
            F.max("date").alias("departure_date"),
            (F.datediff(F.max("date"), F.min("date")) + 1).alias("stay_days"),
            F.avg("lat").alias("centre_lat"),
            F.avg("lon").alias("centre_lon"),
            *[F.min_by(column, "date").alias(column) for column in prev_position],
            *[F.max_by(column, "date").alias(column) for column in next_position],
        )
    )
    has_inbound_flight, has_outbound_flight = (
        geo.planar_degrees(("centre_lat", "centre_lon"), position)
        >= STOPOVER_MIN_FLIGHT_DEG
        for position in (prev_position, next_position)
    )
    is_stopover = (
        (F.col("stay_days") <= STOPOVER_MAX_DAYS)
        & has_inbound_flight
        & has_outbound_flight
    )
    return (
        stays.filter(F.col("stay_days") >= STAY_MIN_DAYS)
        .withColumn("is_stopover", is_stopover.eqNullSafe(True))
        .drop("stay_no", *prev_position, *next_position)
    )


def find_crossings(fixes: DataFrame) -> DataFrame:
    """Find each animal's first crossing of its corridor's midline per year and direction."""
    midline = ((F.min("lat") + F.max("lat")) / 2).alias("midline_lat")
    midlines = prepare_lookup(
        build_corridor(fixes, LATITUDE).groupBy("species").agg(midline)
    )

    by_date = window_by(*ANIMAL_KEY).orderBy("date")
    midline_side = F.when(F.col("lat") >= F.col("midline_lat"), "north").otherwise(
        "south"
    )
    is_crossing = (F.col("direction") != F.lag("direction").over(by_date)) & (
        F.datediff("date", F.lag("date").over(by_date)) <= CROSSING_MAX_GAP_DAYS
    )
    crossings = materialize(
        compute_daily_positions(fixes, LATITUDE)
        .join(midlines, "species")
        .withColumn("direction", midline_side)
        .withColumn("is_crossing", is_crossing)
        .filter("is_crossing")
        .groupBy(*ANIMAL_KEY, F.year("date").alias("track_year"), "direction")
        .agg(
            F.min("date").alias("crossing_date"),
            F.min("midline_lat").alias("midline_lat"),
        )
    )

    # An exact median is cheap here: Spark keeps one counter per distinct value, so at most 366.
    group_keys = ["species", "track_year", "direction"]
    day_of_year = F.dayofyear("crossing_date")
    median_days = prepare_lookup(
        crossings.groupBy(*group_keys).agg(F.median(day_of_year).alias("usual_day"))
    )
    return crossings.join(median_days, group_keys).select(
        *crossings.columns, (day_of_year - F.col("usual_day")).alias("days_late")
    )


def stopovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stay of at least three days, with stopovers flagged."""
    return find_stays(load(spark, data_dir, "silver_fixes"))


def migration_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's midline crossing dates and their offsets from the species median."""
    return find_crossings(load(spark, data_dir, "silver_fixes"))
