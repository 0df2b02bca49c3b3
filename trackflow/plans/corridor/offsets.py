"""Offsets of individual fixes from the daily corridor position, aggregated by week and episode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.keys import ANIMAL_KEY
from trackflow.plans.corridor.template import (
    CORRIDOR_DAY_KEYS,
    build_corridor_lookup,
    with_day_of_year,
)
from trackflow.plans.fixes import (
    LATITUDE,
    LATITUDE_AND_LONGITUDE,
    POSITION_COLUMNS,
    filter_named_fixes,
    track_window,
)
from trackflow.sources.dataset import load

# Latitude offset, in degrees, beyond which a fix is outside the corridor.
CORRIDOR_HALF_WIDTH = 5.0


def _with_north_offset(fixes: DataFrame, median_columns: dict[str, str]) -> DataFrame:
    joined = with_day_of_year(filter_named_fixes(fixes)).join(
        build_corridor_lookup(fixes, median_columns), CORRIDOR_DAY_KEYS
    )
    return joined.withColumn("north", F.col("location_lat") - F.col("corridor_lat"))


def compute_weekly_offsets(
    fixes: DataFrame, half_width: float = CORRIDOR_HALF_WIDTH
) -> DataFrame:
    """Aggregate corridor distances and off-corridor fix counts by side, per animal and week."""
    distance = geo.planar_degrees(("corridor_lat", "corridor_lon"), POSITION_COLUMNS)
    return (
        _with_north_offset(fixes, LATITUDE_AND_LONGITUDE)
        .groupBy(*ANIMAL_KEY, utc.week_start("fix_time").alias("week_start"))
        .agg(
            F.count("*").alias("fix_count"),
            F.avg(distance).alias("mean_offset_deg"),
            F.max(distance).alias("max_offset_deg"),
            F.count_if(F.col("north") > half_width).alias("fixes_north"),
            F.count_if(F.col("north") < -half_width).alias("fixes_south"),
        )
    )


def find_off_corridor_episodes(
    fixes: DataFrame, half_width: float = CORRIDOR_HALF_WIDTH, min_hours: float = 48
) -> DataFrame:
    """Find each animal's consecutive fixes off one side of the corridor for >= ``min_hours``."""
    is_north = F.col("north") > half_width
    is_south = F.col("north") < -half_width
    # Gaps and islands: the running count of fixes not on an episode's side is constant within it.
    with_running_counts = track_window(filter_named_fixes(fixes)).with_running_sums(
        _with_north_offset(fixes, LATITUDE),
        not_north=(~is_north).cast("int"),
        not_south=(~is_south).cast("int"),
    )
    episodes = (
        with_running_counts.filter(is_north | is_south)
        .groupBy(
            *ANIMAL_KEY,
            F.when(is_north, "north").otherwise("south").alias("side"),
            F.when(is_north, F.col("not_north"))
            .otherwise(F.col("not_south"))
            .alias("run"),
        )
        .agg(
            F.min("fix_time").alias("start_time"),
            F.max("fix_time").alias("end_time"),
            F.count("*").alias("fix_count"),
            F.max(F.abs("north")).alias("peak_offset_deg"),
        )
        .filter(utc.hours_between("start_time", "end_time") >= min_hours)
    )
    last_seen = (
        filter_named_fixes(fixes)
        .groupBy(*ANIMAL_KEY)
        .agg(F.max("fix_time").alias("last_seen"))
    )
    return episodes.join(last_seen, list(ANIMAL_KEY)).select(
        *ANIMAL_KEY,
        "start_time",
        "end_time",
        "side",
        "fix_count",
        "peak_offset_deg",
        (F.col("end_time") == F.col("last_seen")).alias("is_open"),
    )


def weekly_corridor_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's weekly distance and direction from its corridor."""
    return compute_weekly_offsets(load(spark, data_dir, "silver_fixes"))


def off_corridor_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's off-corridor episodes of at least two days, flagging ongoing ones."""
    return find_off_corridor_episodes(load(spark, data_dir, "silver_fixes"))
