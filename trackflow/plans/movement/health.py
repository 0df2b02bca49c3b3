"""Tag health checks: reporting status, tracking gaps, suspect fixes and stationary tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.keys import ANIMAL_KEY, FIX_KEY
from trackflow.operators.groups import window_by
from trackflow.operators.quantiles import exact_medians
from trackflow.plans.corridor.scores import DEFAULT_SCORING_CONFIG
from trackflow.plans.fixes import (
    LATITUDE_AND_LONGITUDE,
    NEXT_POSITION_COLUMNS,
    POSITION_COLUMNS,
    PREVIOUS_POSITION_COLUMNS,
    compute_daily_positions,
    filter_named_fixes,
    filter_plausible_fixes,
    track_window,
    with_previous_fix,
)
from trackflow.session import materialize_table
from trackflow.sources.dataset import load

# Number of most recent observed days used to compute a tag's median resting position.
_LAST_DAYS = 5


def list_animals(
    fixes: DataFrame, rosters: DataFrame, silent_hours: float = 168
) -> DataFrame:
    """Return one row per animal with its tracking period, last position and status flags."""
    animals = (
        filter_named_fixes(fixes)
        .groupBy(*ANIMAL_KEY)
        .agg(
            F.count("*").alias("fix_count"),
            F.count_distinct(utc.date("fix_time")).alias("days_tracked"),
            F.min("fix_time").alias("first_fix_time"),
            F.max("fix_time").alias("last_fix_time"),
            F.max_by("location_lat", "fix_time").alias("last_lat"),
            F.max_by("location_long", "fix_time").alias("last_lon"),
        )
    )
    roster_keys = rosters.select(
        "species", F.explode("individuals").alias("individual_id")
    ).distinct()
    latest_fix_time = fixes.agg(F.max("fix_time")).scalar()
    return animals.join(
        roster_keys.withColumn("listed", F.lit(True)), list(ANIMAL_KEY), "left"
    ).select(
        *animals.columns,
        (F.col("fix_count") >= DEFAULT_SCORING_CONFIG.min_fixes).alias("scorable"),
        (utc.hours_between("last_fix_time", latest_fix_time) > silent_hours).alias(
            "is_silent"
        ),
        F.col("listed").isNotNull().alias("on_roster"),
    )


def find_gaps(
    fixes: DataFrame, min_hours: float = 24, median_multiplier: float = 3.5
) -> DataFrame:
    """Find fix intervals above both ``min_hours`` and a multiple of the animal's median interval."""
    intervals = materialize_table(
        with_previous_fix(filter_named_fixes(fixes))
        .filter(F.col("prev_fix_time").isNotNull())
        .select(
            *ANIMAL_KEY,
            F.col("prev_fix_time").alias("gap_start"),
            F.col("fix_time").alias("gap_end"),
            # Whole microseconds keep the comparison exact for gaps right at the threshold.
            utc.micros_between("prev_fix_time", "fix_time")
            .cast("double")
            .alias("micros"),
            geo.planar_degrees(PREVIOUS_POSITION_COLUMNS, POSITION_COLUMNS).alias(
                "displacement"
            ),
        )
    )
    median_intervals = exact_medians(intervals, ANIMAL_KEY, {"usual_micros": "micros"})
    return (
        intervals.filter(F.col("micros") > min_hours * utc.MICROS_PER_HOUR)
        .join(median_intervals, list(ANIMAL_KEY))
        .filter(F.col("micros") > median_multiplier * F.col("usual_micros"))
        .select(
            *ANIMAL_KEY,
            "gap_start",
            "gap_end",
            (F.col("micros") / utc.MICROS_PER_HOUR).alias("gap_hours"),
            (F.col("usual_micros") / utc.MICROS_PER_HOUR).alias("usual_hours"),
            "displacement",
        )
    )


def find_suspect_fixes(
    fixes: DataFrame, min_jump_km: float = 100, spike_ratio: float = 5
) -> DataFrame:
    """Find fixes that are out of coordinate range, at (0, 0), or single-point position spikes.

    A fix is a spike if its distance to each adjacent fix exceeds both ``min_jump_km`` and
    ``spike_ratio`` times the distance between those two fixes.
    """
    invalid_reason = F.when(
        ~geo.is_in_coordinate_range(POSITION_COLUMNS), "out_of_range"
    ).otherwise("zero_position")
    invalid_fixes = filter_named_fixes(fixes).filter(
        ~geo.is_valid_position(POSITION_COLUMNS)
    )

    valid_fixes = filter_plausible_fixes(fixes)
    with_neighbours = track_window(valid_fixes).with_neighbours(
        valid_fixes, POSITION_COLUMNS, ["prev", "next"]
    )
    prev_to_next_km = geo.great_circle_km(
        PREVIOUS_POSITION_COLUMNS, NEXT_POSITION_COLUMNS
    )
    jump_km = F.least(
        geo.great_circle_km(PREVIOUS_POSITION_COLUMNS, POSITION_COLUMNS),
        geo.great_circle_km(POSITION_COLUMNS, NEXT_POSITION_COLUMNS),
    )
    spikes = with_neighbours.filter(
        (jump_km > min_jump_km) & (prev_to_next_km < jump_km / spike_ratio)
    )
    return spikes.select(
        *FIX_KEY,
        *POSITION_COLUMNS,
        F.lit("spike").alias("reason"),
        jump_km.alias("jump_km"),
    ).unionByName(
        invalid_fixes.select(
            *FIX_KEY, *POSITION_COLUMNS, invalid_reason.alias("reason")
        ),
        allowMissingColumns=True,
    )


def find_stationary_tags(
    fixes: DataFrame, radius_km: float = 0.25, min_days: int = 14
) -> DataFrame:
    """Find tags whose track ends with at least ``min_days`` within ``radius_km`` of one position.

    A single day outside the radius is treated as a bad fix. Movement requires two consecutive
    observed days outside it.
    """
    animal_window = window_by(*ANIMAL_KEY)
    newest_first = animal_window.orderBy(F.desc("date"))
    rest_position = {
        f"rest_{axis}": F.median(F.when(F.col("age") <= _LAST_DAYS, F.col(axis))).over(
            animal_window
        )
        for axis in LATITUDE_AND_LONGITUDE
    }
    is_outside_radius = (
        geo.great_circle_km(("lat", "lon"), tuple(rest_position)) > radius_km
    )
    is_movement = F.col("is_away") & F.lag("is_away", 1, False).over(newest_first)
    return (
        compute_daily_positions(
            filter_plausible_fixes(fixes), LATITUDE_AND_LONGITUDE, by_animal=True
        )
        .withColumn("age", F.row_number().over(newest_first))
        .withColumns(rest_position)
        .withColumn("is_away", is_outside_radius)
        .withColumn("moves", is_movement)
        .withColumn("has_moved_since", F.bool_or("moves").over(newest_first))
        .filter(~F.col("has_moved_since") & ~F.col("is_away"))
        .groupBy(*ANIMAL_KEY, *rest_position)
        .agg(
            F.min("date").alias("still_since"),
            F.max("date").alias("last_seen"),
            (F.datediff(F.max("date"), F.min("date")) + 1).alias("still_days"),
            F.count("*").alias("days_seen"),
            F.sum("fix_count").alias("fix_count"),
        )
        .filter((F.col("still_days") >= min_days) & (F.col("days_seen") >= _LAST_DAYS))
    )


def animal_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tracked animal and whether it is scorable, silent and still on a study roster."""
    fixes = load(spark, data_dir, "silver_fixes")
    return list_animals(fixes, load(spark, data_dir, "study_rosters"))


def tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's reporting gaps. Speeds computed across these gaps are unreliable."""
    return find_gaps(load(spark, data_dir, "silver_fixes"))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return implausible positions that the cleaning stage does not filter out."""
    return find_suspect_fixes(load(spark, data_dir, "silver_fixes"))


def dropped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate detached tags and dead animals, which scoring would otherwise treat as anomalies."""
    return find_stationary_tags(load(spark, data_dir, "silver_fixes"))
