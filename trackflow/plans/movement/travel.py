"""Daily travel distances, fixed-interval track resampling and speed quantiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions import geo, utc
from trackflow.keys import ANIMAL_KEY
from trackflow.plans.fixes import (
    POSITION_COLUMNS,
    PREVIOUS_POSITION_COLUMNS,
    filter_named_fixes,
    filter_plausible_fixes,
    track_window,
    with_previous_fix,
)
from trackflow.sources.dataset import load


def compute_daily_distances(fixes: DataFrame) -> DataFrame:
    """Compute daily, cumulative and from-start great-circle distances per animal and date.

    Each step is assigned to the date of its later fix. The running total is computed over daily
    aggregates rather than fixes, so the window size is bounded by the number of days tracked.
    """
    valid_fixes = filter_plausible_fixes(fixes)
    day_keys = [*ANIMAL_KEY, "travel_date"]
    window = track_window(valid_fixes)
    step_km = geo.great_circle_km(PREVIOUS_POSITION_COLUMNS, POSITION_COLUMNS)
    steps = window.with_neighbours(valid_fixes, POSITION_COLUMNS).withColumns(
        {"travel_date": utc.date("fix_time"), "step_km": step_km}
    )
    steps_by_day = window.regroup(steps, day_keys).groupBy(*day_keys)
    daily_stats = steps_by_day.agg(
        F.count("*").alias("fix_count"),
        F.zeroifnull(F.sum("step_km")).alias("distance_km"),
        *[
            F.min_by(axis, "fix_time").alias(f"first_{axis}")
            for axis in POSITION_COLUMNS
        ],
        *[F.max_by(axis, "fix_time").alias(axis) for axis in POSITION_COLUMNS],
    )
    cumulative_window = Window.partitionBy(*ANIMAL_KEY).orderBy("travel_date")
    start_position = tuple(
        F.first(f"first_{axis}").over(cumulative_window) for axis in POSITION_COLUMNS
    )
    return window.regroup(daily_stats, ANIMAL_KEY).select(
        *ANIMAL_KEY,
        "travel_date",
        "fix_count",
        "distance_km",
        F.sum("distance_km").over(cumulative_window).alias("total_km"),
        geo.great_circle_km(start_position, POSITION_COLUMNS).alias("from_start_km"),
    )


def resample(
    fixes: DataFrame, interval_hours: int = 6, max_gap_hours: float = 50
) -> DataFrame:
    """Resample tracks to a fixed UTC grid, interpolating across gaps of up to ``max_gap_hours``."""
    interval_micros = interval_hours * utc.MICROS_PER_HOUR
    end = F.unix_micros("fix_time")
    start = F.unix_micros("prev_fix_time")
    # Each fix emits the grid times in (start, end]. After a long gap, only an exact match counts.
    lower_bound = F.when(
        end - start <= max_gap_hours * utc.MICROS_PER_HOUR, start
    ).otherwise(end - 1)
    first_tick = lower_bound - F.pmod(lower_bound, interval_micros) + interval_micros
    ticks = F.when(
        first_tick <= end, F.sequence(first_tick, end, F.lit(interval_micros))
    )

    is_observed = F.col("tick") == end
    fraction = (F.col("tick") - start) / (end - start)
    (lat, lon), (from_lat, from_lon) = map(F.col, POSITION_COLUMNS), map(
        F.col, PREVIOUS_POSITION_COLUMNS
    )
    delta_lon = lon - from_lon
    wrapped_lon = geo.wrap_longitude(
        from_lon + (delta_lon - 360 * F.signum(delta_lon)) * fraction
    )
    return (
        with_previous_fix(filter_plausible_fixes(fixes))
        .withColumn("tick", F.explode(ticks))
        .select(
            *ANIMAL_KEY,
            F.timestamp_micros("tick").alias("grid_time"),
            F.when(is_observed, lat)
            .otherwise(from_lat + (lat - from_lat) * fraction)
            .alias("lat"),
            F.when(is_observed, lon)
            .when(F.abs(delta_lon) > 180, wrapped_lon)
            .otherwise(from_lon + delta_lon * fraction)
            .alias("lon"),
            is_observed.alias("is_observed"),
        )
    )


def estimate_speed_quantiles(fixes: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate speed percentiles per species and month, with a rank error of ``1 / accuracy``."""
    hours = utc.hours_between("prev_fix_time", "fix_time")
    speed = geo.planar_degrees(PREVIOUS_POSITION_COLUMNS, POSITION_COLUMNS) / hours
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        speed, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        with_previous_fix(filter_named_fixes(fixes))
        .filter(F.col("prev_fix_time").isNotNull())
        .groupBy("species", F.month(utc.date("fix_time")).alias("month_no"))
        .agg(
            F.count("*").alias("step_count"),
            *[
                estimates[i].alias(f"speed_p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def daily_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's daily travel distance in kilometres."""
    return compute_daily_distances(load(spark, data_dir, "silver_fixes"))


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to a six-hour grid so tags with different schedules can be compared."""
    return resample(load(spark, data_dir, "silver_fixes"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50, p90 and p99 speeds in degrees per hour, by species and month of the year."""
    return estimate_speed_quantiles(load(spark, data_dir, "silver_fixes"))
