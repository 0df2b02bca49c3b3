"""Corridor scoring per week and per year, rather than over an animal's full history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.kernels.warping import NO_BAND
from trackflow.keys import ANIMAL_KEY, ANIMAL_WEEK_KEY
from trackflow.operators.groups import collect_ordered_list, repartition_by_keys
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.warping import PackedTracks
from trackflow.plans.corridor.scores import (
    DEFAULT_SCORING_CONFIG,
    Scoring,
    flag_anomalies,
    score_animals,
)
from trackflow.plans.corridor.template import CORRIDOR_DAY_KEYS, build_corridor
from trackflow.plans.fixes import filter_named_fixes, track_window
from trackflow.session import run_concurrently, get_sort_task_count
from trackflow.sources.dataset import load

_DAYS_PER_WEEK = 7
_SCORE_COLUMNS = ("n_fixes", "dtw_distance", "anomaly_threshold", "is_anomaly")


def _build_weekly_templates(weeks: DataFrame, corridor: DataFrame) -> DataFrame:
    """Build a corridor template per species and week, skipping dates without corridor data."""
    templates = (
        weeks.withColumn("weekday", F.explode(F.lit(list(range(_DAYS_PER_WEEK)))))
        .withColumn(
            "day_of_year", F.dayofyear(F.date_add(utc.date("week_start"), "weekday"))
        )
        .join(corridor, CORRIDOR_DAY_KEYS)
        .groupBy("species", "week_start")
        .agg(collect_ordered_list("median", "weekday").alias("template"))
        .withColumn("dtw_window", F.lit(NO_BAND))
    )
    return prepare_lookup(templates, _DAYS_PER_WEEK)


def score_weeks(
    fixes: DataFrame, config: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Score each animal's weekly track against that week's corridor using unconstrained DTW."""
    points = filter_named_fixes(fixes).withColumn(
        "week_start", utc.week_start("fix_time")
    )
    window = track_window(points, ANIMAL_WEEK_KEY)
    weeks = points.select("species", "week_start").distinct()
    tracks, templates = run_concurrently(
        fixes.sparkSession,
        lambda: PackedTracks.of(points, window, config.coordinate, config.min_fixes),
        lambda: _build_weekly_templates(
            weeks, build_corridor(fixes, {"median": config.coordinate})
        ),
    )
    flagged = flag_anomalies(
        tracks.warp(templates), ["species", "week_start"], config.deviations
    )
    return flagged.select(*ANIMAL_WEEK_KEY, *_SCORE_COLUMNS)


def score_years(
    fixes: DataFrame, config: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Score each calendar year independently, so later years never change earlier scores."""
    population_keys = ["species", "track_year"]
    fixes_with_year = fixes.withColumn("track_year", F.year(utc.date("fix_time")))
    scores = score_animals(fixes_with_year, config, population_keys)
    flagged = flag_anomalies(scores, population_keys, config.deviations)
    num_partitions = get_sort_task_count(fixes.sparkSession, flagged.count())
    running_window = Window.partitionBy(*ANIMAL_KEY).orderBy("track_year")
    return repartition_by_keys(flagged, ANIMAL_KEY, num_partitions).select(
        *ANIMAL_KEY,
        "track_year",
        *_SCORE_COLUMNS,
        F.count_if("is_anomaly")
        .over(running_window)
        .cast("int")
        .alias("years_flagged"),
    )


def weekly_dtw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's weekly DTW distance from its corridor, flagging each week's outliers."""
    return score_weeks(load(spark, data_dir, "silver_fixes"))


def yearly_dtw_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly corridor anomalies with a running count of flagged years per animal."""
    return score_years(load(spark, data_dir, "silver_fixes"))
