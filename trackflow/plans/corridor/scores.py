"""Score each animal's full latitude track against the corridor and flag anomalies.

Dynamic time warping (DTW) compares whole routes rather than individual positions, so it tolerates
early or late departures but penalizes spatial deviations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.keys import ANIMAL_KEY, FIX_KEY
from trackflow.operators.groups import SizeProfile, collect_ordered_list
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.warping import PackedTracks
from trackflow.operators.windows import SlicedWindow
from trackflow.plans.corridor.template import build_corridor
from trackflow.plans.fixes import filter_named_fixes
from trackflow.session import run_concurrently, materialize
from trackflow.sources.dataset import load

# A distance can be mathematically equal to the threshold (e.g. the largest of five scores). Avoid
# flagging it due to floating-point error in the mean, which depends on task summation order.
_RELATIVE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scoring:
    """Configuration for corridor scoring."""

    # Maximum offset of the warping path from the diagonal, in positions.
    window: int = 30
    # Anomaly threshold, in standard deviations above the mean.
    deviations: float = 2.0
    # Tracks with fewer fixes are not scored but still contribute to the corridor.
    min_fixes: int = 10
    # Migration is mainly north-south, so only latitude is compared.
    coordinate: str = "location_lat"

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("The warping window must be at least 1")


DEFAULT_SCORING_CONFIG = Scoring()


def pack_tracks_by_day_of_year(
    fixes: DataFrame,
    scoring: Scoring = DEFAULT_SCORING_CONFIG,
    population: Sequence[str] = ("species",),
    profile: SizeProfile | None = None,
) -> PackedTracks:
    """Pack tracks ordered by day of year, then timestamp, to match the corridor's annual cycle."""
    micros_per_day = 24 * utc.MICROS_PER_HOUR
    day_year_key = utc.day_of_year("fix_time") * 10_000 + F.year(utc.date("fix_time"))
    sort_key = day_year_key * micros_per_day + F.pmod(
        F.unix_micros("fix_time"), micros_per_day
    )

    def prepare_fixes(df: DataFrame) -> DataFrame:
        return filter_named_fixes(df).withColumn("folded", sort_key)

    keys = [*population, "individual_id"]
    profile = profile and profile.transform(prepare_fixes)
    window = SlicedWindow.fit(
        prepare_fixes(fixes), keys, "folded", F.shiftright("folded", 20), profile
    )
    return PackedTracks.of(
        prepare_fixes(fixes), window, scoring.coordinate, scoring.min_fixes
    )


def build_corridor_templates(
    fixes: DataFrame,
    scoring: Scoring = DEFAULT_SCORING_CONFIG,
    population: Sequence[str] = ("species",),
    windows: Sequence[int] = (),
    profile: SizeProfile | None = None,
) -> DataFrame:
    """Build corridors as day-ordered arrays, with one row per population and DTW window."""
    templates = (
        build_corridor(fixes, {"median": scoring.coordinate}, population, profile)
        .groupBy(*population)
        .agg(collect_ordered_list("median", "day_of_year").alias("template"))
        .withColumn("dtw_window", F.explode(F.lit(list(windows or [scoring.window]))))
    )
    return prepare_lookup(templates, utc.MAX_DAYS_OF_YEAR)


def score_animals(
    fixes: DataFrame,
    scoring: Scoring = DEFAULT_SCORING_CONFIG,
    population: Sequence[str] = ("species",),
    windows: Sequence[int] = (),
) -> DataFrame:
    """Compute each animal's ``dtw_distance`` from its population's corridor.

    If given, ``windows`` overrides ``scoring.window`` and yields one row per animal and window.
    """
    profile = SizeProfile.of(fixes.select(*dict.fromkeys([*population, *FIX_KEY])))
    tracks, templates = run_concurrently(
        fixes.sparkSession,
        lambda: pack_tracks_by_day_of_year(fixes, scoring, population, profile),
        lambda: build_corridor_templates(fixes, scoring, population, windows, profile),
    )
    return tracks.warp(templates)


def compute_score_statistics(
    scores: DataFrame, population: Sequence[str], num_stddevs: float | Column
) -> DataFrame:
    """Compute the score min, max, mean, ``stddev_pop`` and anomaly threshold per population."""
    min_distance = F.min("dtw_distance")
    max_distance = F.max("dtw_distance")
    mean = F.when(min_distance == max_distance, min_distance).otherwise(
        F.avg("dtw_distance")
    )
    stddev = F.when(min_distance == max_distance, 0.0).otherwise(
        F.stddev_pop("dtw_distance")
    )
    return scores.groupBy(*population).agg(
        min_distance.alias("min_dtw_distance"),
        max_distance.alias("max_dtw_distance"),
        mean.alias("mean_dtw_distance"),
        stddev.alias("std_dtw_distance"),
        (mean + stddev * num_stddevs).alias("anomaly_threshold"),
    )


def is_above_threshold(distance_col: str = "dtw_distance") -> Column:
    return F.col(distance_col) > F.col("anomaly_threshold") * (1 + _RELATIVE_TOLERANCE)


def flag_anomalies(
    scores: DataFrame, population: Sequence[str], num_stddevs: float | Column
) -> DataFrame:
    """Join population statistics to the scores and flag those above the anomaly threshold."""
    scores = materialize(scores)
    statistics = prepare_lookup(
        compute_score_statistics(scores, population, num_stddevs)
    )
    return scores.join(statistics, list(population)).withColumn(
        "is_anomaly", is_above_threshold()
    )


def score_and_flag(
    fixes: DataFrame, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    return flag_anomalies(
        score_animals(fixes, scoring), ["species"], scoring.deviations
    )


def rank_animals(flagged_scores: DataFrame) -> DataFrame:
    """Compute z-scores and rank the animals within each species by descending DTW distance."""
    sort_key = F.struct((-F.col("dtw_distance")).alias("closeness"), "individual_id")
    window = SlicedWindow.fit(flagged_scores, ["species"], sort_key)
    diff_from_mean = F.col("dtw_distance") - F.col("mean_dtw_distance")
    return window.with_row_number(flagged_scores, "distance_rank").select(
        *ANIMAL_KEY,
        "dtw_distance",
        "anomaly_threshold",
        F.try_divide(diff_from_mean, "std_dtw_distance").alias("z_score"),
        "is_anomaly",
        "distance_rank",
    )


def build_distance_histogram(
    flagged_scores: DataFrame, num_bins: int = 20
) -> DataFrame:
    """Build an equal-width histogram over each species' score range, including empty bins.

    The last bin includes its upper edge. A zero-width range is padded by 0.5 on each side.
    """
    min_distance = F.col("min_dtw_distance")
    max_distance = F.col("max_dtw_distance")
    padding = F.when(min_distance == max_distance, 0.5).otherwise(0.0)
    lower = min_distance - padding
    upper = max_distance + padding

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == num_bins, upper).otherwise(
            lower + (upper - lower) / num_bins * index
        )

    inner_edges = F.transform(F.lit(list(range(1, num_bins))), get_bin_edge)
    bin_index = F.size(
        F.filter(inner_edges, lambda edge: edge <= F.col("dtw_distance"))
    )
    counts = F.array(*[F.count_if(F.col("bin") == index) for index in range(num_bins)])
    return (
        flagged_scores.withColumn(
            "bin",
            F.when(min_distance == max_distance, num_bins // 2).otherwise(bin_index),
        )
        .groupBy("species", min_distance, max_distance, "anomaly_threshold")
        .agg(counts.alias("counts"))
        .select("*", F.posexplode("counts").alias("bin", "animal_count"))
        .select(
            "species",
            (F.col("bin") + 1).alias("bin_no"),
            get_bin_edge(F.col("bin")).alias("bin_low"),
            get_bin_edge(F.col("bin") + 1).alias("bin_high"),
            "animal_count",
            "anomaly_threshold",
        )
    )


def dtw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DTW distance from the species corridor for animals with at least ten fixes."""
    scores = score_animals(load(spark, data_dir, "silver_fixes"))
    return scores.select(*ANIMAL_KEY, "n_fixes", "dtw_distance")


def corridor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scored animals, flagging those over two standard deviations above the species mean."""
    return rank_animals(score_and_flag(load(spark, data_dir, "silver_fixes")))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corridor distance histogram and anomaly threshold for each species."""
    return build_distance_histogram(
        score_and_flag(load(spark, data_dir, "silver_fixes"))
    )
