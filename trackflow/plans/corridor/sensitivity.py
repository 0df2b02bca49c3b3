"""Measure the sensitivity of corridor scoring by injecting known perturbations into real tracks.

There are no ground-truth labels, so synthetic anomalies are used to evaluate the DTW window and
the anomaly threshold.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.keys import ANIMAL_KEY, FIX_KEY
from trackflow.operators.groups import SizeProfile
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.warping import PackedTracks
from trackflow.plans.corridor.scores import (
    DEFAULT_SCORING_CONFIG,
    Scoring,
    build_corridor_templates,
    pack_tracks_by_day_of_year,
    is_above_threshold,
    compute_score_statistics,
)
from trackflow.session import run_concurrently, materialize_table
from trackflow.sources.dataset import load

UNCHANGED = "none"


@dataclass(frozen=True)
class PerturbationSizes:
    """Magnitudes of the injected perturbations."""

    shift_degrees: float = 10.0
    delay_hours: int = 1440


def score_perturbed_tracks(
    fixes: DataFrame,
    scoring: Scoring = DEFAULT_SCORING_CONFIG,
    sizes: PerturbationSizes = PerturbationSizes(),
) -> DataFrame:
    """Compute each scored animal's distance from the unperturbed corridor per ``planted_kind``.

    A variant is unchanged, shifted ``north`` or ``south``, delayed (``late``), or stationary at
    its earliest fix (``resident``). Only the delayed variant changes the sort order, so the others
    are derived from the same packed track.
    """

    def apply_delay(df: DataFrame) -> DataFrame:
        delayed_micros = (
            F.unix_micros("fix_time") + sizes.delay_hours * utc.MICROS_PER_HOUR
        )
        return df.withColumn("fix_time", F.timestamp_micros(delayed_micros))

    profile = SizeProfile.of(fixes.select(*FIX_KEY))
    origin = F.min_by(scoring.coordinate, "fix_time").alias("origin")
    tracks, delayed_tracks, templates, origins = run_concurrently(
        fixes.sparkSession,
        lambda: pack_tracks_by_day_of_year(fixes, scoring, profile=profile),
        lambda: pack_tracks_by_day_of_year(
            apply_delay(fixes), scoring, profile=profile.transform(apply_delay)
        ),
        lambda: build_corridor_templates(fixes, scoring, profile=profile),
        lambda: prepare_lookup(fixes.groupBy(*ANIMAL_KEY).agg(origin)),
    )
    variants = {
        UNCHANGED: F.col("block"),
        "north": F.transform("block", lambda value: value + sizes.shift_degrees),
        "south": F.transform("block", lambda value: value - sizes.shift_degrees),
        "resident": F.array_repeat("origin", F.size("block")),
    }
    exploded_variants = F.explode(
        F.map_from_arrays(F.lit(list(variants)), F.array(*variants.values()))
    )
    metadata_cols = [*ANIMAL_KEY, "n_fixes", "first_i"]
    blocks = (
        tracks.blocks.join(origins, list(ANIMAL_KEY))
        .select(*metadata_cols, exploded_variants.alias("planted_kind", "block"))
        .union(delayed_tracks.blocks.select(*metadata_cols, F.lit("late"), "block"))
    )
    has_long_tracks = tracks.has_long_tracks or delayed_tracks.has_long_tracks
    return PackedTracks((*ANIMAL_KEY, "planted_kind"), blocks, has_long_tracks).warp(
        templates
    )


def compute_detection_rates(
    scores: DataFrame, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Compute the detection rate per species and perturbation type.

    The anomaly threshold comes from the unperturbed tracks. ``newly_flagged`` excludes animals
    that are already anomalies without a perturbation.
    """
    scores = materialize_table(scores)
    is_baseline = F.col("planted_kind") == UNCHANGED
    statistics = compute_score_statistics(
        scores.filter(is_baseline), ["species"], scoring.deviations
    )
    baseline_distance = F.max(F.when(is_baseline, F.col("dtw_distance"))).over(
        Window.partitionBy(*ANIMAL_KEY)
    )
    is_flagged = is_above_threshold()
    return (
        scores.withColumn("unchanged_distance", baseline_distance)
        .join(
            prepare_lookup(statistics.select("species", "anomaly_threshold")), "species"
        )
        .groupBy("species", "planted_kind")
        .agg(
            F.count("*").alias("animal_count"),
            F.avg("dtw_distance").alias("mean_dtw_distance"),
            F.max("anomaly_threshold").alias("anomaly_threshold"),
            F.count_if(is_flagged).alias("flagged_count"),
            (F.count_if(is_flagged) / F.count("*")).alias("flagged_rate"),
            F.count_if(is_flagged & ~is_above_threshold("unchanged_distance")).alias(
                "newly_flagged"
            ),
        )
    )


def planted_stray_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recall of corridor scoring on synthetic changes in route, timing or speed."""
    return compute_detection_rates(
        score_perturbed_tracks(load(spark, data_dir, "silver_fixes"))
    )
