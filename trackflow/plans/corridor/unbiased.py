"""Corridor scoring that corrects for the bias from an animal's own influence on the corridor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.functions.numeric import to_millionths
from trackflow.keys import ANIMAL_KEY, FIX_KEY
from trackflow.operators.groups import SizeProfile, collect_by, first_per_key
from trackflow.operators.joins import broadcast_if_small, prepare_lookup
from trackflow.operators.windows import SlicedWindow
from trackflow.plans.corridor.scores import (
    DEFAULT_SCORING_CONFIG,
    Scoring,
    build_corridor_templates,
    flag_anomalies,
    pack_tracks_by_day_of_year,
)
from trackflow.plans.corridor.template import CORRIDOR_DAY_KEYS, with_day_of_year
from trackflow.plans.fixes import filter_named_fixes
from trackflow.session import (
    run_concurrently,
    materialize,
    materialize_table,
    new_scratch_path,
)
from trackflow.sources.dataset import load
from trackflow.sources.tables import VersionedTable

_ANIMAL_DAY_KEYS = [*ANIMAL_KEY, "day_of_year"]
_SCORE_COLUMNS = ("dtw_distance", "anomaly_threshold", "is_anomaly")


def build_leave_one_out_corridors(fixes: DataFrame, scoring: Scoring) -> DataFrame:
    """Build a ``template`` of daily species medians for each animal, excluding its own fixes.

    Each day's values are ranked once. Excluding an animal only offsets the median's rank by the
    number of its own fixes below the new median, so medians are looked up rather than recomputed.
    """
    fixes_with_day = with_day_of_year(fixes).withColumn(
        "value", F.col(scoring.coordinate)
    )
    value_window = SlicedWindow.fit(
        fixes_with_day,
        CORRIDOR_DAY_KEYS,
        F.struct("value", "fix_time"),
        rough_order=to_millionths("value"),
    )
    ranked_fixes = value_window.with_row_number(fixes_with_day, "rank", size_as="size")
    ranked_fixes = materialize_table(
        ranked_fixes.select(*_ANIMAL_DAY_KEYS, "value", "rank", "size")
    )

    median_by_day = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("day_of_year", "median")))
    )
    species_medians = (
        ranked_fixes.filter(F.abs(2 * F.col("rank") - F.col("size") - 1) <= 1)
        .groupBy(*CORRIDOR_DAY_KEYS)
        .agg(F.avg("value").alias("median"))
        .groupBy("species")
        .agg(median_by_day.alias("shared"))
    )
    leave_one_out_medians = _compute_leave_one_out_medians(ranked_fixes)
    animal_overrides = collect_by(
        leave_one_out_medians,
        ANIMAL_KEY,
        median_by_day.alias("own"),
        tasks=value_window.tasks,
    )
    merged_medians = F.map_zip_with(
        "shared", "own", lambda _, default, override: F.coalesce(override, default)
    )
    template = F.filter(F.map_values(merged_medians), lambda median: ~F.isnan(median))
    templates = (
        animal_overrides.join(
            prepare_lookup(species_medians, 2 * utc.MAX_DAYS_OF_YEAR), "species"
        )
        .select(*ANIMAL_KEY, template.alias("template"))
        .withColumns(
            {"corridor_days": F.size("template"), "dtw_window": F.lit(scoring.window)}
        )
    )
    return prepare_lookup(templates, utc.MAX_DAYS_OF_YEAR)


def _compute_leave_one_out_medians(ranked_fixes: DataFrame) -> DataFrame:
    """Compute the leave-one-out median per animal and observed day, or NaN if no fixes remain."""
    animal_fixes = filter_named_fixes(ranked_fixes)
    rank_window = SlicedWindow.fit(animal_fixes, _ANIMAL_DAY_KEYS, "rank")
    animal_fixes = rank_window.regroup(
        rank_window.with_row_number(animal_fixes, "own_rank", "own_size"),
        _ANIMAL_DAY_KEYS,
    )
    num_others = F.col("others")
    num_others_below = F.col("rank") - F.col("own_rank")
    median_positions = {
        "low": F.floor((num_others + 1) / 2),
        "high": F.floor(num_others / 2) + 1,
    }
    median_bounds = materialize_table(
        animal_fixes.withColumn("others", F.col("size") - F.col("own_size"))
        .groupBy(*_ANIMAL_DAY_KEYS, "others")
        .agg(
            *[
                (pos + F.count_if(num_others_below < pos)).alias(bound)
                for bound, pos in median_positions.items()
            ]
        )
    )

    required_ranks = median_bounds.select(
        *CORRIDOR_DAY_KEYS, F.explode(F.array(*median_positions)).alias("rank")
    ).distinct()
    values_by_rank = ranked_fixes.join(
        prepare_lookup(required_ranks), [*CORRIDOR_DAY_KEYS, "rank"], "left_semi"
    )
    values_by_rank = prepare_lookup(
        values_by_rank.select(*CORRIDOR_DAY_KEYS, "rank", "value")
    )
    for bound in median_positions:
        bound_values = values_by_rank.withColumnsRenamed(
            {"rank": bound, "value": f"{bound}_value"}
        )
        median_bounds = median_bounds.join(
            bound_values, [*CORRIDOR_DAY_KEYS, bound], "left"
        )
    median = (F.col("low_value") + F.col("high_value")) / 2
    return median_bounds.select(
        *_ANIMAL_DAY_KEYS, F.coalesce(median, F.lit(float("nan"))).alias("median")
    )


def score_leave_one_out(
    fixes: DataFrame, scoring: Scoring = DEFAULT_SCORING_CONFIG
) -> DataFrame:
    """Compute each animal's distance from its leave-one-out corridor, or null if that is empty."""
    tracks, templates = run_concurrently(
        fixes.sparkSession,
        lambda: pack_tracks_by_day_of_year(fixes, scoring),
        lambda: build_leave_one_out_corridors(fixes, scoring),
    )
    return tracks.warp(templates).select(
        *ANIMAL_KEY, "n_fixes", "corridor_days", "dtw_distance"
    )


def peel_anomalies(
    fixes: DataFrame, scoring: Scoring = DEFAULT_SCORING_CONFIG, max_passes: int = 5
) -> DataFrame:
    """Iteratively remove flagged animals and rescore, returning each animal's latest result.

    A species converges when a pass flags none of its animals. The required columns are first staged
    in a table partitioned by species, so later passes read only the unconverged species.
    """
    spark = fixes.sparkSession
    staging_table = VersionedTable(
        spark, new_scratch_path(spark, "peeling"), partition_by=["species"]
    )
    staging_table.overwrite(fixes.select(*FIX_KEY, scoring.coordinate))
    remaining_fixes = staging_table.read()
    results = None
    profile = SizeProfile.of(remaining_fixes.select(*FIX_KEY))
    tracks = all_tracks = pack_tracks_by_day_of_year(
        remaining_fixes, scoring, profile=profile
    )
    for pass_no in range(1, max_passes + 1):
        scores = tracks.warp(
            build_corridor_templates(remaining_fixes, scoring, profile=profile)
        )
        pass_results = flag_anomalies(scores, ["species"], scoring.deviations).select(
            *ANIMAL_KEY, F.lit(pass_no).alias("last_round"), *_SCORE_COLUMNS
        )
        results = pass_results if results is None else results.unionByName(pass_results)
        if pass_no == max_passes:
            break

        results = materialize(results)
        anomalies = results.filter("is_anomaly")
        species_stats = (
            anomalies.groupBy("species")
            .agg(F.count("*"), F.max("last_round"))
            .collect()
        )
        active_partitions = [
            (species,)
            for species, _, last_round in species_stats
            if last_round == pass_no
        ]
        if not active_partitions:
            break
        # Re-read the staging table on each pass to keep the query plan from growing.
        anomaly_keys = broadcast_if_small(
            anomalies.select(*ANIMAL_KEY), sum(row[1] for row in species_stats)
        )
        remaining_fixes = staging_table.read(active_partitions).join(
            anomaly_keys, list(ANIMAL_KEY), "left_anti"
        )
        tracks = all_tracks.without(anomaly_keys)
    return first_per_key(results, ANIMAL_KEY, [F.desc("last_round")])


def leave_one_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's distance from a corridor built from the rest of its species."""
    return score_leave_one_out(load(spark, data_dir, "silver_fixes"))


def robust_corridor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect corridor anomalies, including moderate outliers otherwise masked by extreme ones."""
    return peel_anomalies(load(spark, data_dir, "silver_fixes"))
