"""Compare scoring runs to separate new anomalies that need review from recurring weekly alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.keys import ANIMAL_KEY
from trackflow.plans.corridor.scores import score_and_flag
from trackflow.plans.silver.merge import preview_merge
from trackflow.session import run_concurrently
from trackflow.sources.dataset import SOURCES_CAPTURED_AT, load


def compare_anomaly_flags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify animals flagged in either run as ``new``, ``persisting`` or ``cleared``.

    Animals with no score in the later run are ``unscored``. ``is_threshold_effect`` is true when
    the flag would also have changed with the earlier distance and the new threshold, meaning that
    a shift in the population explains the change.
    """

    def select_with_suffix(flagged: DataFrame, suffix: str) -> DataFrame:
        return flagged.select(
            *ANIMAL_KEY,
            F.col("dtw_distance").alias(f"distance_{suffix}"),
            F.col("anomaly_threshold").alias(f"threshold_{suffix}"),
            F.col("is_anomaly").alias(f"flagged_{suffix}"),
        )

    was_flagged = F.col("flagged_before").eqNullSafe(True)
    is_flagged = F.col("flagged_after").eqNullSafe(True)
    change_kind = (
        F.when(F.col("distance_after").isNull(), "unscored")
        .when(~is_flagged, "cleared")
        .when(was_flagged, "persisting")
        .otherwise("new")
    )
    would_be_flagged = F.col("distance_before") > F.col("threshold_after")
    is_threshold_effect = (was_flagged != is_flagged) & would_be_flagged.eqNullSafe(
        is_flagged
    )
    return (
        select_with_suffix(before, "before")
        .join(select_with_suffix(after, "after"), list(ANIMAL_KEY), "full")
        .filter(was_flagged | is_flagged)
        .withColumns(
            {"change_kind": change_kind, "is_threshold_effect": is_threshold_effect}
        )
        .drop("flagged_before", "flagged_after")
    )


def anomaly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anomaly flags before and after a preview merge of the feed."""
    existing_fixes = load(spark, data_dir, "silver_fixes")

    def score_merged() -> DataFrame:
        feed = load(spark, data_dir, "fix_feed")
        return score_and_flag(
            preview_merge(existing_fixes, feed, SOURCES_CAPTURED_AT.date())
        )

    return compare_anomaly_flags(
        *run_concurrently(spark, lambda: score_and_flag(existing_fixes), score_merged)
    )
