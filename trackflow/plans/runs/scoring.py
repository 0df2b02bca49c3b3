"""The scoring stage: score and flag every animal, and log the run."""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.keys import ANIMAL_KEY
from trackflow.plans.corridor.scores import (
    DEFAULT_SCORING_CONFIG,
    Scoring,
    build_distance_histogram,
    flag_anomalies,
    score_and_flag,
    score_animals,
)
from trackflow.session import new_scratch_path
from trackflow.sources.dataset import load
from trackflow.sources.run_log import RunLog

logger = logging.getLogger(__name__)

WEEKLY_EXPERIMENT = "weekly_corridor"
SWEEP_EXPERIMENT = "parameter_sweep"


def compute_run_metrics(flagged: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the six logged metrics for each group with at least one scored animal."""
    stat_columns = ("mean_dtw_distance", "std_dtw_distance", "anomaly_threshold")
    return flagged.groupBy(*group_keys, *stat_columns).agg(
        F.count("*").alias("total_individuals"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        (F.count_if("is_anomaly") / F.count("*")).alias("anomaly_rate"),
    )


def _run_metadata_columns(
    run_id: Column, experiment: str, start_time: datetime | None
) -> dict[str, Column]:
    started_at = F.lit(start_time or datetime.now(UTC))
    return {"run_id": run_id, "experiment": F.lit(experiment), "start_time": started_at}


def run_scoring(
    fixes: DataFrame,
    log: RunLog,
    config: Scoring = DEFAULT_SCORING_CONFIG,
    experiment: str = WEEKLY_EXPERIMENT,
    run_id: str | None = None,
    start_time: datetime | None = None,
) -> str:
    """Score all species, log one row per species, and return the run ID.

    The run's ``histogram`` and flagged ``anomalies`` are stored as attachments. Idempotent per
    ``run_id``: a run that is already in the log is not scored or logged again.
    """
    run_id = run_id or uuid.uuid4().hex
    if log.has_entry(run_id):
        return run_id
    metadata_columns = _run_metadata_columns(F.lit(run_id), experiment, start_time)

    flagged = score_and_flag(fixes, config)
    run_metrics = (
        fixes.select("species")
        .distinct()
        .join(compute_run_metrics(flagged, ["species"]), "species", "left")
        .fillna(0, ["total_individuals", "anomaly_count", "anomaly_rate"])
        .withColumn("dtw_window", F.lit(config.window))
        .withColumn("anomaly_threshold_std", F.lit(float(config.deviations)))
        .withColumns(metadata_columns)
    )
    anomalies = flagged.filter("is_anomaly").select(
        *ANIMAL_KEY, "n_fixes", "dtw_distance", "anomaly_threshold"
    )
    log.append(
        run_id,
        run_metrics,
        histogram=build_distance_histogram(flagged),
        anomalies=anomalies,
    )
    logger.info("Logged run %s of %s", run_id, experiment)
    return run_id


def sweep_parameters(
    fixes: DataFrame,
    log: RunLog,
    windows: Sequence[int] = (1, 3, 10, 30),
    std_thresholds: Sequence[float] = (1.5, 2.0, 2.5, 3.0),
    experiment: str = SWEEP_EXPERIMENT,
) -> DataFrame:
    """Log a separate run for each combination of DTW window and threshold, and return those runs.

    The corridor is built once, and each window is scored once for all thresholds.
    """
    sweep_id = uuid.uuid4().hex
    param_columns = ["dtw_window", "anomaly_threshold_std"]
    metadata_columns = _run_metadata_columns(
        F.concat_ws("-", F.lit(sweep_id), *param_columns), experiment, None
    )
    scores = score_animals(fixes, windows=windows).withColumn(
        "anomaly_threshold_std",
        F.explode(F.lit([float(value) for value in std_thresholds])),
    )
    flagged = flag_anomalies(
        scores, ["species", *param_columns], F.col("anomaly_threshold_std")
    )
    log.append(
        sweep_id,
        compute_run_metrics(flagged, ["species", *param_columns]).withColumns(
            metadata_columns
        ),
    )
    return log.runs(experiment).filter(F.col("run_id").startswith(sweep_id))


def corridor_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stage and return its rows from the run log."""
    log = RunLog(spark, new_scratch_path(spark, "run-log"))
    run_id = run_scoring(load(spark, data_dir, "silver_fixes"), log)
    return log.runs().filter(F.col("run_id") == run_id)


def dtw_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each species' anomaly rate to the DTW window and threshold."""
    log = RunLog(spark, new_scratch_path(spark, "run-log"))
    return sweep_parameters(load(spark, data_dir, "silver_fixes"), log).select(
        "species",
        "dtw_window",
        "anomaly_threshold_std",
        "total_individuals",
        "mean_dtw_distance",
        "std_dtw_distance",
        "anomaly_threshold",
        "anomaly_count",
        "anomaly_rate",
    )
