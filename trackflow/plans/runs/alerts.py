"""Alert evaluation and anomaly rate trends based on the run log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.operators.windows import SlicedWindow
from trackflow.session import materialize
from trackflow.sources.dataset import load_if_present

# Alert when the fraction of flagged animals is strictly greater than this threshold.
ALERT_RATE = 0.05


def _logged_rate() -> Column:
    """Return the anomaly rate, replacing null (unfinished run) and NaN (nothing scored) with 0."""
    return F.zeroifnull(F.nanvl("anomaly_rate", F.lit(0.0)))


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return all rows of each experiment's latest run, regardless of run status."""
    newest_first = Window.partitionBy("experiment").orderBy(
        F.desc("start_time"), F.desc("run_id")
    )
    return (
        runs.withColumn("age", F.rank().over(newest_first))
        .filter(F.col("age") == 1)
        .drop("age")
    )


def evaluate_alerts(runs: DataFrame, alert_rate: float = ALERT_RATE) -> DataFrame:
    """Add a ``verdict`` of ``alert`` or ``healthy`` and a one-line ``message`` to each row."""
    rate = F.col("anomaly_rate")
    count = F.col("anomaly_count")
    alert_message = F.format_string(
        "Alert: %.1f%% of the animals (%d) are off corridor", rate * 100, count
    )
    healthy_message = F.format_string(
        "Healthy: %.1f%% of the animals are off corridor", rate * 100
    )
    return (
        runs.withColumns(
            {"anomaly_rate": _logged_rate(), "anomaly_count": F.zeroifnull(count)}
        )
        .withColumn("verdict", F.when(rate > alert_rate, "alert").otherwise("healthy"))
        .withColumn(
            "message",
            F.when(rate > alert_rate, alert_message).otherwise(healthy_message),
        )
    )


def compute_rate_trends(
    runs: DataFrame, trailing_runs: int = 4, alert_rate: float = ALERT_RATE
) -> DataFrame:
    """Return each finished run with its previous rate, moving average and alert streak length."""
    finished_runs = runs.filter(F.col("run_status") == "FINISHED").select(
        "run_id", "experiment", "start_time", _logged_rate().alias("anomaly_rate")
    )
    run_window = SlicedWindow.fit(
        finished_runs, ["experiment"], F.struct("start_time", "run_id")
    )
    rate = F.col("anomaly_rate")
    run_no = F.col("run_no")
    numbered_runs = materialize(run_window.with_row_number(finished_runs, "run_no"))
    with_streaks = run_window.with_running_maxima(
        numbered_runs, last_healthy=F.when(rate <= alert_rate, run_no).otherwise(0)
    )

    # Explode each rate onto its own run and the next few to avoid one partition per experiment.
    run_offset = F.col("age")
    trailing_stats = (
        numbered_runs.withColumn(
            "age", F.explode(F.lit(list(range(max(2, trailing_runs)))))
        )
        .groupBy("experiment", (run_no + run_offset).alias("run_no"))
        .agg(
            F.max(F.when(run_offset == 1, rate)).alias("previous_rate"),
            F.avg(F.when(run_offset < trailing_runs, rate)).alias("trailing_rate"),
        )
    )
    return with_streaks.join(trailing_stats, ["experiment", "run_no"]).select(
        "run_id",
        "experiment",
        "start_time",
        "run_no",
        "anomaly_rate",
        "previous_rate",
        "trailing_rate",
        (run_no - F.col("last_healthy")).alias("alert_streak"),
    )


def anomaly_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's latest alert status, or no rows if the log is missing or empty."""
    return evaluate_alerts(
        get_latest_runs(load_if_present(spark, data_dir, "scoring_runs"))
    ).select(
        "experiment",
        "run_id",
        "start_time",
        "anomaly_rate",
        "anomaly_count",
        "verdict",
        "message",
    )


def run_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's anomaly rate trend across runs."""
    return compute_rate_trends(load_if_present(spark, data_dir, "scoring_runs"))
