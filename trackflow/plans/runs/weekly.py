"""Weekly pipeline orchestration: ingest, clean, model, check, score and alert."""

import logging
import time
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.plans.bronze.ingest import Inputs, run_ingest
from trackflow.plans.bronze.source import list_catalog_species
from trackflow.plans.corridor.scores import DEFAULT_SCORING_CONFIG, Scoring
from trackflow.plans.gold.models import stage_sightings
from trackflow.plans.gold.quality import (
    QualityGateError,
    enforce_quality_gate,
    run_checks,
)
from trackflow.plans.runs.alerts import evaluate_alerts, get_latest_runs
from trackflow.plans.runs.scoring import WEEKLY_EXPERIMENT, run_scoring
from trackflow.plans.runs.storage import Storage
from trackflow.plans.silver.refresh import refresh_clean_table
from trackflow.session import create_local_dataframe, new_scratch_path
from trackflow.sources.dataset import SOURCES_CAPTURED_AT
from trackflow.sources.failures import UNEXPECTED_ERROR_CATEGORY
from trackflow.sources.folders import Folder
from trackflow.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "model", "check", "score", "alert")


class OutdatedRunError(RuntimeError):
    """Raised when newer data has landed and would be stored under this run's earlier date."""


class WeeklyRun:
    """A resumable pipeline run for one date and storage location.

    Stages exchange data only through storage, and each writes a completion marker. A restart
    resumes at the first stage without a marker. Every stage is atomic and idempotent, so a crash
    between a write and its marker is safe.
    """

    def __init__(
        self,
        inputs: Inputs,
        storage: Storage,
        run_date: date,
        scoring: Scoring = DEFAULT_SCORING_CONFIG,
    ) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.species = list_catalog_species(inputs.catalog)
        self.scoring = scoring
        self.run_date = run_date
        self.run_time = datetime(
            run_date.year, run_date.month, run_date.day, tzinfo=UTC
        )
        self.run_id = f"weekly-{run_date}"

        self.storage = storage
        self.state = Folder(self.spark, f"{storage.root}/runs/{run_date}")
        self.checks = VersionedTable(self.spark, f"{self.state.path}/checks")
        self.verdicts = VersionedTable(self.spark, f"{self.state.path}/verdicts")

    def start(
        self,
        last_stage: str = STAGES[-1],
        retries: int = 2,
        retry_delay_seconds: float = 0,
    ) -> None:
        """Run the pending stages up to and including ``last_stage``.

        Raises ``QualityGateError`` before scoring if a check has failed, and ``OutdatedRunError``
        if data for a later date has landed before this run's clean stage has completed.
        """
        last_landing_date = self.storage.landing.last_day()
        if (
            last_landing_date
            and last_landing_date > self.run_date
            and not self.finished_in("clean")
        ):
            raise OutdatedRunError(
                f"{self.run_id} cannot run after the landing of {last_landing_date}"
            )
        attempt_no = self.state.count("start-*.json") + 1
        self.state.create_json(
            f"start-{attempt_no}.json", {"at": datetime.now(UTC).isoformat()}
        )
        for stage in STAGES[: STAGES.index(last_stage) + 1]:
            if self.finished_in(stage):
                continue
            if stage == "score":
                enforce_quality_gate(self.checks.read())
            self._attempt(stage, retries, retry_delay_seconds)
            self.state.create_json(f"finished-{stage}.json", {"start": attempt_no})
            logger.info("Finished stage %s of %s", stage, self.run_id)

    def finished_in(self, stage: str) -> int | None:
        """Return the 1-based run attempt that completed the stage, or None if it is pending."""
        marker = f"finished-{stage}.json"
        return (
            self.state.read_json(marker)["start"]
            if (self.state / marker).exists()
            else None
        )

    def _attempt(self, stage: str, retries: int, delay_seconds: float) -> None:
        run_stage = getattr(self, f"{stage}_stage")
        for _ in range(retries):
            try:
                return run_stage()
            except Exception:
                logger.exception(
                    "Stage %s of %s failed and is tried again", stage, self.run_id
                )
                time.sleep(delay_seconds)
        return run_stage()

    def ingest_stage(self) -> None:
        _raise_on_stage_failure(
            run_ingest(self.inputs, self.storage.landing_root, self.run_time)
        )

    def clean_stage(self) -> None:
        storage = self.storage
        outcomes = refresh_clean_table(
            storage.landing, storage.clean, self.species, self.run_date
        )
        _raise_on_stage_failure(storage.cleaning_log.append(outcomes))

    def model_stage(self) -> None:
        self.storage.gold.build(self.storage.clean.read())

    def check_stage(self) -> None:
        sightings = stage_sightings(self.storage.clean.read())
        self.checks.overwrite(run_checks(sightings, self.species))

    def score_stage(self) -> None:
        run_scoring(
            self.storage.clean.read(),
            self.storage.log,
            self.scoring,
            run_id=self.run_id,
        )

    def alert_stage(self) -> None:
        self.verdicts.overwrite(
            evaluate_alerts(get_latest_runs(self.storage.log.runs(WEEKLY_EXPERIMENT)))
        )
        for row in self.verdicts.read().filter(F.col("verdict") == "alert").collect():
            logger.warning("%s: %s", row.species, row.message)

    def species_summary(self) -> DataFrame:
        """Return the status, row counts and verdict per catalog species. Call after the run ends."""
        stage_outputs = {
            "raw_records": self.storage.landing.landed_at(self.run_time),
            "clean_records": self.storage.clean.read(),
            "report_rows": self.storage.gold.weekly_report.read(),
        }
        summary = self.inputs.catalog.select("species")
        for name, df in stage_outputs.items():
            counts = df.groupBy("species").agg(F.count("*").alias(name))
            summary = summary.join(counts, "species", "left")

        is_blocked = not self.checks.read().first().gate_passed
        verdicts = (
            self.storage.log.runs().limit(0) if is_blocked else self.verdicts.read()
        )
        return summary.join(verdicts, "species", "left").select(
            "species",
            F.when(F.col("raw_records") > 0, "success")
            .otherwise("failed")
            .alias("status"),
            *[F.zeroifnull(name).alias(name) for name in stage_outputs],
            "total_individuals",
            "anomaly_count",
            "anomaly_threshold",
            F.lit("blocked").alias("verdict") if is_blocked else "verdict",
        )

    def stage_summary(self) -> DataFrame:
        """Return each stage's stored output row count and the run attempt that completed it."""
        current_run = self.storage.log.runs().filter(F.col("run_id") == self.run_id)
        row_counters = {
            "ingest": lambda: self.storage.landing.landed_at(self.run_time).count(),
            "clean": lambda: self.storage.clean.read().count(),
            "model": lambda: self.storage.gold.weekly_report.read().count(),
            "check": lambda: self.checks.read().count(),
            "score": lambda: current_run.agg(F.sum("total_individuals")).first()[0]
            or 0,
            "alert": lambda: self.verdicts.read().count(),
        }
        rows = []
        for stage_no, stage in enumerate(STAGES, start=1):
            attempt_no = self.finished_in(stage)
            rows.append(
                (
                    stage_no,
                    stage,
                    row_counters[stage]() if attempt_no else 0,
                    attempt_no,
                )
            )
        schema = "stage_no int, stage_name string, output_rows bigint, finished_in int"
        return create_local_dataframe(self.spark, rows, schema)


def _raise_on_stage_failure(outcomes: DataFrame) -> None:
    """Fail the stage so it is retried if all species failed and any error was unexpected."""
    rows = outcomes.collect()
    messages = [
        row.error_message for row in rows if row.error_code == UNEXPECTED_ERROR_CATEGORY
    ]
    if messages and all(row.status == "failed" for row in rows):
        raise RuntimeError(f"Every species failed: {messages[0]}")


def _build_recorded_run(spark: SparkSession, data_dir: str, root: str) -> WeeklyRun:
    return WeeklyRun(
        Inputs(spark, data_dir), Storage(spark, root), SOURCES_CAPTURED_AT.date()
    )


def _run_and_return(run: WeeklyRun) -> WeeklyRun:
    try:
        run.start()
    except QualityGateError as error:
        logger.warning("%s is blocked. %s", run.run_id, error)
    return run


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly pipeline on empty storage and return the per-species summary."""
    run = _build_recorded_run(spark, data_dir, new_scratch_path(spark, "weekly"))
    return _run_and_return(run).species_summary()


def weekly_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the weekly run after cleaning, resume it, and return the per-stage summary."""
    root = new_scratch_path(spark, "weekly")
    _build_recorded_run(spark, data_dir, root).start(last_stage="clean")
    return _run_and_return(_build_recorded_run(spark, data_dir, root)).stage_summary()
