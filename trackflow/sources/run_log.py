"""Log of scoring runs, with their parameters, metrics and attached tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.session import run_concurrently, create_local_dataframe
from trackflow.sources.tables import VersionedTable

RUN_SCHEMA = (
    "run_id string, experiment string, start_time timestamp, species string, dtw_window int, "
    "anomaly_threshold_std double, mean_dtw_distance double, std_dtw_distance double, "
    "anomaly_threshold double, anomaly_rate double, total_individuals bigint, anomaly_count bigint"
)


@dataclass(frozen=True)
class RunLog:
    """An append-only log with one row per run and species."""

    spark: SparkSession
    root: str

    def runs(self, experiment: str | None = None) -> DataFrame:
        """Return all runs, optionally filtered by experiment. A missing log is treated as empty."""
        table = self._table("runs")
        runs_df = table.read() if table.exists() else self._no_runs()
        return (
            runs_df
            if experiment is None
            else runs_df.filter(F.col("experiment") == experiment)
        )

    def has_entry(self, entry_id: str) -> bool:
        return self._table("runs").version_of(entry_id) is not None

    def append(
        self, entry_id: str, runs_df: DataFrame, **attachments: DataFrame
    ) -> None:
        """Log one or more runs, using ``entry_id`` as the idempotency token.

        Attachments are written first, so they always exist by the time a run is visible.
        """
        if self.has_entry(entry_id):
            return
        writes = [
            partial(self._table(f"attachments/{entry_id}/{name}").overwrite, df)
            for name, df in attachments.items()
        ]
        run_concurrently(self.spark, *writes)
        self._table("runs").append(
            runs_df.select(self._no_runs().columns), token=entry_id
        )

    def attachment(self, entry_id: str, name: str) -> DataFrame:
        return self._table(f"attachments/{entry_id}/{name}").read()

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def _no_runs(self) -> DataFrame:
        return create_local_dataframe(self.spark, [], RUN_SCHEMA)
