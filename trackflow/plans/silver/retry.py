"""Log cleaning attempts so that a partially failed run can retry only the failed species."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.plans.silver.refresh import refresh_clean_table
from trackflow.sources.archive import RawArchive
from trackflow.sources.landing import LandingZone
from trackflow.sources.tables import VersionedTable

_LOG_COLUMNS = (
    "species",
    "status",
    "error_code",
    "error_message",
    "landing_date",
    "records_written",
    "table_rows",
)


class CleaningLog:
    """An append-only log with one row per attempt and species. Attempt numbers start at 1."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = VersionedTable(spark, root)

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, outcomes: DataFrame) -> DataFrame:
        """Log the outcomes of ``refresh_clean_table`` as the next attempt and return the new rows."""
        attempt_no = self._table.version() + 1
        self._table.append(
            outcomes.select(F.lit(attempt_no).alias("attempt_no"), *_LOG_COLUMNS)
        )
        return self.read().filter(F.col("attempt_no") == attempt_no)

    def failed_species(self) -> list[str]:
        """Return each species whose latest attempt failed."""
        if not self._table.exists():
            return []
        latest_statuses = (
            self.read().groupBy("species").agg(F.max_by("status", "attempt_no"))
        )
        return sorted(
            label for label, status in latest_statuses.collect() if status == "failed"
        )


def retry_failed_species(
    source: LandingZone | RawArchive,
    table: VersionedTable,
    log: CleaningLog,
    run_date: date,
    species: Sequence[str] | None = None,
) -> DataFrame:
    """Retry cleaning ``species`` (default: the logged failures) from their latest readable day.

    The attempt is logged and returned. Raw files and stored rows of other species are not read.
    """
    species_to_retry = log.failed_species() if species is None else species
    return log.append(
        refresh_clean_table(source, table, species_to_retry, run_date, fall_back=True)
    )
