"""Landing zone for raw records, stored as JSON Lines partitioned by species and landing date."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.sources.failures import Failure
from trackflow.sources.tables import VersionedTable

RECORDS_PER_FILE = 500_000


class LatestLandingPartitions(NamedTuple):
    """The latest raw landing partition for each species, used as input to the cleaning stage."""

    # Includes ``species`` and the ``fields`` map. Excludes records of failed species.
    records: DataFrame
    # Sort order for deduplication: the first record for each fix is kept.
    reading_order: list[Column]
    # Species with no landed data are omitted.
    dates: dict[str, date]
    failures: dict[str, Failure]

    def failures_among(self, species: Sequence[str]) -> dict[str, Failure]:
        """Return the recorded failures, plus one for each given species with no landed data."""
        no_files = Failure("no_files", "Nothing has landed")
        return {
            label: no_files for label in species if label not in self.dates
        } | self.failures


class LandingZone:
    """Store unmodified source records in ``fields``, along with ingestion metadata.

    Spark does not guarantee row order, so ``source_id`` (the study or export) and ``record_no``
    preserve the source order needed for deduplication.
    """

    def __init__(
        self, spark: SparkSession, root: str, records_per_file: int = RECORDS_PER_FILE
    ):
        self.table = VersionedTable(
            spark,
            root,
            partition_by=("species", "landing_date"),
            file_format="json",
            rows_per_file=records_per_file,
        )

    def land(self, records_df: DataFrame, run_time: datetime) -> dict[str, str]:
        """Append a batch atomically, at most once per run time. Return each species' folder."""
        landing_date = _format_landing_date(run_time)
        landed_at = _format_landing_time(run_time)
        landing_df = records_df.select(
            "species",
            F.lit(landing_date).alias("landing_date"),
            F.lit(landed_at).alias("landed_at"),
            "source_id",
            "record_no",
            "fields",
        )
        self.table.append(landing_df, token=landed_at)
        version = self.table.version_of(landed_at)
        before = self.table.folders(version - 1)
        after = self.table.folders(version)
        return {
            key[0]: paths[-1]
            for key, paths in after.items()
            if paths != before.get(key)
        }

    def has_landing(self, run_time: datetime) -> bool:
        return self.table.version_of(_format_landing_time(run_time)) is not None

    def last_day(self) -> date | None:
        """Return the latest landing date across all species, if any."""
        return max(
            (date.fromisoformat(day) for _, day in self.table.folders()), default=None
        )

    def landed_at(self, run_time: datetime) -> DataFrame:
        """Read the batch that landed at ``run_time``."""
        partitions = [
            (species, _format_landing_date(run_time))
            for species, _ in self.table.folders()
        ]
        return self.table.read(partitions).filter(
            F.col("landed_at") == _format_landing_time(run_time)
        )

    def newest_days(
        self, species: Sequence[str], fall_back: bool = False
    ) -> LatestLandingPartitions:
        """Read the latest date partition for each species, including all batches from that day.

        ``fall_back`` is ignored: writes are atomic, so a batch is never incomplete.
        """
        latest_dates = {
            label: day
            for label, day in sorted(self.table.folders())
            if label in species
        }
        records_df = self.table.read(latest_dates.items())
        dedup_order = [F.desc("landed_at"), F.asc("source_id"), F.asc("record_no")]
        dates = {label: date.fromisoformat(day) for label, day in latest_dates.items()}
        return LatestLandingPartitions(records_df, dedup_order, dates, failures={})


def _format_landing_date(run_time: datetime) -> str:
    return run_time.astimezone(UTC).date().isoformat()


def _format_landing_time(run_time: datetime) -> str:
    """Format as a fixed-width UTC timestamp so that the strings sort chronologically."""
    return run_time.astimezone(UTC).isoformat(timespec="microseconds")
