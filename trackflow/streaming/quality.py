"""Streaming data quality checks for the live feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.plans.bronze.source import list_catalog_species
from trackflow.plans.silver.cleaning import has_position
from trackflow.session import run_concurrently, materialize, new_scratch_path
from trackflow.sources.dataset import load
from trackflow.sources.tables import VersionedTable
from trackflow.streaming.job import StreamingJob, replay_feed

_FEED_DAY_KEYS = ["species", "received_date"]


def _defect_conditions() -> dict[str, Column]:
    return {
        "null_ids": F.col("individual_id").isNull(),
        "null_times": F.col("fix_time").isNull(),
        "no_position": ~has_position(),
    }


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    totals = [
        F.sum(name).alias(name) for name in counts.columns if name not in _FEED_DAY_KEYS
    ]
    return counts.groupBy(*_FEED_DAY_KEYS).agg(*totals)


class LiveFeedQuality(StreamingJob):
    """Count invalid, duplicate and late deliveries per species and received date.

    A delivery that fails a check is written to ``quarantine`` once, with its failure ``reasons``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        accepted_species: Sequence[str],
        late_hours: float = 168,
    ) -> None:
        super().__init__(spark, root)
        self.seen = VersionedTable(spark, f"{root}/seen")
        self.counts = VersionedTable(spark, f"{root}/counts")
        self.quarantine = VersionedTable(spark, f"{root}/quarantine")
        self.is_accepted = F.col("species").isin(list(accepted_species))
        self.is_late = utc.hours_between("fix_time", "received_at") > late_hours

    def store(self, batch: DataFrame, token: str) -> None:
        deliveries = materialize(self._mark_new(batch, token))
        new_deliveries = deliveries.filter("is_new")

        checks = {**_defect_conditions(), "unaccepted_species": ~self.is_accepted}
        reasons = F.array(*[F.when(failed, name) for name, failed in checks.items()])
        checked = new_deliveries.select(
            *batch.columns, F.array_compact(reasons).alias("reasons")
        )
        rejected = checked.filter(F.size("reasons") > 0)

        metrics = {**_defect_conditions(), "late_fixes": self.is_late}
        counts = deliveries.groupBy(
            "species", utc.date("received_at").alias("received_date")
        ).agg(
            F.count_if("is_new").alias("deliveries"),
            (F.sum("count") - F.count_if("is_new")).alias("redeliveries"),
            *[
                F.count_if(F.col("is_new") & cond).alias(name)
                for name, cond in metrics.items()
            ],
        )
        if self.counts.exists():
            counts = _sum_daily_counts(counts.unionByName(self.counts.read()))
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(rejected, token),
            lambda: self.counts.overwrite(counts, token),
            lambda: self.seen.append(new_deliveries.select("delivery_id"), token),
        )

    def _mark_new(self, batch: DataFrame, token: str) -> DataFrame:
        """Deduplicate deliveries, adding an occurrence ``count`` and an ``is_new`` flag."""
        deliveries = batch.groupBy(*batch.columns).count()
        # Use the version before this batch so a retry after a crash does not match its own IDs.
        version = self.seen.version_before(token)
        if version == 0:
            return deliveries.withColumn("is_new", F.lit(True))
        # IDs increase over time, so a range filter lets Parquet skip nearly all of the history.
        min_id, max_id = batch.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        seen = self.seen.read(version=version).filter(
            F.col("delivery_id").between(min_id, max_id)
        )
        flagged = deliveries.join(
            seen.withColumn("is_new", F.lit(False)), "delivery_id", "left"
        )
        return flagged.fillna({"is_new": True})

    def read(self) -> DataFrame:
        has_no_defects = sum(map(F.col, _defect_conditions())) == 0
        return (
            self.counts.read()
            .withColumn("species_accepted", self.is_accepted)
            .withColumn("passed", self.is_accepted & has_no_defects)
        )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed and return the daily data quality counts."""
    accepted_species = list_catalog_species(load(spark, data_dir, "species_catalog"))
    job = LiveFeedQuality(
        spark, new_scratch_path(spark, "live-quality"), accepted_species
    )
    return job.catch_up(replay_feed(spark, data_dir))
