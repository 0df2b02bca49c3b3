"""Streaming jobs that incrementally update per-track results for late or corrected fixes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.keys import ANIMAL_KEY, ANIMAL_WEEK_KEY, FIX_KEY
from trackflow.plans.fixes import POSITION_COLUMNS
from trackflow.plans.gold.history import (
    FixHistory,
    TrackCalendar,
    Weeks,
    prepare_history_rows,
)
from trackflow.plans.gold.models import COORDINATE_COLUMNS, with_motion
from trackflow.session import run_concurrently, materialize, new_scratch_path
from trackflow.sources.tables import VersionedTable
from trackflow.streaming.job import StreamingJob, replay_feed


class TrackJob(StreamingJob):
    """Base job that maintains the fix history and a ``result`` table partitioned by month."""

    # The animal key columns, followed by the time column whose month partitions the result.
    result_key: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.history = FixHistory(spark, f"{root}/fixes")
        self.result = VersionedTable(
            spark,
            f"{root}/result",
            order_by=self.result_key,
            month_of=self.result_key[-1],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return prepare_history_rows(stream)

    def read(self) -> DataFrame:
        return self.result.read()


class LiveMovements(TrackJob):
    """Compute displacement and speed per fix. A delivery updates its own row and the next one."""

    result_key = FIX_KEY

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.calendar = TrackCalendar(spark, f"{root}/calendar")

    def store(self, batch: DataFrame, token: str) -> None:
        batch_weeks = materialize(batch.select(*ANIMAL_WEEK_KEY).distinct())
        run_concurrently(
            self.spark,
            lambda: self.history.add(batch, token),
            lambda: self.calendar.add(batch_weeks),
        )
        weeks_to_update, weeks_to_read = self.calendar.affected_by(batch_weeks)
        points = self.history.during(weeks_to_read).withColumnsRenamed(
            dict(zip(POSITION_COLUMNS, COORDINATE_COLUMNS))
        )
        movements = weeks_to_update.select(with_motion(materialize(points)))
        columns = (*FIX_KEY, *COORDINATE_COLUMNS, "displacement", "speed_deg_per_hour")
        self.result.merge(movements.select(*columns), FIX_KEY, token=token)


class LiveWeeklyPositions(TrackJob):
    """Compute the fix count, mean position and bounding box per animal and week.

    A correction can invalidate a minimum or maximum, so affected weeks are fully recomputed.
    """

    result_key = ANIMAL_WEEK_KEY

    def store(self, batch: DataFrame, token: str) -> None:
        self.history.add(batch, token)
        fixes = self.history.during(Weeks.of(batch))
        weekly_stats = fixes.groupBy(*ANIMAL_WEEK_KEY).agg(
            F.count("*").alias("fix_count"),
            F.avg("location_lat").alias("avg_latitude"),
            F.avg("location_long").alias("avg_longitude"),
            F.min("location_lat").alias("min_latitude"),
            F.max("location_lat").alias("max_latitude"),
            F.min("location_long").alias("min_longitude"),
            F.max("location_long").alias("max_longitude"),
        )
        self.result.merge(weekly_stats, ANIMAL_WEEK_KEY, token=token)


class LiveSessions(TrackJob):
    """Sessionize each animal's fixes by inactivity gap. A late fix can merge two sessions."""

    result_key = (*ANIMAL_KEY, "session_end")

    def __init__(self, spark: SparkSession, root: str, max_gap_hours: int = 30) -> None:
        super().__init__(spark, root)
        self.max_gap_micros = max_gap_hours * utc.MICROS_PER_HOUR

    def store(self, batch: DataFrame, token: str) -> None:
        new_fixes = batch.select(*FIX_KEY).distinct()
        # Use the version before this batch so a retry after a crash does not match its own fixes.
        if version := self.history.table.version_before(token):
            existing_fixes = self.history.during(Weeks.of(batch), version)
            new_fixes = new_fixes.join(existing_fixes, list(FIX_KEY), "left_anti")
        run_concurrently(
            self.spark,
            lambda: self._revise(new_fixes, token),
            lambda: self.history.add(batch, token),
        )

    def _revise(self, new_fixes: DataFrame, token: str) -> None:
        new_intervals = materialize(self._spells(new_fixes))
        intervals = new_intervals.withColumn("is_stored", F.lit(False))
        if self.result.exists():
            stored_sessions = self._within_reach(new_intervals)
            intervals = intervals.unionByName(
                stored_sessions.withColumn("is_stored", F.lit(True))
            )

        is_unchanged = F.bool_and("is_stored").over(
            Window.partitionBy(*ANIMAL_KEY, "session_no")
        )
        session_parts = self._number_sessions(intervals).withColumn(
            "is_untouched", is_unchanged
        )
        session_parts = materialize(session_parts.filter("NOT is_untouched"))
        sessions = session_parts.groupBy(*ANIMAL_KEY, "session_no").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("fix_count").alias("fix_count"),
        )
        superseded = session_parts.filter("is_stored").select(new_intervals.columns)
        self.result.merge(
            sessions.drop("session_no"), self.result_key, (), superseded, token
        )

    def _within_reach(self, intervals: DataFrame) -> DataFrame:
        """Read stored sessions for the same animals, pruning monthly partitions too old to merge."""
        cutoff = F.timestamp_micros(
            F.unix_micros(F.min("session_start")) - self.max_gap_micros
        )
        min_month = intervals.agg(utc.month_label(cutoff)).first()[0]
        months = [
            month
            for month in self.result.folders()
            if min_month and month >= (min_month,)
        ]
        return self.result.read(months).join(
            intervals.select(*ANIMAL_KEY), list(ANIMAL_KEY), "left_semi"
        )

    def _spells(self, fixes: DataFrame) -> DataFrame:
        """Pre-aggregate fixes into one interval per animal and time bucket.

        Buckets are as wide as the maximum gap, so fixes in the same bucket always share a session.
        """
        fix_micros = F.unix_micros("fix_time")
        buckets = fixes.groupBy(
            *ANIMAL_KEY,
            (fix_micros - F.pmod(fix_micros, self.max_gap_micros)).alias("slot"),
        )
        return buckets.agg(
            F.min("fix_time").alias("session_start"),
            F.max("fix_time").alias("session_end"),
            F.count("*").alias("fix_count"),
        ).drop("slot")

    def _number_sessions(self, intervals: DataFrame) -> DataFrame:
        """Assign a per-animal ``session_no`` that increments when the maximum gap is exceeded.

        Window size is bounded by the time span: an animal has at most two rows per time bucket.
        """
        window = Window.partitionBy(*ANIMAL_KEY).orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = (
            utc.micros_between(prev_max_end, "session_start") <= self.max_gap_micros
        )
        return intervals.withColumn(
            "opens", F.when(is_same_session, 0).otherwise(1)
        ).withColumn("session_no", F.sum("opens").over(window))


def stream_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed and return the movements table."""
    job = LiveMovements(spark, new_scratch_path(spark, "live-movements"))
    return job.catch_up(replay_feed(spark, data_dir))


def stream_weekly_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed and return each animal's weekly positions."""
    job = LiveWeeklyPositions(spark, new_scratch_path(spark, "live-weeks"))
    return job.catch_up(replay_feed(spark, data_dir))


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed and return each animal's tracking sessions."""
    job = LiveSessions(spark, new_scratch_path(spark, "live-sessions"))
    return job.catch_up(replay_feed(spark, data_dir))
