"""History of delivered fixes, from which incremental updates read only the affected weeks.

The history is stored in tables because Spark's state store would put the entire history of a
high-frequency tag into a single task.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.keys import ANIMAL_KEY, ANIMAL_WEEK_KEY, FIX_KEY
from trackflow.operators.joins import broadcast_if_small
from trackflow.plans.fixes import POSITION_COLUMNS
from trackflow.plans.silver.merge import get_valid_deliveries
from trackflow.session import materialize
from trackflow.sources.tables import VersionedTable


def with_week(fixes: DataFrame) -> DataFrame:
    return fixes.withColumn("week_start", utc.week_start("fix_time"))


def prepare_history_rows(feed: DataFrame) -> DataFrame:
    """Return the feed's valid deliveries in the ``FixHistory`` schema."""
    return with_week(
        get_valid_deliveries(feed).select(*FIX_KEY, *POSITION_COLUMNS, "delivery_id")
    )


class Weeks(NamedTuple):
    """A set of animal-week keys and their distinct week starts in epoch seconds."""

    rows: DataFrame
    starts: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> "Weeks":
        weeks = materialize(df.select(*ANIMAL_WEEK_KEY).distinct())
        counts_by_week = dict(
            weeks.groupBy(F.unix_seconds("week_start")).count().collect()
        )
        return cls(
            broadcast_if_small(weeks, sum(counts_by_week.values())),
            sorted(counts_by_week),
        )

    def select(self, fixes: DataFrame) -> DataFrame:
        """Filter fixes to these animal-weeks. The time range is pushed down to the scan."""
        first = min(self.starts, default=0)
        last = max(self.starts, default=0)
        bounds = (
            F.timestamp_seconds(F.lit(s))
            for s in (first, last + 7 * utc.SECONDS_PER_DAY)
        )
        in_range = fixes.filter(F.col("fix_time").between(*bounds))
        return in_range.join(self.rows, list(ANIMAL_WEEK_KEY), "left_semi").select(
            fixes.columns
        )


class FixHistory:
    """The latest delivery of every fix, partitioned by month. Adding deliveries is idempotent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(
            spark, root, order_by=FIX_KEY, month_of="week_start"
        )

    def add(self, deliveries: DataFrame, token: str | None = None) -> None:
        self.table.merge(deliveries, FIX_KEY, precedence=["delivery_id"], token=token)

    def during(self, weeks: Weeks, version: int | None = None) -> DataFrame:
        return weeks.select(
            self.table.read(self.table.partition_sizes(weeks.rows), version)
        )


class TrackCalendar:
    """An index of the weeks that have fixes, with one row per animal.

    Locates the fixes before and after a week without scanning any, regardless of gap length.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(spark, root, partition_by=["species"])

    def add(self, weeks: DataFrame) -> None:
        updates = _collect_weeks_by_animal(weeks)
        if self.table.exists():
            updates = updates.join(self._stored(weeks), list(ANIMAL_KEY), "left")
        else:
            updates = updates.withColumn("weeks", F.col("added"))
        merged_weeks = F.sort_array(
            F.array_union(F.coalesce("weeks", "added"), "added")
        )
        self.table.merge(
            updates.select(*ANIMAL_KEY, merged_weeks.alias("weeks")), ANIMAL_KEY
        )

    def affected_by(self, weeks: DataFrame) -> tuple[Weeks, Weeks]:
        """Return the weeks to recompute when ``weeks`` change, and the input weeks required.

        Speed depends on the previous fix, so a change also affects the animal's next week with
        fixes and requires its previous one as input.
        """
        animal_weeks = _collect_weeks_by_animal(weeks).join(
            self._stored(weeks), list(ANIMAL_KEY)
        )

        def get_weeks_at_offsets(*offsets: int) -> Weeks:
            def matches_offset(_: Column, index: Column) -> Column:
                source_weeks = F.array(
                    *[F.get("weeks", index - offset) for offset in offsets]
                )
                return F.arrays_overlap(source_weeks, "added")

            week_start = F.explode(F.filter("weeks", matches_offset)).alias(
                "week_start"
            )
            return Weeks.of(animal_weeks.select(*ANIMAL_KEY, week_start))

        animal_weeks = materialize(animal_weeks)
        return get_weeks_at_offsets(0, 1), get_weeks_at_offsets(-1, 0, 1)

    def _stored(self, weeks: DataFrame) -> DataFrame:
        return self.table.read(self.table.partition_sizes(weeks))


def _collect_weeks_by_animal(weeks: DataFrame) -> DataFrame:
    return weeks.groupBy(*ANIMAL_KEY).agg(F.collect_set("week_start").alias("added"))
