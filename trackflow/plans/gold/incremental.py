"""Update the weekly report incrementally by recomputing only the weeks affected by a feed."""

from pyspark.sql import DataFrame, SparkSession

from trackflow.keys import ANIMAL_WEEK_KEY, FIX_KEY
from trackflow.plans.fixes import POSITION_COLUMNS, filter_named_fixes
from trackflow.plans.gold.history import (
    FixHistory,
    TrackCalendar,
    prepare_history_rows,
    with_week,
)
from trackflow.plans.gold.models import (
    COORDINATE_COLUMNS,
    build_movements,
    build_weekly_report,
    stage_sightings,
    with_motion,
)
from trackflow.plans.silver.merge import deduplicate_deliveries
from trackflow.session import (
    run_concurrently,
    materialize,
    materialize_with_count,
    new_scratch_path,
    get_sort_task_count,
)
from trackflow.sources.dataset import load
from trackflow.sources.tables import VersionedTable


class IncrementalReport:
    """A weekly report over the base ``fixes`` and all subsequently applied feeds.

    Deliveries are stored alongside the report, so feeds can be replayed or applied out of order.
    """

    def __init__(self, fixes: DataFrame, root: str) -> None:
        self.spark = fixes.sparkSession
        self.fixes = fixes
        self.weeks = VersionedTable(self.spark, f"{root}/weeks", month_of="week_start")
        self.deliveries = FixHistory(self.spark, f"{root}/deliveries")
        self.calendar = TrackCalendar(self.spark, f"{root}/calendar")

    def build(self) -> None:
        """Write the initial report from the base fixes if it does not exist yet."""
        if not self.weeks.exists():
            self.calendar.add(
                with_week(filter_named_fixes(self.fixes))
                .select(*ANIMAL_WEEK_KEY)
                .distinct()
            )
            num_tasks = get_sort_task_count(self.spark, self.fixes.count())
            report = build_weekly_report(
                build_movements(stage_sightings(self.fixes)), num_tasks
            )
            self.weeks.overwrite(report.hint("rebalance", "week_start"))

    def apply(self, feed: DataFrame) -> None:
        """Recompute and upsert the weeks that contain a delivered fix or the fix following it."""
        deliveries = prepare_history_rows(feed)
        feed_weeks = materialize(deliveries.select(*ANIMAL_WEEK_KEY).distinct())
        run_concurrently(
            self.spark,
            lambda: self.deliveries.add(deliveries),
            lambda: self.calendar.add(feed_weeks),
        )
        affected_weeks, input_weeks = self.calendar.affected_by(feed_weeks)
        base_fixes = input_weeks.select(
            with_week(self.fixes.select(*FIX_KEY, *POSITION_COLUMNS))
        )
        versions = self.deliveries.during(input_weeks).unionByName(
            base_fixes, allowMissingColumns=True
        )
        points = deduplicate_deliveries(versions).withColumnsRenamed(
            dict(zip(POSITION_COLUMNS, COORDINATE_COLUMNS))
        )
        points, row_count = materialize_with_count(points)
        movements = affected_weeks.select(with_motion(points))
        self.weeks.merge(
            build_weekly_report(movements, get_sort_task_count(self.spark, row_count)),
            ANIMAL_WEEK_KEY,
        )

    def read(self) -> DataFrame:
        return self.weeks.read()


def weekly_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly report after applying the feed's new, late and corrected fixes."""
    fixes = load(spark, data_dir, "silver_fixes")
    report = IncrementalReport(fixes, new_scratch_path(spark, "report"))
    report.build()
    report.apply(load(spark, data_dir, "fix_feed"))
    return report.read()
