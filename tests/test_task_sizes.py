"""Test that task count, not task size, scales with the input, even with few shuffle partitions."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    clean,
    fix_row,
    settings,
    stage_task_counts,
    collect_tuples,
    write_dataset,
)
from trackflow.plans.corridor import periods, scores, template, unbiased
from trackflow.plans.gold import build, models
from trackflow.plans.movement import health, seasons, travel
from trackflow.session import GROUP_ROWS, SORT_ROWS

FIXES, LIMIT = 1_500, 100
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture(scope="module")
def flock_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic dataset: one dense track and 80 15-day tracks, every fourth stationary."""
    rows = [fix_row("dense", at(hours=n), 40 + n / 100) for n in range(300)]
    for n in range(80):
        rows += [
            fix_row(f"bird {n}", at(days=day), 30 + n / 7 + n % 4 * day / 9)
            for day in range(15)
        ]
    assert len(rows) == FIXES
    return write_dataset(spark, tmp_path_factory.mktemp("flock"), silver_fixes=rows)


@pytest.fixture
def one_partition(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 1)
    yield
    spark.conf.set(conf_key, original_value)


def low_limits(spark):
    return settings(spark, {GROUP_ROWS.setting: LIMIT, SORT_ROWS.setting: LIMIT})


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("query", "sorts"),
    [
        (travel.daily_travel, 3),
        (build.gold_build, 1),
        (models.movements, 1),
        (health.dropped_tags, 2),
        (seasons.stopovers, 2),
        (periods.yearly_dtw_anomalies, 2),
        (scores.score_histogram, 2),
        (unbiased.leave_one_out_scores, 4),
        (models.weekly_report, 1),
    ],
)
def test_sort_stages_have_sufficient_parallelism(
    spark, flock_dir, one_partition, query, sorts
):
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with low_limits(spark):
            actual = collect_tuples(query(spark, flock_dir))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert actual
    assert_same_rows(actual, collect_tuples(query(spark, flock_dir)))
    assert (
        sum(
            num_tasks >= 0.8 * FIXES / LIMIT
            for num_tasks in stage_task_counts(spark, job_group)
        )
        >= sorts
    )


def test_daily_travel_partition_size_is_bounded(spark, flock_dir, one_partition):
    with low_limits(spark):
        assert max_partition_rows(travel.daily_travel(spark, flock_dir)) <= 3 * LIMIT


def test_movements_partition_size_is_bounded(spark, flock_dir, one_partition):
    with low_limits(spark):
        assert max_partition_rows(models.movements(spark, flock_dir)) <= 4 * LIMIT


def test_weekly_report_rows_per_file_are_bounded(spark, flock_dir, one_partition):
    with low_limits(spark):
        build.gold_build(spark, flock_dir)
    report = spark.table("weekly_report")
    assert_matches_reference_sql(report, flock_dir, "weekly_report")
    rows_per_file = Counter(collect_tuples(report.select(F.input_file_name())))
    assert max(rows_per_file.values()) <= LIMIT


def test_skewed_day_does_not_force_medians_into_one_partition(spark, one_partition):
    rows = [
        fix_row(f"bird {n}", at(days=day), n * day / 50)
        for n in range(5)
        for day in range(2, 202)
    ]
    rows += [
        fix_row("flying", at(seconds=n), n * 37 % 1_000 / 20) for n in range(1_000)
    ]
    rows += [fix_row("resting", at(days=1, seconds=n), 40) for n in range(1_000)]
    fixes = clean(spark, rows)
    with low_limits(spark):
        corridor = template.build_corridor(fixes)
        assert max_partition_rows(corridor) <= LIMIT / 2
    assert_same_rows(
        collect_tuples(corridor),
        collect_tuples(template.build_corridor(fixes)),
        tolerance=0,
    )


def test_flagged_year_count_partition_size_is_bounded(spark, one_partition):
    rows = [
        fix_row(f"bird {n}", at(f"{year}-05-01"), 80 if n == 0 else 30 + n / 100)
        for n in range(200)
        for year in (2023, 2024)
    ]
    with low_limits(spark):
        yearly_scores = periods.score_years(
            clean(spark, rows), scores.Scoring(min_fixes=1)
        )
        rows_with_partition = collect_tuples(
            yearly_scores.select("years_flagged", F.spark_partition_id())
        )
    assert Counter(flagged for flagged, _ in rows_with_partition) == {
        0: 398,
        1: 1,
        2: 1,
    }
    assert (
        max(Counter(partition_id for _, partition_id in rows_with_partition).values())
        <= 2 * LIMIT
    )


def test_weekly_report_is_globally_sorted_with_bounded_partitions(
    spark, flock_dir, one_partition
):
    with low_limits(spark):
        report = models.weekly_report(spark, flock_dir)
        rows_with_partition = collect_tuples(
            report.select(*models.REPORT_ORDER, F.spark_partition_id())
        )
        assert_matches_reference_sql(report, flock_dir, "weekly_report")
    assert rows_with_partition == sorted(rows_with_partition)
    assert max(Counter(row[-1] for row in rows_with_partition).values()) <= LIMIT


def test_scan_partition_size_is_bounded_before_wide_shuffle(spark, flock_dir, tmp_path):
    fixes = spark.read.parquet(f"{flock_dir}/silver_fixes.parquet")
    fixes.write.option("maxRecordsPerFile", LIMIT).parquet(
        f"{tmp_path}/silver_fixes.parquet"
    )
    with settings(
        spark, {GROUP_ROWS.setting: LIMIT, SORT_ROWS.setting: 6, MIN_PARTITIONS_KEY: 1}
    ):
        report = models.weekly_report(spark, str(tmp_path))
        assert max_partition_rows(models.sightings(spark, str(tmp_path))) <= LIMIT
        assert_matches_reference_sql(report, flock_dir, "weekly_report")


@pytest.mark.parametrize(("sort_rows", "readers"), [(LIMIT, 1), (6, 1_000)])
def test_min_scan_partitions_is_unchanged_when_sufficient(
    spark, flock_dir, sort_rows, readers
):
    limits = {
        GROUP_ROWS.setting: LIMIT,
        SORT_ROWS.setting: sort_rows,
        MIN_PARTITIONS_KEY: readers,
    }
    with settings(spark, limits):
        models.weekly_report(spark, flock_dir)
        assert spark.conf.get(MIN_PARTITIONS_KEY) == str(readers)
