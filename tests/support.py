"""Helpers for building inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from trackflow.session import create_local_dataframe
from trackflow.sources.dataset import SCHEMAS
from trackflow.statements import statement


def at(iso_timestamp: str = "2024-01-01", **offset) -> datetime:
    """Parse an ISO timestamp as UTC and add an optional offset given as timedelta arguments."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC) + timedelta(
        **offset
    )


def fix_row(
    name, fix_time, lat, lon=10.0, species="crane", speed=None, taxon=None
) -> tuple:
    """Build one row of the silver_fixes table."""
    return species, name, fix_time, float(lat), float(lon), speed, taxon, "2025-03-02"


def table(spark, name: str, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def clean(spark, rows) -> DataFrame:
    return table(spark, "silver_fixes", rows)


def write_dataset(spark, folder: Path, **tables) -> str:
    """Write the tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        df = table(spark, name, tables.get(name, []))
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, contents_by_path: dict[str, str]) -> str:
    """Write each text file at its relative path and return the folder path."""
    for relative_path, content in contents_by_path.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_text(content)
    return str(folder)


@contextmanager
def settings(spark, values: dict):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def stage_task_counts(spark, job_group: str) -> list[int]:
    """Return the number of tasks in each stage run by the job group."""
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [
        stage.numTasks
        for stage in stages
        if stage and stage.numCompletedTasks + stage.numActiveTasks
    ]


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


@cache
def stated(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    """Run the named reference SQL statement in DuckDB and return its columns and rows."""
    return run_sql(data_dir, statement(name))


def assert_matches_reference_sql(
    df: DataFrame, data_dir: str, name: str, tolerance: float = 1e-9
) -> None:
    expected_columns, expected_rows = stated(data_dir, name)
    assert df.columns == expected_columns
    assert_same_rows(collect_tuples(df), expected_rows, tolerance)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within the tolerance."""
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    numeric = [value for value in row if isinstance(value, int | float)]
    non_numeric = [repr(value) for value in row if not isinstance(value, int | float)]
    return non_numeric, [round(number, 6) for number in numeric]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
