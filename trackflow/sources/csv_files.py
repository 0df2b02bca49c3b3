"""Read and write CSV exports as numbered lines, so each file can be parsed with its own header."""

from collections.abc import Mapping
from functools import partial, reduce
from urllib.parse import unquote, unquote_plus

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators.groups import window_by
from trackflow.session import (
    run_concurrently,
    create_local_dataframe,
    materialize_table,
    new_scratch_path,
)
from trackflow.sources.dataset import SCHEMAS
from trackflow.sources.failures import Failure
from trackflow.sources.folders import Folder
from trackflow.sources.text_files import line_metadata_columns, add_line_numbers

_EXPORT = ["species", "export_id"]


def read_export_lines(
    spark: SparkSession, paths: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Failure]]:
    """Read each species' exports (a file, folder or glob) into the ``export_lines`` schema.

    Spark's CSV reader would bind columns by position even when headers differ. Each species is
    staged separately; one with missing or corrupt files yields a failure instead of lines.
    ``export_id`` is assigned in order of species and file name, unless ``write_export_files``
    encoded the original IDs in the path.
    """

    def stage_species(species: str) -> DataFrame | Failure:
        try:
            text_df = spark.read.text(paths[species], recursiveFileLookup=True)
            file_columns = F.lit(species).alias("species"), F.col(
                "_metadata.file_path"
            ).alias("file")
            return materialize_table(
                text_df.select(*file_columns, "value", *line_metadata_columns())
            )
        except (PySparkException, Py4JJavaError) as error:
            is_missing = "PATH_NOT_FOUND" in str(error)
            return Failure.of("missing_file" if is_missing else "unreadable", error)

    results = dict(
        zip(
            paths,
            run_concurrently(
                spark, *[partial(stage_species, species) for species in paths]
            ),
        )
    )
    failures = {
        species: result
        for species, result in results.items()
        if isinstance(result, Failure)
    }
    staged_dfs = [
        lines_df for species, lines_df in results.items() if species not in failures
    ]
    if not staged_dfs:
        return create_local_dataframe(spark, [], SCHEMAS["export_lines"]), failures

    def extract_partition_value(group: int) -> Column:
        partition_pattern = r"/export_id=(-?\d+)/skipped_lines=(\d+)/[^/]+$"
        return F.regexp_extract("file", partition_pattern, group).try_cast("long")

    line_offset = F.zeroifnull(F.when(F.col("line_no") > 1, extract_partition_value(2)))
    lines_df = add_line_numbers(
        reduce(DataFrame.unionByName, staged_dfs), ["species", "file"]
    ).select(
        F.coalesce(extract_partition_value(1), "file_no").alias("export_id"),
        (F.col("line_no") + line_offset).alias("line_no"),
        "species",
        F.col("value").alias("line_text"),
    )
    return lines_df, failures


def write_export_files(
    lines_df: DataFrame, lines_per_file: int = 500_000
) -> dict[str, str]:
    """Write ``export_lines`` rows as CSV files in a scratch folder and return a path per species.

    Large exports are split into files that each repeat the header, so no task holds a whole one.
    Missing lines are written as blank lines to preserve line numbers.
    """
    folder = Folder(
        lines_df.sparkSession, new_scratch_path(lines_df.sparkSession, "exports")
    )
    line_no = F.col("line_no")
    line_offset = F.greatest(line_no - 2 - (line_no - 2) % lines_per_file, F.lit(0))
    chunked_df = lines_df.withColumn("skipped_lines", line_offset)
    files_df = chunked_df.select(*_EXPORT, "skipped_lines").distinct()
    headers_df = files_df.join(lines_df.filter(line_no == 1), _EXPORT)
    body_df = chunked_df.filter(line_no > 1).withColumn(
        "line_no", line_no - F.col("skipped_lines")
    )

    partition_columns = ["label", "export_id", "skipped_lines"]
    gap = (
        line_no
        - 1
        - F.lag(line_no, 1, 0).over(window_by(*partition_columns).orderBy(line_no))
    )
    padded_text = F.concat_ws("", F.repeat(F.lit("\n"), gap.cast("int")), "line_text")
    (
        body_df.unionByName(headers_df)
        .withColumn("label", F.url_encode(F.concat(F.lit("-"), "species")))
        .withColumn("text", padded_text)
        .sortWithinPartitions(*partition_columns, line_no)
        .select(*partition_columns, "text")
        .write.partitionBy(*partition_columns)
        .text(folder.path)
    )
    names = folder.glob("label=*")
    return {
        unquote_plus(unquote(n.removeprefix("label=-"))): (folder / n).pattern
        for n in names
    }
