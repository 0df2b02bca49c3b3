"""Line numbering for text files of any size, since Spark's readers do not preserve line order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.operators.joins import prepare_lookup
from trackflow.operators.windows import SlicedWindow
from trackflow.session import materialize


def line_metadata_columns() -> list[Column]:
    """Return the columns to select from a text source before calling ``add_line_numbers``."""
    return [
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_position"),
    ]


def add_line_numbers(lines_df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Add 1-based ``file_no`` (in key order) and ``line_no``, plus each file's ``line_count``.

    Large files are read by multiple tasks. Line numbers are derived from per-split row counts to
    avoid shuffling the lines. ``lines_df`` must already be materialized, because ``_position``
    depends on how splits were assigned to tasks.
    """
    file_key = list(file_key)
    split_aggs = F.min("_position").alias("_start"), F.count("*").alias("_lines")
    splits_df = materialize(lines_df.groupBy(*file_key, "_split").agg(*split_aggs))

    files_df = splits_df.groupBy(*file_key).agg(F.sum("_lines").alias("line_count"))
    files_df = SlicedWindow.fit(files_df, [], F.struct(*file_key)).with_row_number(
        files_df, "file_no"
    )
    split_window = SlicedWindow.fit(splits_df, file_key, "_split")
    offsets_df = split_window.with_running_sums(
        splits_df, _last_line=F.col("_lines")
    ).select(
        *file_key,
        "_split",
        (F.col("_last_line") - F.col("_lines") + 1 - F.col("_start")).alias("_offset"),
    )
    return (
        lines_df.join(
            prepare_lookup(offsets_df.join(files_df, file_key)), [*file_key, "_split"]
        )
        .withColumn("line_no", F.col("_position") + F.col("_offset"))
        .drop("_split", "_position", "_offset")
    )
