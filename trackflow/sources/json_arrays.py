"""Read files or table rows that each contain a single JSON array of records, of any size.

A JSON array is not splittable in Spark, and one array may hold the full history of a species. Large
arrays are therefore split into lines at candidate record boundaries and parsed in parallel. If
every line parses as exactly one record, the split is valid. Otherwise, some splits fell inside a
string or nested object. These are detected with running counts of quotes and brackets, and the
adjacent lines are merged back together.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.functions.records import json_records
from trackflow.operators.groups import collect_by, collect_ordered_list
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.windows import SlicedWindow
from trackflow.session import FILE_BYTES, materialize_table
from trackflow.sources.text_files import line_metadata_columns, add_line_numbers

_RECORD_SEPARATOR = "},"

# Adds columns derived from a file's path or object key. Runs once per file, not per record.
MetadataExtractor = Callable[[DataFrame], DataFrame]
# Parses a JSON array string into records, returning null if it is malformed.
ArrayParser = Callable[[Column], Column]


@dataclass(frozen=True)
class JsonArrays:
    """Parsed files: one row per record, plus a placeholder row for each file with no records."""

    rows: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file, with its metadata columns and ``is_readable``."""
        return self.rows.filter(F.coalesce("record_no", F.lit(1)) == 1).drop(
            "record_no", "fields"
        )

    @property
    def records(self) -> DataFrame:
        """Records from readable files, with file metadata, ``record_no`` and ``fields``."""
        return self.rows.filter(F.col("record_no").isNotNull()).drop("is_readable")

    def staged(self) -> "JsonArrays":
        """Materialize the rows so that using both ``files`` and ``records`` parses only once."""
        return JsonArrays(materialize_table(self.rows))


def read_json_arrays(
    read_text: Callable[..., DataFrame],
    add_metadata: MetadataExtractor,
    parser: ArrayParser = json_records,
    max_file_bytes: float = math.inf,
) -> JsonArrays:
    """Parse the non-empty files loaded by ``read_text``, which accepts Spark text source options.

    ``max_file_bytes`` is a known upper bound on file size. If it is within the large-file
    threshold, the second listing for large files is skipped.
    """
    whole_files_df = read_text(wholetext=True)
    path = F.col("_metadata.file_path")
    size = F.col("_metadata.file_size")
    size_threshold = FILE_BYTES.get(whole_files_df.sparkSession)
    # File metadata filters are pushed down to the listing, before any file is opened.
    is_large = size > size_threshold
    small_files_df = whole_files_df.filter(~is_large).select(
        path, F.col("value").alias("payload")
    )
    parsed_df = _parse_whole_files(add_metadata(small_files_df), parser)
    if max_file_bytes <= size_threshold:
        return JsonArrays(parsed_df)
    lines_df = read_text(lineSep=_RECORD_SEPARATOR).filter(is_large)
    if lines_df.isEmpty():
        return JsonArrays(parsed_df)
    lines_df = materialize_table(
        lines_df.select(path, size, "value", *line_metadata_columns())
    )
    numbered_df = add_line_numbers(lines_df, ["file_path"])
    return JsonArrays(
        parsed_df.unionByName(
            _parse_lines(numbered_df, "file_path", add_metadata, parser)
        )
    )


def parse_json_arrays(
    objects_df: DataFrame, add_metadata: MetadataExtractor
) -> JsonArrays:
    """Parse JSON arrays from a DataFrame with ``object_key`` and ``payload`` columns."""
    objects_df = objects_df.select("object_key", "payload")
    size = F.octet_length("payload")
    is_large = size > FILE_BYTES.get(objects_df.sparkSession)
    if objects_df.filter(is_large).isEmpty():
        return JsonArrays(_parse_whole_files(add_metadata(objects_df)))

    numbered_df = (
        objects_df.filter(is_large)
        .withColumns(
            {
                "file_size": size,
                "lines": F.split("payload", re.escape(_RECORD_SEPARATOR)),
            }
        )
        .withColumn("line_count", F.size("lines"))
        .select("*", F.posexplode_outer("lines").alias("index", "value"))
        .withColumn("line_no", F.col("index").cast("long") + 1)
        .drop("payload", "lines", "index")
        .hint("rebalance")
    )
    large_df = _parse_lines(materialize_table(numbered_df), "object_key", add_metadata)
    return JsonArrays(
        _parse_whole_files(add_metadata(objects_df.filter(~is_large))).unionByName(
            large_df
        )
    )


def _parse_whole_files(
    objects_df: DataFrame, parser: ArrayParser = json_records
) -> DataFrame:
    return (
        objects_df.withColumn("records", parser(F.col("payload")))
        .withColumn("is_readable", F.col("records").isNotNull())
        .select("*", F.posexplode_outer("records").alias("index", "fields"))
        .withColumn("record_no", F.col("index").cast("long") + 1)
        .drop("payload", "records", "index")
    )


def _parse_line_records(parser: ArrayParser = json_records) -> Column:
    """Parse a line as a standalone JSON array by restoring its missing delimiters."""
    prefix = F.when(~F.col("is_first"), "[")
    suffix = F.when(~F.col("is_last"), "}]")
    return parser(F.concat_ws("", prefix, "value", suffix))


def _parse_lines(
    lines_df: DataFrame,
    key: str,
    add_metadata: MetadataExtractor,
    parser: ArrayParser = json_records,
) -> DataFrame:
    line_no = F.col("line_no")
    lines_df = lines_df.withColumns(
        {"is_first": line_no == 1, "is_last": line_no == F.col("line_count")}
    )
    # The text reader drops a trailing separator, which can only be detected from the file size.
    size = F.sum(F.octet_length("value") + len(_RECORD_SEPARATOR)) - len(
        _RECORD_SEPARATOR
    )
    is_truncated = F.bool_or(F.col("is_last") & ~F.col("value").rlike(r"\]\s*\z"))
    is_valid_split = F.bool_and(F.array_size(_parse_line_records()).eqNullSafe(1))
    is_readable = F.when(is_truncated | (size != F.max("file_size")), False).when(
        is_valid_split, True
    )
    files_df = prepare_lookup(
        add_metadata(lines_df.groupBy(key).agg(is_readable.alias("is_readable")))
    )

    chunks_df = lines_df.withColumns(
        {"earlier": line_no - 1, "own": _parse_line_records(parser)}
    )
    chunks_df = chunks_df.select(key, "is_first", "earlier", "own")
    unresolved_df = files_df.filter("is_readable IS NULL").drop("is_readable")
    chunks_df = chunks_df.join(files_df.filter("is_readable IS NOT NULL"), key)
    if not unresolved_df.isEmpty():
        merged_df = _merge_split_records(
            lines_df.join(unresolved_df, key, "left_semi"), key, parser
        )
        status_df = merged_df.groupBy(key).agg(
            (F.min("own_count") > 0).alias("is_readable")
        )
        merged_df = merged_df.join(
            prepare_lookup(unresolved_df.join(status_df, key)), key
        )
        chunks_df = chunks_df.union(merged_df.select(chunks_df.columns))

    records = F.posexplode_outer(F.when(F.col("is_readable"), F.col("own")))
    return (
        chunks_df.filter("is_readable OR is_first")
        .select(*files_df.columns, "earlier", records.alias("index", "fields"))
        .withColumn("record_no", F.col("earlier") + F.col("index") + 1)
        .drop("earlier", "index")
    )


def _merge_split_records(
    lines_df: DataFrame, key: str, parser: ArrayParser
) -> DataFrame:
    """Merge lines into chunks that end at top-level record boundaries, and parse each chunk.

    ``own`` holds the chunk's records and ``earlier`` counts the preceding records in the file.
    """
    line_window = SlicedWindow.fit(lines_df, [key], "line_no")

    def add_running_sum(df: DataFrame, **exprs: Column) -> DataFrame:
        return line_window.with_running_sums(materialize_table(df), **exprs)

    delimiters = F.regexp_replace("value", r'(?s)\\.|[^"\\{}\[\]]+', "")
    lines_df = lines_df.withColumn("marks", F.concat(delimiters, F.lit("}")))
    quote_count = F.regexp_count("marks", F.lit('"'))
    lines_df = add_running_sum(lines_df, quotes=quote_count)

    starts_in_string = (F.col("quotes") - quote_count) % 2 == 1
    normalized_delimiters = F.concat_ws("", F.when(starts_in_string, '"'), "marks")
    brackets = F.regexp_replace(normalized_delimiters, '"[^"]*"?', "")
    depth_delta = 2 * F.regexp_count(brackets, F.lit(r"[{\[]")) - F.length(brackets)
    is_boundary = ((F.col("quotes") % 2 == 0) & (F.col("depth") == 1)).cast("long")
    lines_df = add_running_sum(
        add_running_sum(lines_df, depth=depth_delta), cuts=is_boundary
    )

    chunks_df = collect_by(
        lines_df.withColumn("stretch", F.col("cuts") - is_boundary),
        [key, "stretch"],
        F.array_join(collect_ordered_list("value", "line_no"), _RECORD_SEPARATOR).alias(
            "value"
        ),
        F.min("line_no").alias("line_no"),
        *[F.bool_or(flag).alias(flag) for flag in ("is_first", "is_last")],
    )
    parsed_df = chunks_df.withColumn("own", _parse_line_records(parser)).drop("value")
    parsed_df = parsed_df.withColumn("own_count", F.zeroifnull(F.array_size("own")))
    cumulative_df = add_running_sum(parsed_df, so_far=F.col("own_count"))
    return cumulative_df.withColumn("earlier", F.col("so_far") - F.col("own_count"))
