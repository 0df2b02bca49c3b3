"""A raw archive of JSON array files: ``<species>/YYYY/MM/DD/raw_HHMMSS[_<chunk>].json``."""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions.records import json_records
from trackflow.session import run_concurrently, create_local_dataframe, new_scratch_path
from trackflow.sources.dataset import load
from trackflow.sources.failures import Failure
from trackflow.sources.folders import Folder
from trackflow.sources.json_arrays import JsonArrays, ArrayParser, read_json_arrays
from trackflow.sources.landing import LatestLandingPartitions
from trackflow.sources.task_files import TaskFolder, resolve_task_folder

_OBJECT_KEY_PATTERN = (
    r"\A(?!\.\.?/)([^/]+)/(\d{4}/\d\d/\d\d)/raw_(\d{6})(?:_(\d+))?\.json\z"
)
# Percent-encode characters that would make Spark or Hadoop hide or misparse a species folder.
_ESCAPES = {"%": "%25", ":": "%3A", "^_": "%5F", r"^\.": "%2E"}
_ESCAPE_CODE_PATTERN = "25|3A|5F|2E"
_RAW_FILE_GLOB = "raw_[0-9][0-9][0-9][0-9][0-9][0-9]{,_[0-9]*}.json"
_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": _RAW_FILE_GLOB}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_NO_GLOB_OPTIONS = {"__globPaths__": False}


def _extract_key_part(group: int) -> Column:
    return F.regexp_extract("object_key", _OBJECT_KEY_PATTERN, group)


def with_key_parts(objects: DataFrame) -> DataFrame:
    """Add the columns parsed from ``object_key`` and drop rows with malformed keys."""
    timestamp_str = F.concat(
        _extract_key_part(2), F.lit(" "), _extract_key_part(3), F.lit("Z")
    )
    key_columns = {
        "species": _extract_key_part(1),
        "landing_date": F.translate(_extract_key_part(2), "/", "-").try_cast("date"),
        "landed_at": F.try_to_timestamp(timestamp_str, F.lit("yyyy/MM/dd HHmmssX")),
        "chunk_no": _extract_key_part(4).try_cast("long"),
    }
    return objects.withColumns(key_columns).filter(F.col("landing_date").isNotNull())


class _DayPartition(NamedTuple):
    """The partition folder for one species and date."""

    date: date
    path: str
    file_count: int


@dataclass(frozen=True)
class RawArchive:
    """Reader and writer for the raw archive under ``root``."""

    spark: SparkSession
    root: str
    parse: ArrayParser = json_records

    def contents(self) -> JsonArrays:
        """Read all files and records, each with its ``object_key`` and parsed key columns."""
        return self.read(self._year_folders())

    def read(
        self, paths: Sequence[str], max_file_bytes: float = math.inf
    ) -> JsonArrays:
        """Read files or folders like ``contents``, assuming no file exceeds ``max_file_bytes``."""
        read_text = partial(self._load, paths, "text")
        return read_json_arrays(read_text, _with_object_key, self.parse, max_file_bytes)

    def unreadable(
        self, contents: JsonArrays, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the unreadable files in ``contents``, plus all empty files, which Spark skips."""
        files_df = self._load(paths or self._year_folders(), "binaryFile")
        paths_df = create_local_dataframe(
            self.spark, zip(files_df.inputFiles()), "file_path string"
        )
        non_empty_df = _with_object_key(files_df.select("_metadata.file_path"))
        empty_df = _with_object_key(paths_df).join(
            non_empty_df, "object_key", "left_anti"
        )
        return (
            contents.files.filter("NOT is_readable")
            .select(empty_df.columns)
            .union(empty_df)
        )

    def stream_files(self, files_per_batch: int) -> DataFrame:
        """Stream the ``path`` and ``length`` of each file as it lands, without opening it."""
        names = self._folder.children()
        # Hidden folders can only be reached with a glob, but globs fail on names with a colon.
        has_colon = any(":" in name for name in names)
        if has_colon and any(name.startswith(("_", ".")) for name in names):
            raise ValueError(
                f"Spell the colons in the folder names of {self.root} as %3A"
            )
        pattern = self._folder.pattern + (
            "" if has_colon else "/*/[0-9][0-9][0-9][0-9]"
        )
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        files_df = reader.load(
            pattern, "binaryFile", _BINARY_FILE_SCHEMA, **_READ_OPTIONS
        )
        return files_df.select("path", "length")

    def newest_days(
        self, species: Sequence[str], fall_back: bool = False
    ) -> LatestLandingPartitions:
        """Read each species' latest date partition, found by listing without opening older files.

        With ``fall_back``, try successively older partitions until one is fully readable. If none
        is, report the failure from the species' latest partition.
        """
        partitions, failures = self._find_days(dict.fromkeys(species, date.max))
        dates = {label: partition.date for label, partition in partitions.items()}
        records_df, read_failures = self._read_days(partitions)
        record_dfs = [records_df]
        failures = failures | read_failures
        while fall_back and read_failures:
            partitions, _ = self._find_days(
                {label: partitions[label].date for label in read_failures}
            )
            if not partitions:
                break
            records_df, read_failures = self._read_days(partitions)
            record_dfs.append(records_df)
            for label in partitions.keys() - read_failures.keys():
                dates[label] = partitions[label].date
                del failures[label]
        sort_order = [F.desc("object_key"), F.asc("record_no")]
        return LatestLandingPartitions(
            reduce(DataFrame.unionByName, record_dfs), sort_order, dates, failures
        )

    def put(self, objects: DataFrame, task_folder: TaskFolder | None = None) -> None:
        """Write each ``payload`` to the path given by its ``object_key``.

        Spark's writers choose their own file names, so the tasks write these files directly. Each
        file is committed by a rename, which makes retried and speculative tasks safe. Tasks use
        the session's storage credentials unless ``task_folder`` overrides how they access the root.
        """
        fs_factory, root = task_folder or resolve_task_folder(
            self.spark, self._folder.uri
        )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs = fs_factory()
            for batch in batches:
                for key, payload in zip(
                    batch["object_key"].to_pylist(), batch["payload"]
                ):
                    folder = posixpath.dirname(f"{root}/{key}")
                    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
                    fs.create_dir(folder)
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(payload.as_buffer() or b"")
                    fs.move(temp_path, f"{root}/{key}")
                yield batch.select(["object_key"])

        self._folder.create()
        escaped_key = F.col("object_key")
        for pattern, escape in _ESCAPES.items():
            escaped_key = F.regexp_replace(escaped_key, pattern, escape)
        valid_df = with_key_parts(objects).select(
            escaped_key.alias("object_key"), "payload"
        )
        valid_df.mapInArrow(write_files, "object_key string").count()

    def _find_days(
        self, cutoffs: dict[str, date]
    ) -> tuple[dict[str, _DayPartition], dict[str, Failure]]:
        """Return each species' latest partition before its cutoff date, and any listing failures."""
        species_folders = {
            _unescape_folder_name(name): self._folder / name
            for name in self._folder.children()
        }
        steps = {
            s: partial(self._newest_day, species_folders[s], cutoffs[s])
            for s in cutoffs
            if s in species_folders
        }
        results = dict(zip(steps, run_concurrently(self.spark, *steps.values())))
        partitions = {
            label: result
            for label, result in results.items()
            if isinstance(result, _DayPartition)
        }
        return partitions, {
            label: result
            for label, result in results.items()
            if isinstance(result, Failure)
        }

    def _newest_day(
        self, species_folder: Folder, cutoff: date
    ) -> _DayPartition | Failure | None:
        try:
            for year in _list_numeric_subfolders(species_folder, digits=4):
                for folder in (
                    day
                    for month in _list_numeric_subfolders(year)
                    for day in _list_numeric_subfolders(month)
                ):
                    day = "-".join(folder.path.split("/")[-3:])
                    if day >= cutoff.isoformat():
                        continue
                    if file_count := len(
                        self._load([folder.path], "text").inputFiles()
                    ):
                        return _DayPartition(
                            date.fromisoformat(day), folder.path, file_count
                        )
        except (PySparkException, Py4JJavaError, ValueError) as error:
            return Failure.of("unreadable", error)
        return None

    def _read_days(
        self, partitions: dict[str, _DayPartition]
    ) -> tuple[DataFrame, dict[str, Failure]]:
        """Return the records of fully readable partitions, and a failure for each of the others."""
        contents = self.read(
            [partition.path for partition in partitions.values()]
        ).staged()
        # Comparing counts with the listing also catches zero-byte files, which Spark skips.
        readable_counts = dict(
            contents.files.filter("is_readable").groupBy("species").count().collect()
        )
        failed_partitions = {
            s: partition
            for s, partition in partitions.items()
            if partition.file_count != readable_counts.get(s, 0)
        }
        if not failed_partitions:
            return contents.records, {}
        unreadable_df = self.unreadable(
            contents, [partition.path for partition in failed_partitions.values()]
        )
        sample_keys = dict(
            unreadable_df.groupBy("species").agg(F.min("object_key")).collect()
        )
        failures = {
            label: Failure(
                "unreadable",
                f"{partition.file_count - readable_counts.get(label, 0)} of {partition.file_count} files are not "
                f"JSON arrays of objects; see {sample_keys.get(label, partition.path)}",
            )
            for label, partition in failed_partitions.items()
        }
        return (
            contents.records.filter(~F.col("species").isin(list(failed_partitions))),
            failures,
        )

    def _year_folders(self) -> list[str]:
        species_folders = (self._folder / name for name in self._folder.children())
        return [
            year.path
            for folder in species_folders
            for year in _list_numeric_subfolders(folder, digits=4)
        ]

    def _load(self, paths: Sequence[str], file_format: str, **options) -> DataFrame:
        options |= _READ_OPTIONS | _NO_GLOB_OPTIONS
        return self.spark.read.load(list(paths), file_format, **options)

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.root)


def _list_numeric_subfolders(folder: Folder, digits: int = 2) -> list[Folder]:
    """List the subfolders whose names are exactly ``digits`` digits, in descending order."""
    names = reversed(folder.children())
    return [folder / name for name in names if re.fullmatch(f"[0-9]{{{digits}}}", name)]


def _unescape_folder_name(folder_name: str) -> str:
    return re.sub(
        f"%({_ESCAPE_CODE_PATTERN})", lambda match: unquote(match[0]), folder_name
    )


def _with_object_key(rows: DataFrame) -> DataFrame:
    """Add ``object_key``, taken from the end of the ``file_path`` URI, and its parsed columns."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    escaped_key = percent_decode(F.substring_index("file_path", "/", -5))
    key = percent_decode(
        F.regexp_replace(escaped_key, f"%(?!{_ESCAPE_CODE_PATTERN})", "%25")
    )
    return with_key_parts(rows.withColumn("object_key", key))


def restore_archive(spark: SparkSession, data_dir: str) -> RawArchive:
    """Restore a dataset's raw objects to their original file layout in a scratch folder."""
    archive = RawArchive(spark, new_scratch_path(spark, "archive"))
    archive.put(load(spark, data_dir, "bronze_objects"))
    return archive
