"""Versioned tables with atomic writes on plain files.

Each write goes to a new folder and is then committed by creating a small version file that lists
the table's current folders. Partial writes are therefore never visible, earlier versions stay
readable, and no file is ever overwritten. A version's folders contain exactly its rows, so a read
is a plain scan. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackflow.functions import utc
from trackflow.operators.groups import first_per_key
from trackflow.operators.joins import broadcast_if_small, join_null_safe
from trackflow.session import materialize
from trackflow.sources.folders import Folder

# Partition column values, as strings.
Partition = tuple[str, ...]

_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class SchemaMismatchError(ValueError):
    """Raised when the DataFrame being written does not match the table schema."""


@dataclass(frozen=True)
class VersionedTable:
    """A file-backed table with idempotent writes: reusing any committed ``token`` is a no-op."""

    spark: SparkSession
    root: str
    partition_by: Sequence[str] = ()
    order_by: Sequence[str] = ()
    file_format: str = "parquet"
    rows_per_file: int = 1_000_000
    # Set to skip the shuffle when the input is already range-clustered by ``order_by``.
    is_input_clustered: bool = False
    # Timestamp column whose UTC month is used as an additional partition level.
    month_of: str | None = None
    # Spark catalog view for external consumers, updated to the new version after every write.
    view: str | None = None

    def version(self) -> int:
        """Return the current version, which equals the number of committed writes."""
        return int((self._versions.last("[0-9]*.json") or "0").removesuffix(".json"))

    def exists(self) -> bool:
        return self.version() > 0

    def version_of(self, token: str) -> int | None:
        """Return the version committed with ``token``, if any."""
        if (self._tokens / _token_file_name(token)).exists():
            return self._tokens.read_json(_token_file_name(token))["version"]
        latest_version = self.version()
        return (
            latest_version
            if self._snapshot(latest_version).get("token") == token
            else None
        )

    def version_before(self, token: str) -> int:
        """Return the base version for the write with ``token``, whether committed or pending."""
        committed_version = self.version_of(token)
        return self.version() if committed_version is None else committed_version - 1

    def folders(self, version: int | None = None) -> dict[Partition, list[str]]:
        """Return the data folders of each partition, oldest first."""
        partition_paths: dict[Partition, list[str]] = {}
        for path in self._snapshot(version)["folders"]:
            partition_paths.setdefault(_parse_partition_values(path), []).append(
                f"{self.root}/{path}"
            )
        return partition_paths

    def obsolete_folders(self, keep_versions: int = 2) -> list[str]:
        """List data folders not referenced by the retained versions, without deleting them.

        The result includes uncommitted folders, so do not call this while a write is in progress.
        """
        versions = range(self.version(), 0, -1)[: max(1, keep_versions)]
        referenced_paths = {
            path for version in versions for path in self._snapshot(version)["folders"]
        }
        pattern = "/".join(["data-*", *[f"{level}=*" for level in self._levels]])
        all_paths = Folder(self.spark, self.root).glob(pattern)
        return [
            f"{self.root}/{path}" for path in all_paths if path not in referenced_paths
        ]

    def partition_sizes(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of ``df`` per table partition."""
        counts = df.groupBy(*self._levels.values()).count().collect()
        return {
            tuple(value or "" for value in row[:-1]): row[-1]
            for row in counts
            if row[-1]
        }

    def read(
        self, partitions: Iterable[Partition] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally pruned to the given partitions.

        A partition prefix, such as a species without a month, selects all matching partitions.
        """
        snapshot = self._snapshot(version)
        if snapshot["schema"] is None:
            raise FileNotFoundError(f"No table has been written to {self.root}")
        prefixes = {()} if partitions is None else set(map(tuple, partitions))
        paths = [
            path for path in snapshot["folders"] if _is_in_partitions(path, prefixes)
        ]
        patterns = [Folder(self.spark, f"{self.root}/{path}").pattern for path in paths]
        reader = self.spark.read.schema(StructType.fromJson(snapshot["schema"]))
        return reader.load(patterns, format=self.file_format, recursiveFileLookup=True)

    def append(self, df: DataFrame, token: str | None = None) -> list[Partition]:
        """Append rows. Like the other write methods, return the partitions written to."""
        return self._write(df, token, replaces=lambda written: set())

    def replace_partitions(
        self, df: DataFrame, token: str | None = None
    ) -> list[Partition]:
        """Overwrite the ``partition_by`` partitions present in ``df``, across all months."""
        depth = len(self.partition_by)
        return self._write(
            df, token, replaces=lambda written: {key[:depth] for key in written}
        )

    def overwrite(self, df: DataFrame, token: str | None = None) -> list[Partition]:
        """Overwrite the whole table. This is the only write that may change the schema."""
        return self._write(df, token, replaces=None)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        removed: DataFrame | None = None,
        token: str | None = None,
    ) -> list[Partition]:
        """Upsert ``df`` and delete ``removed`` by key, rewriting only the affected partitions.

        The row with the highest ``precedence`` values is kept, with ties going to the new row.
        Rows with the same key must belong to the same partition. If the changed keys are small
        enough to broadcast, unchanged rows are rewritten without a shuffle.
        """
        dedup_order = [F.desc(column) for column in precedence]
        df = materialize(first_per_key(df, keys, dedup_order) if precedence else df)
        if not self.exists():
            return self.append(df, token)
        changes_df = df if removed is None else df.unionByName(removed)
        affected_partitions = self.partition_sizes(changes_df)
        if not affected_partitions:
            return []

        existing_df = self.read(affected_partitions)
        changed_keys_df = broadcast_if_small(
            changes_df.select(*keys), sum(affected_partitions.values())
        )
        if precedence:
            matched_df = join_null_safe(existing_df, changed_keys_df, keys, "left_semi")
            candidates_df = df.withColumn("_new", F.lit(1)).unionByName(
                matched_df, allowMissingColumns=True
            )
            df = first_per_key(
                candidates_df, keys, [*dedup_order, F.desc("_new")]
            ).drop("_new")
        df = (
            df.withColumns(self._levels)
            .hint("rebalance", *self._levels)
            .drop(*self._levels)
        )
        merged_df = join_null_safe(
            existing_df, changed_keys_df, keys, "left_anti"
        ).unionByName(df)
        return replace(self, is_input_clustered=True)._write(
            merged_df, token, lambda _: set(affected_partitions)
        )

    def publish(self, view: str) -> None:
        """Create or replace a view of the latest version that can be queried with plain Spark."""
        snapshot = self._snapshot()
        columns = [
            f"CAST({name if snapshot['folders'] else 'NULL'} AS {data_type}) AS {name}"
            for field in StructType.fromJson(snapshot["schema"])
            for name, data_type in [(quoted(field.name), field.dataType.simpleString())]
        ]
        root = Folder(self.spark, Folder(self.spark, self.root).uri).pattern
        folders = ",".join(
            Folder(self.spark, path).pattern for path in snapshot["folders"]
        )
        from_clause = f"FROM {self.file_format}.{quoted(f'{root}/{{{folders}}}')}"
        statement = (
            f"SELECT {', '.join(columns)} {from_clause if folders else 'WHERE false'}"
        )
        name = ".".join(map(quoted, view.split(".")))
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")

    def _write(
        self,
        df: DataFrame,
        token: str | None,
        replaces: Callable[[set[Partition]], set[Partition]] | None,
    ) -> list[Partition]:
        """Write and commit ``df``. ``replaces`` maps the written partitions to those to replace."""
        if token and self.version_of(token):
            return []
        version = self.version()
        snapshot = self._snapshot(version)
        if replaces and snapshot["schema"]:
            df = _conform_to_schema(df, StructType.fromJson(snapshot["schema"]))

        new_paths = self._write_files(df)
        written = set(map(_parse_partition_values, new_paths))
        replaced = replaces(written) if replaces else {()}
        retained_paths = [
            path
            for path in snapshot["folders"]
            if not _is_in_partitions(path, replaced)
        ]
        # A token is committed in its version file; its marker is written before the next commit.
        if (last_token := snapshot.get("token")) and not (
            self._tokens / _token_file_name(last_token)
        ).exists():
            self._tokens.create_json(_token_file_name(last_token), {"version": version})
        new_snapshot = {
            "schema": df.schema.jsonValue(),
            "folders": retained_paths + new_paths,
            "token": token,
        }
        self._versions.create_json(_version_file_name(version + 1), new_snapshot)
        if self.view:
            self.publish(self.view)
        return sorted(written)

    def _write_files(self, df: DataFrame) -> list[str]:
        # Partition by a URL-encoded copy of each partition column. The original column stays in the
        # data files, so values such as "" or "007" round-trip unchanged.
        levels = {level: F.url_encode(value) for level, value in self._levels.items()}
        if self.order_by and not self.is_input_clustered:
            # Range partitioning spreads a skewed partition or animal across many tasks.
            df = df.repartitionByRange(*self._levels.values(), *self.order_by)
        df = df.withColumns(levels)
        if self.order_by:
            df = df.sortWithinPartitions(*levels, *self.order_by)

        name = f"data-{uuid.uuid4().hex}"
        target = Folder(self.spark, self.root) / name
        writer = df.write.option("maxRecordsPerFile", self.rows_per_file)
        writer.save(target.path, format=self.file_format, partitionBy=list(levels))
        if not levels:
            return [name]
        return [
            f"{name}/{path}" for path in target.glob("/".join(f"{c}=*" for c in levels))
        ]

    def _snapshot(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if version == 0:
            return {"schema": None, "folders": []}
        return self._versions.read_json(_version_file_name(version))

    @cached_property
    def _levels(self) -> dict[str, Column]:
        levels = {
            f"by_{column}": F.col(column).cast("string") for column in self.partition_by
        }
        return levels | (
            {"by_month": utc.month_label(self.month_of)} if self.month_of else {}
        )

    @cached_property
    def _versions(self) -> Folder:
        return Folder(self.spark, self.root) / "versions"

    @cached_property
    def _tokens(self) -> Folder:
        return Folder(self.spark, self.root) / "tokens"


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _token_file_name(token: str) -> str:
    return f"{hashlib.sha256(token.encode()).hexdigest()}.json"


def quoted(name: str) -> str:
    """Quote a column name or path as a single SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def _parse_partition_values(path: str) -> Partition:
    values = (level.partition("=")[2] for level in path.split("/")[1:])
    return tuple(
        "" if v == _EMPTY_PARTITION_VALUE else unquote_plus(unquote(v)) for v in values
    )


def _is_in_partitions(path: str, partitions: set[Partition]) -> bool:
    values = _parse_partition_values(path)
    return any(values[:depth] in partitions for depth in range(len(values) + 1))


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate column names and types against ``schema``, then reorder the columns to match."""
    expected, actual = (
        {field.simpleString() for field in s} for s in (schema, df.schema)
    )
    if expected != actual:
        raise SchemaMismatchError(
            f"missing columns {sorted(expected - actual)}, extra {sorted(actual - expected)}"
        )
    return df.select(*map(quoted, schema.names))
