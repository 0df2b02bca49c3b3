"""Folder listings and small marker files on any file system that Spark is configured for."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# On object stores a rename is a copy, whereas an upload is atomic and can be made to fail if the
# object exists. Hadoop's S3 connector needs the option below for such conditional writes.
OBJECT_STORES = {"s3", "s3a", "gs"}
_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


@dataclass(frozen=True)
class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path))

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def children(self) -> list[str]:
        """Return the sorted names in this folder. Unlike a glob, this supports any character."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path(self.path))
            if self.exists()
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last matching name, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def rename(self, name: str, new_name: str) -> None:
        source, target = (
            self._hadoop_path((self / child).path) for child in (name, new_name)
        )
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def read_json(self, name: str) -> dict:
        with closing(
            self._file_system.open(self._hadoop_path((self / name).path))
        ) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a JSON file. Raise ``FileExistsError`` if it already exists."""
        is_object_store = self._file_system.getUri().getScheme() in OBJECT_STORES
        create = self._create_by_upload if is_object_store else self._create_by_rename
        create(self._hadoop_path((self / name).path), json.dumps(content).encode())

    def _create_by_upload(self, target, content: bytes) -> None:
        builder = self._file_system.createFile(target).recursive().overwrite(False)
        try:
            with closing(
                builder.opt(_CONDITIONAL_CREATE_OPTION, "true").build()
            ) as stream:
                stream.write(content)
        except Py4JJavaError as error:
            if self._file_system.exists(target):
                raise FileExistsError(target.toString()) from error
            raise

    def _create_by_rename(self, target, content: bytes) -> None:
        temp_path = self._hadoop_path((self / f"_draft-{uuid.uuid4().hex}").path)
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(content)
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(target.toString())

    def _matches(self, pattern: str):
        return (
            self._file_system.globStatus(self._hadoop_path(f"{self.pattern}/{pattern}"))
            or []
        )

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
