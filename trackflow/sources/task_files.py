"""File system access from Python tasks, using Spark's configured credentials and endpoints.

Python tasks cannot call Hadoop APIs, so they write through PyArrow, which is configured separately.
"""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps PyArrow S3FileSystem arguments to the equivalent Hadoop config keys under ``fs.s3a``.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


class TaskFolder(NamedTuple):
    """A folder ``path`` and a ``connect`` factory that opens its file system inside a task."""

    connect: Callable[[], fs.FileSystem]
    path: str


def resolve_task_folder(spark: SparkSession, uri: str) -> TaskFolder:
    """Resolve a fully qualified local, S3, Azure, GCS or Hadoop URI to a ``TaskFolder``.

    Credentials come from the session's Hadoop configuration or its credential providers. If none
    are configured, and always for GCS, PyArrow uses the machine's default credentials.
    """
    scheme, host, path = re.fullmatch(r"(?s)([^:]+):(?://([^/]*))?(.*)", uri).groups("")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_setting(*names: str) -> str | None:
        values = ("".join(hadoop_conf.getPassword(name) or "") for name in names)
        return next(filter(None, values), None)

    if scheme == "file":
        return TaskFolder(fs.LocalFileSystem, path)
    if scheme in ("s3", "s3a"):
        options = {
            argument: get_setting(f"fs.s3a.bucket.{host}.{name}", f"fs.s3a.{name}")
            for argument, name in _S3_SETTINGS.items()
        }
        return TaskFolder(partial(fs.S3FileSystem, **options), host + path)
    if scheme in ("abfs", "abfss"):
        container, _, account = host.partition("@")
        name = account.partition(".")[0]
        key = get_setting(f"fs.azure.account.key.{account}")
        return TaskFolder(
            partial(fs.AzureFileSystem, name, account_key=key), container + path
        )
    if scheme == "gs":
        return TaskFolder(fs.GcsFileSystem, host + path)
    cluster_conf = dict(hadoop_conf.getValByRegex(r"^(dfs|fs|hadoop\.security)\."))
    connect = partial(
        fs.HadoopFileSystem, f"{scheme}://{host}", 0, extra_conf=cluster_conf
    )
    return TaskFolder(connect, path)
