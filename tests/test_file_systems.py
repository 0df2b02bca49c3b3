"""Tests for remote storage configuration. Hosts and keys are fake, and no remote calls are made."""

import pytest

from tests.support import settings
from trackflow.sources import folders
from trackflow.sources.folders import Folder
from trackflow.sources.task_files import resolve_task_folder


def test_task_folder_uses_per_bucket_s3_config(spark):
    s3_config = {
        "fs.s3a.access.key": "everyone",
        "fs.s3a.bucket.fixes.access.key": "rangers",
        "fs.s3a.bucket.other.secret.key": "not-this-one",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.endpoint": "https://storage.example",
    }
    with settings(spark, s3_config):
        folder = resolve_task_folder(spark, "s3a://fixes/raw 100%")
    assert folder.path == "fixes/raw 100%"
    assert folder.connect.keywords == {
        "access_key": "rangers",
        "secret_key": "made-up",
        "session_token": None,
        "endpoint_override": "https://storage.example",
        "region": None,
    }


def test_task_folder_uses_azure_account_key(spark):
    with settings(spark, {"fs.azure.account.key.rangers.example": "made-up"}):
        connect, path = resolve_task_folder(spark, "abfss://fixes@rangers.example/raw")
    assert (connect.args, connect.keywords) == (
        ("rangers",),
        {"account_key": "made-up"},
    )
    assert path == "fixes/raw"


def test_task_folder_uses_hdfs_nameservices(spark):
    with settings(spark, {"dfs.nameservices": "flyway"}):
        connect, path = resolve_task_folder(spark, "hdfs://flyway/raw")
    assert (connect.args, path) == (("hdfs://flyway", 0), "/raw")
    assert connect.keywords["extra_conf"]["dfs.nameservices"] == "flyway"


def test_tasks_and_spark_resolve_same_local_folder(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "raw [100%] #1"))
    folder.create()
    connect, path = resolve_task_folder(spark, folder.uri)
    connect().create_dir(f"{path}/crane")
    assert folder.children() == ["crane"]


def test_object_store_marker_is_created_once_without_temp_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "OBJECT_STORES", {"file"})
    monkeypatch.delattr(Folder, "_create_by_rename")
    folder = Folder(spark, str(tmp_path / "versions"))
    folder.create_json("done.json", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.create_json("done.json", {"by": "second"})
    assert folder.children() == ["done.json"] and folder.read_json("done.json") == {
        "by": "first"
    }
