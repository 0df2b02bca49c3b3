"""Publish a table at a stable path and SQL name, for consumers that do not use this library."""

import uuid

from pyspark.sql import DataFrame

from trackflow.sources.folders import Folder
from trackflow.sources.tables import quoted

# Readers ignore files whose names start with an underscore.
_EDITION_MARKER_FILE = "_edition.json"
_ROWS_PER_FILE = 1_000_000


def publish_edition(
    df: DataFrame, view_name: str, path: str, file_format: str = "parquet"
) -> int:
    """Publish ``df`` as plain files in ``path`` and as a view, and return the edition number.

    Data is staged next to ``path`` first, so a failure leaves the previous edition intact. Two
    renames then swap the folders. The path is missing between them, but never mixes editions.
    The swap is near-instant, except on object stores, where the files appear one at a time.

    Nothing is deleted: previous editions are retained in ``_<folder>.editions``. An existing path
    that was not published this way is rejected. Concurrent writers to a table are not supported.
    """
    spark = df.sparkSession
    target = Folder(spark, Folder(spark, path).uri)
    parent_path, _, folder = target.path.rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    target_exists = target.exists()
    if target_exists and not (target / _EDITION_MARKER_FILE).exists():
        raise FileExistsError(f"{path} exists and is not a published table")
    edition = (
        target.read_json(_EDITION_MARKER_FILE)["edition"] + 1 if target_exists else 1
    )

    staging_path = f"_{folder}.editions/draft-{uuid.uuid4().hex}"
    backup_path = f"_{folder}.editions/{edition - 1}-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).save(
        (parent / staging_path).path, file_format
    )
    (parent / staging_path).create_json(_EDITION_MARKER_FILE, {"edition": edition})
    if target_exists:
        parent.rename(folder, backup_path)
    try:
        parent.rename(staging_path, folder)
    except Exception:
        if target_exists:
            parent.rename(backup_path, folder)
        raise

    # Unlike a table, a view lists the files for every query, so no other session has to refresh it.
    view = ".".join(map(quoted, view_name.split(".")))
    source = quoted(target.pattern)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {quoted(file_format)}.{source}"
    )
    return edition
