"""Publish tables atomically, with no downtime for readers.

Each replacement is written to a new subfolder of the table path, an *edition*, and committed by
creating a single marker file in it. Readers use the latest committed edition, so they always see a
complete snapshot and no folder is renamed. An optional catalog table can be kept in sync for SQL
users by updating its location atomically.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from matchlytics.sources import folders
from matchlytics.sources.folders import EDITION

_written_by_this_run: set[str] = set()


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the latest published edition's folder, or ``path`` if there is none."""
    published = _list_published_editions(spark, path)
    return published[-1] if published else path


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the editions older than the last two published ones, which are safe to delete.

    A run deletes only the editions it wrote. The previous edition is retained for in-flight reads.
    """
    retained = _list_published_editions(spark, path)[-2:]
    return [
        folder
        for folder in _list_editions(spark, path)
        if retained and folder < retained[0]
    ]


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new edition folder to write to, and publish it if the block succeeds."""
    folders.require_replaceable(spark, path)
    latest_number = max(
        (int(folder.split("-")[-2]) for folder in _list_editions(spark, path)),
        default=0,
    )
    folder = (
        f"{path.rstrip('/')}/{EDITION}{latest_number + 1:08d}-{uuid.uuid4().hex[:8]}"
    )
    _written_by_this_run.add(folder)
    yield folder
    folders.mark(spark, folder)
    stale_folders = superseded_folders(spark, path) if latest_number > 1 else []
    for stale_folder in filter(_written_by_this_run.__contains__, stale_folders):
        fs, hadoop_path = folders.get_fs_and_path(spark, stale_folder)
        fs.delete(hadoop_path, True)
        _written_by_this_run.discard(stale_folder)


def require_switchable(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Raise if an existing catalog table is not directly under ``path`` or its schema differs."""
    if not spark.catalog.tableExists(table):
        return
    metadata_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
    )
    location = {row.col_name: row.data_type for row in metadata_df.collect()}.get(
        "Location", "."
    )
    if folders.qualify_path(spark, location).rpartition("/")[0] != folders.qualify_path(
        spark, path
    ):
        raise FileExistsError(f"{table} is not a table of the editions in {path}")
    if spark.table(table).schema.simpleString() != schema.simpleString():
        raise ValueError(f"{table} has other columns; drop it to publish the new ones")


def switch_location(
    spark: SparkSession, table: str, folder: str, schema: StructType
) -> None:
    """Point an external catalog table at a Parquet folder, creating the table if needed."""
    folder = folders.qualify_path(spark, folder)
    if spark.catalog.tableExists(table):
        sql_args = {"table": table, "folder": folder}
        spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :folder", sql_args)
    else:
        spark.catalog.createTable(table, folder, "parquet", schema)


def _list_editions(spark: SparkSession, path: str) -> list[str]:
    return [
        f"{path.rstrip('/')}/{name}"
        for name in folders.list_children(spark, path, EDITION)
    ]


def _list_published_editions(spark: SparkSession, path: str) -> list[str]:
    return [
        f"{path.rstrip('/')}/{name}"
        for name in folders.list_completed_children(spark, path, EDITION)
    ]
