"""Validate that a destination is on storage shared by the driver and executors."""

import os
from tempfile import NamedTemporaryFile

from pyspark.sql import SparkSession

from filingferry.stores import FolderStore, ObjectStore, open_store
from filingferry.tasks import Record, is_local, get_task_count, with_computed_columns


def open_shared_store(spark: SparkSession, location: str | ObjectStore) -> ObjectStore:
    """Open a store. On a cluster, reject a folder if executors can't see the driver's probe file.

    Without this check, copies would appear to succeed but end up on each executor's local disk.
    """
    store = open_store(location)
    if isinstance(store, FolderStore) and not is_local(spark):
        os.makedirs(store.root, exist_ok=True)
        with NamedTemporaryFile(dir=store.root, prefix=".probe-") as probe:
            if not _is_visible_to_executors(spark, probe.name):
                raise ValueError(
                    f"The folder {store.root} isn't shared by all machines"
                )
    return store


def _is_visible_to_executors(spark: SparkSession, path: str) -> bool:
    def check_path_exists(rows: list[Record]) -> list[Record]:
        return [{"seen": os.path.exists(path)}] * len(rows)

    tasks_df = spark.range(get_task_count(spark), numPartitions=get_task_count(spark))
    return (
        with_computed_columns(tasks_df, check_path_exists, ["id"], {"seen": "boolean"})
        .filter("NOT seen")
        .count()
        == 0
    )
