"""Intermediate tables in the cluster's shared checkpoint directory."""

import logging
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import get_ident
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from filingferry.sources.folders import Folder
from filingferry.tasks import is_local

_log = logging.getLogger(__name__)

# Active temporary_scratch folders, keyed by thread ID. Each streaming query has its own thread.
_temp_scratch_folders: dict[int, str] = {}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filingferry-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """The URI of a new, unused folder under ``spark.checkpoint.dir``."""
    return f"{Folder(spark, _get_checkpoint_dir(spark)).uri}/filingferry/{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, label: str = "step", compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table on shared storage and read it back.

    This avoids recomputation, which matters when the work copies files or incurs charges, and the
    result survives executor loss. It also gives Spark accurate size statistics for join planning.
    """
    return materialize_parts([df], label, compression)


def materialize_parts(
    dfs: Iterable[DataFrame], label: str, compression: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but append one or more DataFrames sequentially to one table."""
    path = None
    for df in dfs:
        path = path or _table_folder(df.sparkSession, label)
        df.write.parquet(path, "append", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _table_folder(spark: SparkSession, label: str) -> str:
    parent = _temp_scratch_folders.get(get_ident())
    return (
        f"{parent}/{label}-{uuid4().hex}"
        if parent
        else new_scratch_folder(spark, label)
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit, so they don't accumulate."""
    with Folder(spark, _get_checkpoint_dir(spark)).temporary_subfolder(
        "filingferry/batch"
    ) as folder:
        outer_folder = _temp_scratch_folders.get(get_ident())
        _temp_scratch_folders[get_ident()] = folder
        try:
            yield
        finally:
            del _temp_scratch_folders[get_ident()]
            if outer_folder:
                _temp_scratch_folders[get_ident()] = outer_folder


def quarantine_rows(df: DataFrame, label: str) -> str:
    """Write rows that need manual review to a new table, then log and return its path."""
    path = new_scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    _log.info("Any %s are in %s", label.replace("-", " "), path)
    return path
