"""Parquet tables that support atomic in-place updates."""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingferry.sources.folders import Folder
from filingferry.tasks import get_task_count

_WRITE_COLUMN = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANY_PARTITIONS = 64

CommitMetadata = Mapping[str, Any]


def _commit_file(version: int) -> str:
    return f"_commits/{version:012d}.json"


class StoredTable:
    """A Parquet table whose latest commit file lists its active data folders.

    Every change writes new folders followed by a single commit file. A job that fails midway
    therefore leaves the previous snapshot readable, and a job can read the partitions it is
    overwriting. ``notes`` is metadata committed atomically with the rows, which jobs use to track
    progress. Data files are never deleted: see :meth:`unused_folders`. Concurrent writers are not
    supported.

    ``partition_by`` must name an integer or date column.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._last_seen: dict[str, Any] = {}
        self._partition_by = self._latest().get("partition_by", partition_by)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._latest())

    def notes(self) -> dict[str, Any]:
        """Return the merged metadata of all commits, with the latest value for each key."""
        return dict(self._latest().get("notes", {}))

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        commit = self._latest()
        if not commit:
            raise FileNotFoundError(
                f"No table has been committed at {self._folder.uri}"
            )
        schema = StructType.fromJson(commit["schema"])
        partition_names = (
            commit["writes"]
            if partitions is None
            else self._partition_names(partitions)
        )
        paths = [
            f"{self._folder.uri}/{write_dir}/{name}"
            for name in partition_names
            for write_dir in commit["writes"].get(name, ())
        ]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.uri)
        return reader.parquet(*paths).select(*schema.names)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append ``rows`` to the table."""
        self._commit(rows, set(), notes)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Any] | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        self._commit(
            rows,
            None if partitions is None else self._partition_names(partitions),
            notes,
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Rewrite the affected partitions as ``merge_fn(existing rows + changes_df)``."""
        affected_partitions = self.partitions_of(changes_df)
        combined_df = (
            self.read(affected_partitions).unionByName(changes_df)
            if self.exists()
            else changes_df
        )
        self.replace(merge_fn(combined_df), affected_partitions, notes)

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert ``changes_df`` by key and delete the existing rows that match ``removed``.

        If a row moves to another partition, its previous version must also be in ``removed``.
        """
        if not self.exists():
            self.append(changes_df, notes)
            return
        affected_df = changes_df if removed is None else changes_df.unionByName(removed)
        affected_partitions = self.partitions_of(affected_df)
        join_condition = reduce(
            and_, (F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys)
        )
        unchanged_df = (
            self.read(affected_partitions)
            .alias("old")
            .join(affected_df.alias("new"), join_condition, "left_anti")
        )
        self.replace(unchanged_df.unionByName(changes_df), affected_partitions, notes)

    def compact(self) -> None:
        """Compact the small files left by repeated appends into larger files."""
        self.replace(self.read().hint("rebalance"))

    def partitions_of(self, rows: DataFrame) -> list[Any] | None:
        """Return the distinct partition values in ``rows``, or ``None`` if unpartitioned."""
        if self._partition_by is None:
            return None
        return [row[0] for row in rows.select(self._partition_by).distinct().collect()]

    def unused_folders(self) -> list[str]:
        """List overwritten or uncommitted folders. They can be deleted once no reader uses them."""
        writes = self._latest().get("writes", {})
        return [
            f"{self._folder.uri}/{write_dir}/{name}".rstrip("/")
            for write_dir in self._folder.names()
            if write_dir.startswith(f"{_WRITE_COLUMN}=")
            for name in self._partitions_written(write_dir)
            if write_dir not in writes.get(name, ())
        ]

    def _latest(self) -> dict[str, Any]:
        """Return the latest commit. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_file(version))

        cached_version = self._last_seen.get("version", 0)
        step = 1
        while not is_missing(cached_version + step):
            step *= 2
        if step > 1:
            latest_version = cached_version + bisect_left(
                range(cached_version + 1, cached_version + step), True, key=is_missing
            )
            self._last_seen = json.loads(
                self._folder.read_text(_commit_file(latest_version))
            )
        return self._last_seen

    def _partition_names(self, values: Iterable[Any]) -> set[str]:
        return {
            f"{self._partition_by}={_NULL_PARTITION if v is None else v}"
            for v in values
        }

    def _partitions_written(self, write_dir: str) -> list[str]:
        if self._partition_by is None:
            return [""]
        return [
            n
            for n in self._folder.names(write_dir)
            if n.startswith(f"{self._partition_by}=")
        ]

    def _arranged(self, rows: DataFrame, n_partitions: int) -> DataFrame:
        """Repartition to write few files per partition, while still splitting skewed partitions."""
        if self._partition_by is None:
            return rows
        if n_partitions <= _MANY_PARTITIONS:
            return rows.hint("rebalance", self._partition_by)
        # Rebalancing only considers byte size, so it would coalesce all small partitions into one task.
        row_hash = F.xxhash64(*rows.columns)
        return rows.repartitionByRange(
            get_task_count(self._spark), self._partition_by, row_hash
        )

    def _commit(
        self,
        rows: DataFrame,
        replaced_partitions: set[str] | None,
        notes: CommitMetadata | None,
    ) -> None:
        previous_commit = self._latest()
        write_dir = f"{_WRITE_COLUMN}=w{uuid4().hex}"
        output_df = self._arranged(rows, len(replaced_partitions or ()))
        output_df.write.parquet(
            f"{self._folder.uri}/{write_dir}", partitionBy=self._partition_by
        )

        previous_writes = (
            {} if replaced_partitions is None else previous_commit.get("writes", {})
        )
        writes = {
            name: folders
            for name, folders in previous_writes.items()
            if name not in replaced_partitions
        }
        for name in self._partitions_written(write_dir):
            writes[name] = [*writes.get(name, ()), write_dir]
        commit = {
            "version": previous_commit.get("version", 0) + 1,
            "schema": rows.schema.toNullable().jsonValue(),
            "partition_by": self._partition_by,
            "writes": writes,
            "notes": {**previous_commit.get("notes", {}), **(notes or {})},
        }
        self._folder.create_text(_commit_file(commit["version"]), json.dumps(commit))
