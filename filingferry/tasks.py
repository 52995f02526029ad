"""Utilities for running per-row I/O inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

# Maximum number of otherwise idle tasks that share one input split. Each reads the whole split.
_MAX_TASKS_PER_SPLIT = 8


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return a task count that fills every slot. A cluster may scale up, so it can get more."""
    parallelism = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return parallelism
    return max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than task slots, before expensive per-row work.

    Such a scan is small, so the shuffle is cheap. Larger scans are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def parallelize_split_reads(df: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`repartition_small_scan`, but several tasks read each split, avoiding a shuffle.

    This suits payloads, which take longer to write to disk than to reread.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_splits = max(df.rdd.getNumPartitions(), 1)
    n_buckets = min(max(parallelism // n_splits, 1), _MAX_TASKS_PER_SPLIT)
    bucket = F.pmod(F.hash(*keys), F.lit(n_buckets))
    return reduce(DataFrame.union, (df.where(bucket == i) for i in range(n_buckets)))


@dataclass(frozen=True)
class Concurrency:
    """Limits on the number of concurrent requests.

    ``max_workers`` is a cluster-wide limit for rate-limited sources. When set, each worker saves
    its results after about ``rows_per_task`` URLs or chunks. Otherwise every task slot is used,
    and each task runs ``threads_per_task`` requests concurrently to hide their latency.
    """

    max_workers: int | None = None
    threads_per_task: int = 8
    rows_per_task: int = field(default=5000, kw_only=True)

    def __post_init__(self) -> None:
        limits = (self.max_workers, self.threads_per_task, self.rows_per_task)
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError(
                "max_workers, threads_per_task and rows_per_task must be at least 1"
            )

    def spread(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Hash-partition ``rows`` by ``keys``, so that a retried task receives the same rows.

        The partition count is explicit because the rows are small but expensive to process, and
        AQE would otherwise coalesce them into a few partitions. The keys are hashed first because
        Spark drops the shuffle, and its partition count, after a groupBy or join on the same keys.
        """
        n_tasks = self.max_workers or get_task_count(rows.sparkSession)
        return rows.repartition(n_tasks, *map(F.xxhash64, keys))

    def map(self, action: Callable[[Any], Any], items: Sequence[Any]) -> list[Any]:
        """Apply ``action`` to each item using the current task's threads, preserving order."""
        if self.max_workers is not None or self.threads_per_task == 1:
            return [action(item) for item in items]
        with ThreadPoolExecutor(self.threads_per_task) as pool:
            return list(pool.map(action, items))


def with_computed_columns(
    rows: DataFrame,
    action: Callable[[list[Record]], list[Record]],
    inputs: Sequence[str],
    outputs: Mapping[str, str],
    drop: Sequence[str] = (),
    rows_per_call: int = 10_000,
) -> DataFrame:
    """Add the ``outputs`` columns by calling ``action`` on batches of the ``inputs`` columns.

    Existing columns pass through in Arrow format, unless they are in ``drop`` or replaced by an
    output. The result is lazy: materialize it once, or every evaluation repeats the I/O.
    """
    new_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in outputs.items())
    )
    passthrough = [
        name for name in rows.columns if name not in (*drop, *new_schema.names)
    ]
    arrow_schema = to_arrow_schema(new_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, rows_per_call):
                chunk = batch.slice(offset, rows_per_call)
                results = action(chunk.select(inputs).to_pylist())
                columns = pa.RecordBatch.from_pylist(results, arrow_schema).columns
                yield pa.record_batch(
                    chunk.select(passthrough).columns + columns,
                    passthrough + new_schema.names,
                )

    return rows.mapInArrow(
        process_batches,
        StructType([rows.schema[name] for name in passthrough] + new_schema.fields),
    )


def error_text(error: Exception) -> str:
    """Return the error message for a failed row.

    Import and memory errors are not row-level failures, so they are re-raised to fail the job.
    """
    if isinstance(error, (ImportError, MemoryError)):
        raise error
    return str(error) or type(error).__name__
