"""Batching for concurrency-limited jobs, to minimize recomputation after executor loss."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingferry.sources.scratch import materialize
from filingferry.tasks import Concurrency


def iter_request_batches(
    df: DataFrame, concurrency: Concurrency, *key_cols: str
) -> Iterator[DataFrame]:
    """Yield one or more repartitioned batches. Callers must save each before starting the next.

    The worker limit is enforced by capping the number of tasks. In a single pass, each task would
    process a large share of the job, so batching limits it to about ``rows_per_task`` rows.
    """
    n_batches = 1
    if concurrency.max_workers is not None:
        df = materialize(df, "requests")
        n_batches = ceil(
            df.count() / (concurrency.max_workers * concurrency.rows_per_task)
        )
    if n_batches <= 1:
        yield concurrency.spread(df, *key_cols)
        return
    batched_df = df.withColumn("_turn", F.pmod(F.xxhash64(*key_cols), F.lit(n_batches)))
    sorted_df = materialize(batched_df.orderBy("_turn"), "turns")
    for batch_id in range(n_batches):
        yield concurrency.spread(
            sorted_df.filter(F.col("_turn") == batch_id).drop("_turn"), *key_cols
        )
