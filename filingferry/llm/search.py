"""Exact top-k search by inner product, using one M-tree per shard of the vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from filingferry.llm.arrays import lengths_to_parent_indices
from filingferry.llm.frames import materialize_stage
from filingferry.llm.metric_tree import MetricTree
from filingferry.operators.skew import top_per_group

# The inner product of two vectors with squared norms below this fits in a long.
_MAX_SQUARED_LENGTH = 9e18


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 10_000,
    block_rows: int = 10_000,
    page_size: int = 128,
) -> DataFrame:
    """Return the top ``k`` vectors for each query, as ``(query_id, rank, vec_id, score)`` rows.

    Both inputs have ``vec_id`` and ``embedding``. Components are quantized to ``floor(scale * x)``,
    so scores are exact integers. Ties go to the smaller id, and a query never matches its own id.

    A row is skipped if its id or vector is null, if a component is null or not finite, or if its
    norm is so large that a score might overflow a long. Shorter vectors are zero-padded. Identical
    queries are deduplicated, different queries with the same id are ranked separately, and a
    duplicate vector may be returned once per row. If either input is empty, so is the result.

    Each task searches about ``shard_rows`` vectors for about ``block_rows`` queries.
    """
    if min(k, shard_rows, block_rows, page_size - 1) < 1:
        raise ValueError(
            "k, shard_rows and block_rows must be at least 1, and page_size 2"
        )
    queries, vectors = (
        materialize_stage(_quantize_vectors(df, scale), "vectors")
        for df in (queries, vectors)
    )
    n_blocks = 1 + queries.count() // block_rows
    n_shards = 1 + vectors.count() // shard_rows

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        return (
            df.withColumn(partition_col, F.pmod("tag", F.lit(n_partitions)).cast("int"))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            .groupBy("shard", "block")
        )

    candidates = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, page_size),
            "query_id long, tag long, vec_id long, score long",
        )
    )
    top_k = top_per_group(
        candidates, ["query_id", "tag"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Quantize valid vectors to integers and deduplicate, adding a row count and a hash ``tag``."""

    def rescale(component: Column) -> Column:
        return component.cast("double") * scale

    # A null, infinite or NaN component propagates to the sum, so the filter drops the row.
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + rescale(x) * rescale(x)
    )
    vector = F.transform("embedding", lambda x: F.floor(rescale(x)))
    return (
        df.filter(F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_LENGTH))
        .select(F.col("vec_id").cast("long"), vector.alias("vector"))
        .groupBy("vec_id", "vector")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("tag", F.xxhash64("vec_id", "vector"))
    )


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _search_shard(block: pa.Table, shard: pa.Table, k: int, page_size: int) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.take(
            lengths_to_parent_indices(np.minimum(shard["n_rows"].to_numpy(), k))
        )
        n_dims = max(
            pc.max(pc.list_value_length(t["vector"])).as_py() for t in (block, shard)
        )
        tree = MetricTree(
            shard["vec_id"].to_numpy(), _to_matrix(shard, n_dims), page_size
        )
        ids = block["vec_id"].to_numpy()
        tags = block["tag"].to_numpy()
        for query_id, tag, query in zip(
            ids, tags, _to_matrix(block, n_dims), strict=True
        ):
            results.append(
                np.broadcast_arrays(query_id, tag, *tree.search(query, k, query_id))
            )
    return pa.table(list(np.hstack(results)), ["query_id", "tag", "vec_id", "score"])
