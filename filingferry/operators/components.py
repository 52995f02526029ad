"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingferry.operators.skew import get_max_rows_per_slice, salted_join
from filingferry.sources.scratch import materialize
from filingferry.tasks import get_task_count

# About two million links at Spark's default Arrow batch size.
_BATCHES_PER_MERGE = 200
# Link rows are narrow, so a task can handle many times the row limit used for hot keys.
_SLICES_PER_TASK = 20


def find_connected_components(links: DataFrame) -> DataFrame:
    """Reduce ``(child, parent)`` links (``child > parent``) to links to each component's lowest ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten paths geometrically without adding links. After
    each step, links are also merged locally within each partition, like a partial aggregation.
    """
    spark = links.sparkSession
    links = materialize(links.distinct(), "links")
    links_per_task = _SLICES_PER_TASK * get_max_rows_per_slice(spark)
    n_tasks = max(get_task_count(spark), 1 + links.count() // links_per_task)

    def merge_locally(links: DataFrame) -> DataFrame:
        # Partition by both endpoints to avoid skew: either alone sends a hub's links to one task.
        repartitioned = links.repartition(n_tasks, "child", "parent")
        return materialize(
            repartitioned.mapInArrow(_merge_links, links.schema), "links"
        )

    links = merge_locally(links)
    while not _is_flat(links):
        links = merge_locally(_small_star(merge_locally(_large_star(links))))
    return links


def find_local_components(
    n_nodes: int, source: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Within a task, map each zero-indexed node to the lowest node in its connected component."""
    root = np.arange(n_nodes)
    while (root[source] != root[other]).any():
        low = np.minimum(root[source], root[other])
        high = np.maximum(root[source], root[other])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(links).withColumnRenamed("child", "parent")
    joined = salted_join(links, grandparents, ["parent"], "left", spread_by=["child"])
    return joined.select(
        "child", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each child and all its other parents to its minimum parent."""
    parent = F.col("parent")
    min_parent = F.col("least")
    joined = salted_join(
        links, _get_min_parents(links), ["child"], spread_by=["parent"]
    )
    new_child = F.when(parent == min_parent, F.col("child")).otherwise(parent)
    return joined.select(
        new_child.alias("child"), min_parent.alias("parent")
    ).distinct()


def _is_flat(links: DataFrame) -> bool:
    """Check whether every child has exactly one parent and no children of its own."""
    endpoints = links.select(
        F.posexplode(F.array("child", "parent")).alias("end", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("n"), (F.min("end") == 0).alias("is_child")
    )
    return degrees.filter(F.col("is_child") & (F.col("n") > 1)).isEmpty()


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link nodes directly to their component's lowest ID within each bounded group of batches."""
    for group in batched(batches, _BATCHES_PER_MERGE):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(group).columns]
        )
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        roots = ids[find_local_components(len(ids), *node_indices.reshape(2, -1))]
        is_child = roots != ids
        yield pa.record_batch([ids[is_child], roots[is_child]], ["child", "parent"])
