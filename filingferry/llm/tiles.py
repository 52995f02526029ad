"""Final stage of the similarity join: verify candidate pairs on their exact shingles.

Sets are bucketed into *cells* of bounded size. The candidate pairs between two cells form a *tile*,
which one task verifies with a matrix product. Each task returns a spanning forest and link counts,
so no stage materializes all pairs in a large cluster of near-duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.numbers import ceil_div
from filingferry.llm.frames import materialize_stage
from filingferry.llm.segments import Similarity
from filingferry.operators.components import (
    find_connected_components,
    find_local_components,
)
from filingferry.operators.skew import broadcast_if_small, salted_join

# A fixed overhead is added to each set's shingle count to bound the number of sets per cell.
_SHINGLES_PER_CELL = 250_000
_SET_OVERHEAD = 250
_SHINGLES_PER_PRODUCT = 4096

# Sentinel ``part`` for sets not yet known to be in the largest component of their ``home`` group.
_UNSETTLED = -1


@dataclass(frozen=True)
class Candidates:
    """Candidate pairs: each set that ``probes`` a posting list of ``entries`` and the sets in it.

    Both public methods return each linked ``set_id`` with its component's minimum id as ``root``.
    """

    entries: DataFrame
    hot_signatures: DataFrame
    texts: DataFrame
    similarity: Similarity

    def count_links(self) -> DataFrame:
        """Verify all candidates and add ``n_links``, the number of documents linked to each set."""
        cells = _assign_cells(self._homes().withColumn("part", F.lit(_UNSETTLED)))
        forests = materialize_stage(self._verified(self._meeting(cells)), "forests")
        counts = forests.groupBy(F.col("child").alias("set_id")).agg(
            F.sum("n").alias("n_links")
        )
        return counts.join(_find_connected_components(forests), "set_id")

    def connect(self) -> DataFrame:
        """Find connected components, verifying only candidates that could still merge two of them.

        The first pass compares each cell with itself and its two neighbours, which connects most
        of a near-duplicate cluster in linear time. The second pass skips candidate pairs within
        that component (``part``).
        """
        homes, cell_index = self._homes(), F.col("number")
        neighbour_indices = F.sequence(
            F.greatest(cell_index - 1, F.lit(0)), F.least(cell_index + 1, F.col("last"))
        )
        neighbours = _assign_cells(homes.withColumn("part", F.lit(_UNSETTLED))).select(
            "set_id",
            "cell",
            F.explode(F.transform(neighbour_indices, _cell_key)).alias("other"),
        )
        initial_components = _find_connected_components(self._verified(neighbours))

        with_roots = materialize_stage(
            homes.join(initial_components, "set_id", "left"), "rooted"
        )
        sizes = with_roots.dropna(subset="root").groupBy("home", "root").count()
        largest = sizes.groupBy("home").agg(
            F.max(F.struct("count", "root"))["root"].alias("main")
        )
        part = F.when(F.col("root") == F.col("main"), F.col("root")).otherwise(
            _UNSETTLED
        )
        with_largest = salted_join(
            with_roots, largest, ["home"], "left", spread_by=["set_id"]
        )
        cells = _assign_cells(
            materialize_stage(with_largest.withColumn("part", part), "parts")
        )
        remaining_edges = self._verified(self._meeting(cells)).select("child", "parent")
        return _find_connected_components(remaining_edges.union(initial_components))

    def _homes(self) -> DataFrame:
        """Assign each set a co-location key, ``home``. The choice does not affect the links found.

        A set's anchor is the first set in the posting lists it probes. Grouping by the anchor's own
        anchor co-locates near-duplicates, so each text is shuffled to only a few tiles.
        """
        sizes = self.texts.select("set_id", "n_shingles")
        anchors = self.entries.groupBy("set_id").agg(F.min("anchor").alias("anchor"))
        anchors = materialize_stage(anchors.join(sizes, "set_id"), "anchors")
        parent_anchors = anchors.select("set_id", "anchor").toDF("anchor", "further")
        homes = salted_join(
            anchors, parent_anchors, ["anchor"], "left", spread_by=["set_id"]
        )
        return materialize_stage(
            homes.withColumn("home", F.coalesce("further", "anchor")), "homes"
        )

    def _meeting(self, cells: DataFrame) -> DataFrame:
        """Return each set with its ``cell`` and every ``other`` cell holding a candidate for it."""
        cells = broadcast_if_small(
            materialize_stage(cells.select("set_id", "part", "cell"), "cells"), 56
        )
        cell_entries = self.entries.drop("anchor").join(cells, "set_id")
        side = F.struct("deleted", "probes", "part").alias("side")
        other_cells = cell_entries.select(
            "signature", side, F.col("cell").alias("other")
        ).distinct()

        def join_on_signature(df: DataFrame, lookup: DataFrame) -> DataFrame:
            hot_keys = self.hot_signatures
            return salted_join(
                df, lookup, ["signature"], spread_by=["set_id"], hot=hot_keys
            )

        # Match parts before cells to avoid a cross product of the many cells within one part.
        matched_parts = (
            join_on_signature(
                cell_entries,
                other_cells.select("signature", F.col("side").alias("far")).distinct(),
            )
            .filter("deleted = far.deleted AND probes != far.probes")
            .filter(
                (F.col("part") != F.col("far.part")) | (F.col("part") == _UNSETTLED)
            )
        )
        matched_cells = join_on_signature(matched_parts, other_cells).filter(
            "far = side"
        )
        return matched_cells.select("set_id", "cell", "other").distinct()

    def _verified(self, members: DataFrame) -> DataFrame:
        """Verify each tile and return the id, local root and link count of its linked sets."""
        similarity = self.similarity
        return (
            members.join(self.texts.drop("n_shingles"), "set_id")
            .withColumns(
                {"low": F.least("cell", "other"), "high": F.greatest("cell", "other")}
            )
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: _verify_tile(tile, similarity),
                "child long, parent long, n long",
            )
        )


def _find_connected_components(forests: DataFrame) -> DataFrame:
    components = find_connected_components(
        forests.select("child", "parent").filter("child != parent")
    )
    roots = components.select("parent").distinct()
    return components.union(roots.select("parent", "parent")).toDF("set_id", "root")


def _cell_key(number: Column) -> Column:
    return F.xxhash64("home", "part", number)


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Hash each ``(home, part)`` group into cells, indexed by ``number`` from 0 to ``last``."""
    n_cells = ceil_div(F.sum(F.col("n_shingles") + _SET_OVERHEAD), _SHINGLES_PER_CELL)
    last_indices = sets.groupBy("home", "part").agg((n_cells - 1).alias("last"))
    return (
        salted_join(sets, last_indices, ["home", "part"], spread_by=["set_id"])
        .withColumn("number", F.pmod(F.xxhash64("set_id"), F.col("last") + 1))
        .withColumn("cell", _cell_key(F.col("number")))
    )


def _verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Find the links between a tile's two cells, or within the cell if there is only one."""
    tile = tile.sort_by("set_id")
    ids, cells, n_copies = (
        tile[name].to_numpy() for name in ("set_id", "cell", "n_copies")
    )
    is_left, is_right = (cells == tile[side][0].as_py() for side in ("low", "high"))
    owners, shingles = similarity.exact_sets(tile["text"].combine_chunks())
    sizes = np.bincount(owners)

    overlaps = _count_shared_shingles(owners, shingles, is_left, is_right)
    rows, columns = np.nonzero(
        similarity.holds(overlaps, sizes[is_left, None] + sizes[is_right] - overlaps)
    )
    src = np.flatnonzero(is_left)[rows]
    dst = np.flatnonzero(is_right)[columns]
    is_canonical = (src < dst) | ~is_left[dst]
    src, dst = src[is_canonical], dst[is_canonical]

    endpoints = np.concatenate([src, dst])
    neighbours = np.concatenate([dst, src])
    n_links = np.bincount(endpoints, n_copies[neighbours], len(ids)).astype(np.int64)
    forest = {
        "child": ids,
        "parent": ids[find_local_components(len(ids), src, dst)],
        "n": n_links,
    }
    return pa.table({name: values[n_links > 0] for name, values in forest.items()})


def _count_shared_shingles(
    owners: np.ndarray, shingles: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each (left, right) pair. Self-pairs may be undercounted."""
    is_shared = np.bincount(shingles) > 1
    for side_mask in (is_left, is_right):
        is_shared &= (
            np.bincount(shingles[side_mask[owners]], minlength=len(is_shared)) > 0
        )
    entry_mask = is_shared[shingles]
    n_shared = int(is_shared.sum())
    flat_indices = np.sort(
        (np.cumsum(is_shared) - 1)[shingles[entry_mask]] * len(is_left)
        + owners[entry_mask]
    )

    overlaps = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    for block_start in range(0, n_shared, _SHINGLES_PER_PRODUCT):
        block = np.zeros(
            (min(_SHINGLES_PER_PRODUCT, n_shared - block_start), len(is_left)),
            np.float32,
        )
        offset = block_start * len(is_left)
        start, stop = np.searchsorted(flat_indices, [offset, offset + block.size])
        block.reshape(-1)[flat_indices[start:stop] - offset] = 1
        overlaps += (block.compress(is_left, 1).T @ block.compress(is_right, 1)).astype(
            np.int64
        )
    return overlaps
