"""Prefilter for the similarity join: prune the sets that have a zero-cost allocation.

A set that can allocate all its units to segments unique to it has no similar set. This holds for
most sets, so they don't need to be indexed. This is the only step that shuffles signatures of the
whole corpus, so they are packed into arrays.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingferry.llm.arrays import (
    to_list_array,
    differs_from_previous,
    list_sums,
    mix64,
    lengths_to_parent_indices,
    iter_text_slices,
)
from filingferry.llm.frames import SLICE_BYTES
from filingferry.llm.segments import Similarity


def find_candidate_sets(
    docs: DataFrame, similarity: Similarity, n_buckets: int
) -> DataFrame:
    """Return the sets that may have a match, keyed by ``owner``, the sum of the set's hashes.

    A set's margin is its number of non-empty segments minus its units. Each signature carries the
    ``share`` of that margin which is lost if another set has the same signature. Shares are summed
    over both of a set's bands, which can only add false positives.
    """

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                yield _partition_signatures(
                    batch["text"][text_slice], similarity, n_buckets
                )

    schema = (
        "bucket long, signatures array<long>, owners array<long>, shares array<float>"
    )
    return (
        docs.select("text")
        .mapInArrow(partition_batches, schema)
        .groupBy("bucket")
        .applyInArrow(_find_shared_signatures, "owner long, share float")
        .groupBy("owner")
        .agg(F.sum("share").alias("lost"))
        .filter("lost > 0.999")
    )


def _partition_signatures(
    texts: pa.Array, similarity: Similarity, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition the signatures of the texts' non-empty segments, with one row per bucket.

    The lowest bit flags signatures shared within these texts. All but one occurrence are salted
    to avoid skew, so a batch emits each signature only once, however common it is.
    """
    hashes, offsets = similarity.hashed_sets(texts)
    segments = similarity.segments(hashes, offsets)
    non_empty = np.flatnonzero(segments.sizes)
    parent_indices = lengths_to_parent_indices(segments.n_segments)[non_empty]
    margins = (
        np.bincount(parent_indices, minlength=len(segments.sets)) - segments.n_units
    )
    # A set with a negative margin is always a candidate, so flag its signatures as shared.
    signatures = segments.signatures[non_empty] << 1 | (margins < 0)[parent_indices]
    owners = list_sums(hashes, offsets)[segments.sets]

    distinct_indices, is_first, is_shared = _compare_signatures(
        signatures, owners[parent_indices]
    )
    signatures = signatures[distinct_indices]
    parent_indices = parent_indices[distinct_indices]
    signatures = (
        np.where(is_first, signatures, mix64(signatures + owners[parent_indices]))
        | is_shared
    )
    buckets = (signatures >> 32).view(np.int64) * n_buckets >> 32
    order = np.argsort(buckets * len(owners) + parent_indices)
    starts = np.flatnonzero(differs_from_previous(buckets[order]))
    shares = (1 / (np.maximum(margins, 0) + 1)).astype(np.float32)
    columns = {
        "signatures": signatures[order].view(np.int64),
        "owners": owners[parent_indices[order]].view(np.int64),
        "shares": shares[parent_indices[order]],
    }
    bucket_offsets = np.append(starts, len(order))
    list_columns = {
        name: to_list_array(bucket_offsets, values) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]], **list_columns})


def _find_shared_signatures(bucket: pa.Table) -> pa.Table:
    """Return an ``(owner, share)`` row for each signature that a set shares with another set."""
    signatures, owners, shares = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("signatures", "owners", "shares")
    )
    distinct_indices, _, is_shared = _compare_signatures(
        signatures.view(np.uint64), owners
    )
    return pa.table(
        {
            "owner": owners[distinct_indices[is_shared]],
            "share": shares[distinct_indices[is_shared]],
        }
    )


def _compare_signatures(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of distinct entries, with first-per-signature and is-shared masks."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    is_first = differs_from_previous(signatures >> 1)
    is_distinct = is_first.copy()
    is_shared = signatures & 1 == 1

    duplicates = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    run_ids = np.cumsum(is_first[duplicates])
    order[duplicates] = order[duplicates][
        np.lexsort([owners[order[duplicates]], run_ids])
    ]
    is_distinct[duplicates] |= differs_from_previous(owners[order[duplicates]])
    n_owners = np.bincount(
        run_ids, is_distinct[duplicates].astype(int) + is_shared[duplicates]
    )
    is_shared[duplicates] = n_owners[run_ids] > 1
    return order[is_distinct], is_first[is_distinct], is_shared[is_distinct]
