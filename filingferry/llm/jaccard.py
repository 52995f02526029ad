"""An exact Jaccard self-join on word shingles, using the pigeonhole scheme in :mod:`.segments`.

1. Deduplicate documents with identical shingle sets.
2. Prune sets whose probe budget is fully covered by unshared segments (:mod:`.screening`).
3. Build an inverted index of the remaining sets' segments and their one-deletion neighbourhoods.
4. Allocate each set's probe budget to the shortest posting lists.
5. Verify candidate pairs that share a posting list against their actual words (:mod:`.tiles`).
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingferry.llm.arrays import (
    list_sums,
    lengths_to_parent_indices,
    concat_ranges,
    iter_text_slices,
)
from filingferry.llm.frames import (
    KEY_BYTES,
    SLICE_BYTES,
    row_key,
    materialize_stage,
    make_text_udf,
    unique_column_name,
    with_lookup_columns,
)
from filingferry.llm.screening import find_candidate_sets
from filingferry.llm.segments import Similarity
from filingferry.llm.tiles import Candidates
from filingferry.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    get_max_rows_per_slice,
    salted_join,
)
from filingferry.sources.scratch import new_scratch_folder, temporary_scratch
from filingferry.sources.tables import save_table
from filingferry.tasks import get_task_count

# Target number of shingles per task, both for in-memory signature sorting and for indexing.
_SHINGLES_PER_TASK = 1_000_000


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``threshold`` must be between 0.5 and 1. Text is split on ASCII whitespace and only A to Z are
    lowercased. A text with fewer than ``shingle_words`` words yields a single shingle; a text with
    no words has no shingles and is never linked. Adds ``n_shingles`` and ``component_id``, the
    smallest id in the connected component, which is null only if all its ids are null. Duplicate
    rows count as one document, but rows that only share an id do not.

    ``count_links`` adds ``n_links``, the number of other documents each one is linked to. This
    requires verifying every link, so the cost is quadratic in the size of a near-duplicate cluster.
    """

    def build_columns(cluster: Column) -> dict[str, Column]:
        counts = {"n_links": cluster["n_links"]} if count_links else {}
        return {
            "n_shingles": cluster["n_shingles"],
            "component_id": cluster["leader"]["id"],
            **counts,
        }

    clusters = _cluster_documents(
        docs, _build_similarity(threshold, shingle_words), count_links
    )
    return with_lookup_columns(docs, row_key(), clusters, KEY_BYTES, build_columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of :func:`jaccard_join`.

    Duplicate rows are reduced to one. Documents with no words are never clustered and are kept.
    """
    clusters = _cluster_documents(
        docs, _build_similarity(threshold, shingle_words), count_links=False
    )
    is_representative = F.col("key") == F.col("leader")
    has_duplicates = F.col("n_rows") > 1
    match_col = unique_column_name(docs, "_group")

    def flag_matches(condition: Column) -> DataFrame:
        keys = clusters.filter(condition).select("key")
        return with_lookup_columns(
            docs, row_key(), keys, 0, lambda match: {match_col: match}
        )

    deduplicated = flag_matches(~is_representative | has_duplicates).filter(
        F.isnull(match_col)
    )
    if not clusters.filter(is_representative & has_duplicates).isEmpty():
        duplicates = flag_matches(is_representative & has_duplicates).filter(
            F.isnotnull(match_col)
        )
        deduplicated = deduplicated.union(duplicates.dropDuplicates([match_col]))
    return deduplicated.drop(match_col)


def _build_similarity(threshold: float, shingle_words: int) -> Similarity:
    if not 0.5 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be from 0.5 to 1, and shingle_words at least 1"
        )
    return Similarity(shingle_words, Fraction(threshold).limit_denominator(10**6))


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return one row per document ``key``, with its counts and cluster representative, ``leader``."""
    spark = docs.sparkSession
    docs = docs.select(row_key().alias("key"), "text")
    with temporary_scratch(spark):
        fingerprints = materialize_stage(
            _fingerprint_documents(docs, similarity), "profiles"
        )
        distinct_sets = materialize_stage(
            fingerprints.filter("n_shingles > 0")
            .groupBy("digest", "owner", "n_shingles")
            .agg(F.min("key").alias("key"), F.count("*").alias("n_copies"))
            .join(
                find_candidate_sets(
                    docs, similarity, _estimate_task_count(fingerprints)
                ),
                "owner",
                "left",
            )
            .filter("lost IS NOT NULL OR n_copies > 1")
            .withColumn("set_id", F.monotonically_increasing_id()),
            "classes",
        )
        candidates = _generate_candidates(
            distinct_sets.filter("lost IS NOT NULL"), docs, similarity
        )
        components = candidates.count_links() if count_links else candidates.connect()
        n_near_duplicates = F.zeroifnull("n_links") if count_links else F.lit(None)
        assignments = distinct_sets.join(
            _with_representatives(components, distinct_sets), "set_id", "left"
        ).select(
            "digest",
            F.coalesce("leader", "key").alias("leader"),
            (F.col("n_copies") - 1 + n_near_duplicates).alias("n_links"),
        )
        clusters = salted_join(
            fingerprints, assignments, ["digest"], "left", spread_by=["key"]
        ).select(
            "key",
            "n_rows",
            "n_shingles",
            F.coalesce("leader", "key").alias("leader"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return save_table(clusters, new_scratch_folder(spark, "similar-groups"))


def _estimate_task_count(sets: DataFrame) -> int:
    n_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    return max(get_task_count(sets.sparkSession), 1 + n_shingles // _SHINGLES_PER_TASK)


def _fingerprint_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the size, 128-bit ``digest`` and short hash (``owner``) of each shingle set."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, offsets = similarity.hashed_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        fields = [np.diff(offsets), digests, list_sums(hashes, offsets).view(np.int64)]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "owner"])

    fingerprint_udf = make_text_udf(
        compute_fingerprints, "struct<n_shingles: long, digest: binary, owner: long>"
    )
    fingerprints = docs.select("key", fingerprint_udf("text").alias("profile")).select(
        "key", "profile.*"
    )
    return fingerprints.groupBy(*fingerprints.columns).agg(F.count("*").alias("n_rows"))


def _generate_candidates(
    sets: DataFrame, docs: DataFrame, similarity: Similarity
) -> Candidates:
    set_metadata = sets.select("key", "set_id", "n_shingles", "n_copies")
    texts = docs.join(broadcast_if_small(set_metadata, KEY_BYTES + 24), "key").drop(
        "key"
    )
    texts = materialize_stage(texts.dropDuplicates(["set_id"]), "texts")
    index, hot_signatures = _build_inverted_index(texts, similarity)
    return Candidates(
        materialize_stage(_allocate_probes(index), "entries"),
        hot_signatures,
        texts,
        similarity,
    )


def _with_representatives(components: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``leader``, the smallest document key in each set's connected component."""
    components = materialize_stage(
        components.join(sets.select("set_id", "key"), "set_id"), "linked"
    )
    representatives = components.groupBy("root").agg(F.min("key").alias("leader"))
    return salted_join(
        components, representatives, ["root"], spread_by=["set_id"]
    ).drop("key")


def _build_inverted_index(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the postings another set could match, with posting list lengths, and the hot keys.

    Each signature has two posting lists: sets with a segment that matches it exactly, and sets
    with a segment that matches it after one deletion.
    """

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                yield _build_postings(batch[row_slice], similarity)

    schema = "set_id long, band long, spare long, segment long, signature long, deleted boolean"
    repartitioned = texts.select("set_id", "text").repartition(
        _estimate_task_count(texts), "set_id"
    )
    postings = repartitioned.mapInArrow(generate_postings, schema)
    length = F.col("n_subsets") + F.col("n_deletions")
    list_stats = materialize_stage(
        postings.groupBy("signature")
        .agg(
            F.count_if(~F.col("deleted")).alias("n_subsets"),
            F.count_if("deleted").alias("n_deletions"),
            F.min("set_id").alias("first_set"),
        )
        .filter((F.col("n_subsets") > 0) & (length > 1)),
        "lists",
    )
    hot_keys = find_hot_keys(
        list_stats.filter(length > get_max_rows_per_slice(texts.sparkSession)),
        ["signature"],
        length,
    )
    return (
        salted_join(
            postings, list_stats, ["signature"], spread_by=["set_id"], hot=hot_keys
        ),
        hot_keys,
    )


def _build_postings(sets: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    """Build one posting per segment and per deletion. A set may skip ``spare`` probe units."""
    segments = similarity.segments(*similarity.hashed_sets(sets["text"]))
    n_subsets = len(segments.sizes)
    segment_indices = np.concatenate(
        [np.arange(n_subsets), lengths_to_parent_indices(segments.sizes)]
    )
    set_band_indices = lengths_to_parent_indices(segments.n_segments)[segment_indices]
    return pa.record_batch(
        {
            "set_id": sets["set_id"].to_numpy()[segments.sets][set_band_indices],
            "band": segments.bands[set_band_indices],
            "spare": (2 * segments.n_segments - segments.n_units)[set_band_indices],
            "segment": concat_ranges(0, segments.n_segments)[segment_indices],
            "signature": np.concatenate(
                [segments.signatures, segments.deletions()]
            ).view(np.int64),
            "deleted": np.arange(len(segment_indices)) >= n_subsets,
        }
    )


def _allocate_probes(index: DataFrame) -> DataFrame:
    """Choose the posting lists that each set probes and those it stays indexed in.

    A segment's first probe unit reads the exact-match list for its signature. The second reads the
    deletion list for that signature, plus the exact-match lists for its own one-deletion variants.
    The most expensive units are skipped. Both sets in a pair find each other and only the shorter
    of the two lists is needed, so a set is not indexed in lists longer than its longest probe.
    """
    deleted, unit = F.col("deleted"), F.col("unit")

    def list_length(is_deletion: Column) -> Column:
        return F.when(is_deletion, F.col("n_deletions")).otherwise(F.col("n_subsets"))

    def make_entry(condition: Column, is_deletion: Column, is_probe: bool) -> Column:
        fields = F.struct(is_deletion.alias("deleted"), F.lit(is_probe).alias("probes"))
        return F.when(condition, fields)

    reads_deletions = (unit == 2) & ~deleted
    n_candidates = list_length(reads_deletions) - (unit == 1).cast("long")
    segment_window = Window.partitionBy("set_id", "band", "segment").orderBy("unit")
    cost_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("cost"), "segment", unit.desc()
    )
    set_window = Window.partitionBy("set_id")
    is_allocated = F.col("spent")
    units = F.when(deleted, F.lit([2])).otherwise(F.lit([1, 2]))
    is_indexed = (unit == 2) & (list_length(deleted) <= F.col("reach"))
    entries = F.array(
        make_entry(is_allocated, reads_deletions, True),
        make_entry(is_indexed, deleted, False),
    )
    return (
        index.repartition("set_id")
        .withColumn("unit", F.explode(units))
        .withColumn("cost", F.sum(n_candidates).over(segment_window))
        .withColumn(
            "spent",
            (F.dense_rank().over(cost_window) > F.col("spare")) & (n_candidates > 0),
        )
        .withColumns(
            {
                "reach": F.max(F.when(is_allocated, list_length(reads_deletions))).over(
                    set_window
                ),
                "anchor": F.min(F.when(is_allocated, F.col("first_set"))).over(
                    set_window
                ),
            }
        )
        .select("set_id", "anchor", "signature", F.inline(entries))
        .filter(F.isnotnull("probes"))
    )
