"""Detect benchmark contamination in training texts using an FM-index per shard.

Each shard is indexed by the task that reads it and the benchmark is broadcast, so the corpus is
never shuffled, regardless of how often a passage occurs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.numbers import MIB
from filingferry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sorted_distinct,
)
from filingferry.llm.fm_index import FmIndex
from filingferry.llm.frames import (
    let,
    materialize_stage,
    make_text_udf,
    unique_column_name,
    with_derived_columns,
)
from filingferry.llm.words import ALPHANUMERIC, Words

_SPAN_FIELDS = ("start", "end", "first_word", "end_word")
_FINDING_FIELDS = ("n_words", "spans", "item_ids")
_FINDINGS_SCHEMA = """struct<
    n_words: long,
    spans: array<struct<start: long, end: long, first_word: long, end_word: long>>,
    item_ids: array<string>>"""


@dataclass(frozen=True)
class MatchSettings:
    """N-gram size and memory limits for contamination matching.

    A *window* is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it
    is shorter. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    Each index covers ``shard_bytes`` of text. The benchmark is broadcast in blocks of about
    ``block_bytes``, and each additional block requires another pass over the corpus.
    """

    window_words: int = 10
    shard_bytes: int = 2 * MIB
    block_bytes: int = 16 * MIB


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Annotate documents with all window matches from ``benchmark``'s ``(item_id, text)`` rows.

    Adds ``n_words``, ``n_hit`` (the number of matched words), ``item_ids`` (distinct, as sorted
    strings) and ``spans``. Overlapping or adjacent matches are merged into one span, with code
    point offsets ``start`` and ``end`` and word offsets ``first_word`` and ``end_word``, all
    zero-based and end-exclusive. Texts and items without words never match. Items with a null ID
    still match but are omitted from ``item_ids``.
    """
    annotated, col_name = _with_findings(docs, benchmark, settings)
    findings = F.col(col_name)
    n_hit = F.aggregate(
        findings["spans"],
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    columns = {field: findings[field] for field in _FINDING_FIELDS}
    return annotated.withColumns({**columns, "n_hit": n_hit}).drop(col_name)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds a match."""
    annotated, col_name = _with_findings(docs, benchmark, settings)
    return annotated.filter(F.size(F.col(col_name)["spans"]) == 0).drop(col_name)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``, as an alternative to dropping the whole document."""
    starts = F.concat(F.lit([0]), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    segments = F.zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(segments, ""))


@dataclass(frozen=True)
class _Windows:
    """The n-gram windows of a benchmark block. Each is a span of ``codes`` within one item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> "_Windows":
        words = Words.of(block["text"].combine_chunks(), ALPHANUMERIC)
        codes, vocabulary = words.encode()
        n_windows = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_indices = lengths_to_parent_indices(n_windows)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        lengths = np.minimum(words.counts, window_words)
        spans = (
            values.astype(np.int32)
            for values in (item_indices, starts, lengths[item_indices])
        )
        return cls(block["item_id"].combine_chunks(), vocabulary, codes, *spans)


def _blocks(benchmark: DataFrame, settings: MatchSettings) -> Iterator[_Windows]:
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = 1 + (n_bytes or 0) // settings.block_bytes
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        yield _Windows.of(block.toArrow(), settings.window_words)


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> tuple[DataFrame, str]:
    """Add a struct column of findings to ``docs``. Return the DataFrame and the column name."""
    if min(settings.window_words, settings.shard_bytes, settings.block_bytes) < 1:
        raise ValueError("All settings of Matching must be at least 1")
    col_name = unique_column_name(docs, "_found")

    def search_block(windows: _Windows) -> Column:
        broadcast_windows = docs.sparkSession.sparkContext.broadcast(vars(windows))
        return make_text_udf(
            lambda texts: _search_shard(texts, _Windows(**broadcast_windows.value)),
            _FINDINGS_SCHEMA,
            settings.shard_bytes,
        )("text")

    search_exprs = map(search_block, _blocks(benchmark, settings))
    annotated = docs.withColumn(col_name, next(search_exprs))
    for search_expr in search_exprs:
        annotated = materialize_stage(annotated, "partly-searched")
        annotated = with_derived_columns(
            annotated,
            search_expr,
            lambda findings: {col_name: _merge_findings(F.col(col_name), findings)},
        )
    return annotated, col_name


def _search_shard(texts: pa.Array, windows: _Windows) -> pa.Array:
    words = Words.of(texts, ALPHANUMERIC)
    codes, vocabulary = words.encode()
    # Word symbols start at 2. The separator 1 ends each text so that matches can't span texts.
    index = FmIndex(np.insert(codes + 2, words.offsets[1:], 1))
    symbols = pc.index_in(windows.vocabulary, vocabulary).fill_null(-2).to_numpy() + 2
    first_rows, n_rows = index.search(
        symbols[windows.codes], windows.starts, windows.lengths
    )

    # Identical windows map to the same index rows. Deduplicate to locate each phrase only once.
    matched_windows = np.flatnonzero(n_rows)
    phrase_keys = first_rows[matched_windows] << 32 | windows.lengths[matched_windows]
    _, unique_indices, window_phrase_ids = np.unique(
        phrase_keys, return_index=True, return_inverse=True
    )
    unique_windows = matched_windows[unique_indices]
    positions = index.locate(
        concat_ranges(first_rows[unique_windows], n_rows[unique_windows])
    )
    phrase_ids = lengths_to_parent_indices(n_rows[unique_windows])
    text_indices = (
        np.searchsorted(words.offsets + np.arange(len(texts) + 1), positions, "right")
        - 1
    )

    spans = _merge_spans(
        words,
        text_indices,
        positions,
        positions + windows.lengths[unique_windows][phrase_ids],
    )
    hits = sorted_distinct(text_indices << 32 | phrase_ids)
    item_ids = windows.item_ids.take(windows.items[matched_windows]).to_pylist()
    item_ids_by_text = _group_item_ids_by_text(
        len(texts), hits, window_phrase_ids.tolist(), item_ids
    )
    return pa.StructArray.from_arrays(
        [words.counts, spans, item_ids_by_text], _FINDING_FIELDS
    )


def _merge_spans(
    words: Words, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge matches into spans per text. Input positions count the separators of earlier texts."""
    text_indices = np.sort(text_indices)
    starts = np.sort(starts)
    ends = np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    text_indices = text_indices[is_span_start]
    first_word = starts[is_span_start] - text_indices
    end_word = ends[np.roll(is_span_start, -1)] - text_indices
    bounds = words.code_points_before(
        text_indices, np.stack([words.starts[first_word], words.ends[end_word - 1]])
    )
    fields = [
        *bounds,
        first_word - words.offsets[text_indices],
        end_word - words.offsets[text_indices],
    ]
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(words.counts)))
    return to_list_array(offsets, pa.StructArray.from_arrays(fields, _SPAN_FIELDS))


def _group_item_ids_by_text(
    n_texts: int, hits: np.ndarray, phrase_ids: list[int], item_ids: list[str | None]
) -> pa.Array:
    """Return the matched item IDs per text. Hits are packed as ``text_index << 32 | phrase_id``."""
    item_ids_by_phrase = {phrase_id: set() for phrase_id in phrase_ids}
    for phrase_id, item_id in zip(phrase_ids, item_ids, strict=True):
        item_ids_by_phrase[phrase_id].add(item_id)
    item_ids_by_text = [set() for _ in range(n_texts)]
    for hit in hits.tolist():
        item_ids_by_text[hit >> 32] |= item_ids_by_phrase[hit & 0xFFFFFFFF]
    return pa.array(
        [sorted(ids - {None}) for ids in item_ids_by_text], pa.list_(pa.string())
    )


def _merge_findings(left: Column, right: Column) -> Column:
    """Merge the findings for two benchmark blocks as if they had been searched together."""

    def merge_overlapping(spans: Column) -> Column:
        def is_span_start(i: Column) -> Column:
            gap = F.get(spans, i)["first_word"] - F.get(spans, i - 1)["end_word"]
            return F.coalesce(gap > 0, F.lit(True))

        return F.zip_with(
            F.filter(spans, lambda _, i: is_span_start(i)),
            F.filter(spans, lambda _, i: is_span_start(i + 1)),
            lambda first, last: first.withField("end", last["end"]).withField(
                "end_word", last["end_word"]
            ),
        )

    # Sorting starts and ends independently changes individual spans but preserves their union.
    all_spans = F.concat(left["spans"], right["spans"])
    sorted_spans = F.arrays_zip(
        *(F.sort_array(all_spans[field]).alias(field) for field in _SPAN_FIELDS)
    )
    return F.struct(
        left["n_words"].alias("n_words"),
        let(sorted_spans, merge_overlapping).alias("spans"),
        F.sort_array(F.array_union(left["item_ids"], right["item_ids"])).alias(
            "item_ids"
        ),
    )
