"""Deduplicate spans of lines across a corpus, using only built-in DataFrame functions.

``place`` is an index into the non-blank lines of a text. A span, stored as a ``run``, is an
inclusive range of these indices from ``start`` to ``end``.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.llm.frames import let, row_key, materialize_stage, with_lookup_columns
from filingferry.operators.skew import find_hot_keys, salted_join
from filingferry.sources.scratch import new_scratch_folder, temporary_scratch
from filingferry.sources.tables import save_table

_RUN_BYTES = 40


def remove_repeated_chunks(
    docs: DataFrame,
    mean_lines: int = 3,
    window: int = 2,
    count_column: str = "n_lines_removed",
) -> DataFrame:
    """Split texts into content-defined chunks of lines and remove duplicate chunks.

    A chunk ends where the rolling hash of the last ``window`` lines is a multiple of
    ``mean_lines``, so a passage gets the same boundaries wherever it appears. A single-line chunk
    is extended to include the previous line, so an isolated duplicate line is never removed. Blank
    lines don't affect boundaries and are kept or removed with the preceding line.

    A passage's first and last lines share chunks with the surrounding text, and a short passage
    may not contain a complete chunk. Every pair of adjacent lines is therefore compared too, so a
    duplicate passage of two or more non-blank lines is removed in full regardless of boundaries.

    Lines are compared byte for byte. The first occurrence in the document with the smallest id is
    kept, so every line remains somewhere in the corpus. Replaces ``text`` and adds the number of
    lines removed as ``count_column``. Null, empty and single-line texts are unchanged, and
    duplicate rows are not deduplicated against each other.
    """
    if mean_lines < 1 or window < 2:
        raise ValueError("mean_lines must be at least 1, and window at least 2")
    spark = docs.sparkSession
    texts = docs.select(row_key().alias("key"), "text")
    with temporary_scratch(spark):
        hashes = F.transform(
            F.filter(_split_lines(), _is_non_blank), lambda line: F.xxhash64(line)
        )
        hashed_spans = let(
            hashes, lambda hashes: _hash_spans(hashes, mean_lines, window)
        )
        spans = materialize_stage(texts.select("key", F.inline(hashed_spans)), "runs")
        duplicates = _find_duplicate_spans(texts, _with_repeated_hash(spans))
        removals = duplicates.groupBy("key").agg(F.collect_list("run").alias("runs"))
        removals = save_table(removals, new_scratch_folder(spark, "repeated-chunks"))

    def build_columns(match: Column) -> dict[str, Column]:
        def drop_duplicate_lines(lines: Column, non_blank: Column) -> Column:
            removed = _covered_line_indices(match["runs"], lines, non_blank)
            return _join_lines(lines, F.array_except(_array_indices(lines), removed))

        n_removed = _apply_to_lines(
            lambda lines, non_blank: F.size(
                _covered_line_indices(match["runs"], lines, non_blank)
            )
        )
        return {
            "text": F.when(match.isNull(), F.col("text")).otherwise(
                _apply_to_lines(drop_duplicate_lines)
            ),
            count_column: F.when(match.isNull(), 0).otherwise(n_removed).cast("long"),
        }

    return with_lookup_columns(
        docs, row_key(), removals, _RUN_BYTES * F.size("runs"), build_columns
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _is_non_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def _apply_to_lines(body: Callable[[Column, Column], Column]) -> Column:
    """Evaluate ``body`` on a text's lines and the indices of its non-blank lines."""

    def bind_non_blank_indices(lines: Column) -> Column:
        non_blank = F.filter(
            _array_indices(lines), lambda index: _is_non_blank(lines[index])
        )
        return let(non_blank, lambda non_blank: body(lines, non_blank))

    return let(_split_lines(), bind_non_blank_indices)


def _array_indices(items: Column) -> Column:
    return F.transform(items, lambda _, index: index)


def _join_lines(lines: Column, indices: Column) -> Column:
    return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _covered_line_indices(runs: Column, lines: Column, non_blank: Column) -> Column:
    """Return the indices of the lines covered by any span, including trailing blank lines."""

    def expand_span(span: Column) -> Column:
        next_index = F.coalesce(F.get(non_blank, span["end"] + 1), F.size(lines))
        return F.sequence(non_blank[span["start"]], next_index - 1)

    return F.array_distinct(F.flatten(F.transform(runs, expand_span)))


def _hash_spans(hashes: Column, mean_lines: int, window: int) -> Column:
    """Return a ``(hash, run)`` struct for each chunk and adjacent line pair, once per span."""

    def with_hash(span: Column) -> Column:
        line_hashes = F.transform(
            F.sequence(span["start"], span["end"]), lambda place: hashes[place]
        )
        return F.struct(F.xxhash64(line_hashes).alias("hash"), span.alias("run"))

    ends = F.filter(_array_indices(hashes), lambda place: place > 0)
    pairs = F.transform(ends, lambda end: _make_span(end - 1, end))
    long_chunks = F.filter(
        _split_into_chunks(hashes, mean_lines, window),
        lambda c: c["end"] - c["start"] > 1,
    )
    return F.transform(F.concat(long_chunks, pairs), with_hash)


def _split_into_chunks(hashes: Column, mean_lines: int, window: int) -> Column:
    """Return the spans of a text's content-defined chunks."""

    def is_chunk_end(place: Column) -> Column:
        is_boundary = F.pmod(_rolling_hash(hashes, place, window), mean_lines) == 0
        return (place > 0) & (is_boundary | (place == F.size(hashes) - 1))

    def make_chunk(ends: Column, index: Column) -> Column:
        start = F.coalesce(F.get(ends, index - 1) + 1, F.lit(0))
        end = ends[index]
        return _make_span(F.least(start, end - 1), end)

    return let(
        F.filter(_array_indices(hashes), is_chunk_end),
        lambda ends: F.transform(ends, lambda _, index: make_chunk(ends, index)),
    )


def _rolling_hash(hashes: Column, place: Column, window: int) -> Column:
    """Return the cyclic polynomial hash of the window ending at ``place``, or null if not full."""

    def rotate_hash(lag: int) -> Column:
        line_hash = F.get(hashes, place - lag)
        return F.shiftleft(line_hash, lag).bitwiseOR(
            F.shiftrightunsigned(line_hash, 64 - lag)
        )

    return reduce(lambda acc, x: acc.bitwiseXOR(x), map(rotate_hash, range(window)))


def _with_repeated_hash(runs: DataFrame) -> DataFrame:
    """Collect each document's candidate spans: those that share a hash with another span."""
    occurrence = F.xxhash64("key", "run")
    counts = runs.groupBy("hash").agg(
        F.count("*").alias("count"),
        (F.min(occurrence) < F.max(occurrence)).alias("repeats"),
    )
    counts = materialize_stage(counts.filter("repeats"), "repeated-hashes")
    hot_keys = find_hot_keys(counts, ["hash"], F.col("count"))
    candidates = salted_join(
        runs, counts, ["hash"], "left_semi", spread_by=["key", "run"], hot=hot_keys
    )
    return materialize_stage(
        candidates.groupBy("key").agg(F.collect_set("run").alias("runs")),
        "suspect-runs",
    )


def _find_duplicate_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate spans that are byte-for-byte duplicates of an earlier span."""
    value_bytes = _RUN_BYTES * F.size("runs")
    joined = with_lookup_columns(
        texts,
        F.col("key"),
        candidates,
        value_bytes,
        lambda match: {"runs": match["runs"]},
    )

    def extract_contents(lines: Column, non_blank: Column) -> Column:
        def with_content(span: Column) -> Column:
            content = _join_lines(
                lines, F.sequence(non_blank[span["start"]], non_blank[span["end"]])
            )
            return F.struct(span.alias("run"), content.cast("binary").alias("content"))

        return F.transform("runs", with_content)

    first_occurrences = (
        joined.filter(F.isnotnull("runs"))
        .select("key", F.inline(_apply_to_lines(extract_contents)))
        .groupBy("content")
        .agg(F.min(F.struct("key", "run")).alias("place"))
        .select("place.*")
    )
    all_occurrences = candidates.select("key", F.explode("runs").alias("run"))
    return all_occurrences.join(first_occurrences, ["key", "run"], "left_anti")
