"""Tests for line chunk deduplication against a sequential reference implementation."""

import pytest
import xxhash
from pyspark.sql import functions as F

from filingferry.llm import line_chunks, queries
from filingferry.llm.line_chunks import remove_repeated_chunks
from tests.llm import corpus
from tests.support import to_multiset, create_df, read_lake_rows


def hash_line(line, rotation):
    value = xxhash.xxh64_intdigest(line.encode(), seed=42)
    rotated = (value << rotation | value >> (64 - rotation)) % 2**64
    return rotated - 2**64 * (rotated >> 63)


def get_chunk_spans(nonblank_lines):
    """Yield the inclusive start and end indices of each chunk."""
    start = 0
    for end in range(1, len(nonblank_lines)):
        rolling_hash = hash_line(nonblank_lines[end], 0) ^ hash_line(
            nonblank_lines[end - 1], 1
        )
        if rolling_hash % 3 == 0 or end == len(nonblank_lines) - 1:
            yield min(start, end - 1), end
            start = end + 1


def get_chunk_and_pair_spans(nonblank_lines):
    """Return the inclusive start and end indices of each chunk and each pair of adjacent lines."""
    return sorted(
        {
            *get_chunk_spans(nonblank_lines),
            *((end - 1, end) for end in range(1, len(nonblank_lines))),
        }
    )


def deduplicate_sequentially(rows):
    """Deduplicate in ID order and return each row's ID, remaining text and removed line count."""
    lines_by_row = {row: (row[1] or "").split("\n") for row in rows}
    seen, results = set(), {}
    for row in sorted(lines_by_row, key=lambda row: (row[0] is None, row[0] or 0)):
        doc_lines, removed_indices = lines_by_row[row], set()
        nonblank_indices = [
            i for i, line in enumerate(doc_lines) if line.strip(" \t\r")
        ] + [len(doc_lines)]
        for start, end in get_chunk_and_pair_spans(
            [doc_lines[i] for i in nonblank_indices[:-1]]
        ):
            chunk = tuple(
                doc_lines[nonblank_indices[start] : nonblank_indices[end] + 1]
            )
            if chunk in seen:
                removed_indices.update(
                    range(nonblank_indices[start], nonblank_indices[end + 1])
                )
            seen.add(chunk)
        remaining_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        )
        results[row] = row[0], row[1] and remaining_text, len(removed_indices)
    return [results[row] for row in rows]


def lines(seed, n_lines):
    return [corpus.generate_text(f"{seed} {i}", 6) for i in range(n_lines)]


PASSAGE = lines("passage", 40)
ROWS = [
    *((n, "\n".join(lines(n, n) + PASSAGE + lines(-n - 1, 3))) for n in range(8)),
    *[(0, "\n".join(PASSAGE + lines(-1, 3)))] * 2,
    (None, "\n".join(PASSAGE)),
    (20, "\n\n".join(lines("spaced", 9)) + "\n"),
    (21, "\n\n".join(lines("spaced", 9)) + "\n"),
    (22, "\n".join([*lines("a", 2), PASSAGE[5], *lines("b", 2)])),
    (23, PASSAGE[5]),
    (24, "\n".join(line.upper() for line in PASSAGE)),
    (25, "\n".join(lines("loop", 7) * 4000)),
]


def test_handles_edge_cases(spark, as_if_large):
    rows = ROWS + corpus.make_edge_case_documents()
    deduped_df = remove_repeated_chunks(
        corpus.create_df_with_conflicting_columns(spark, corpus.DOCUMENTS_SCHEMA, rows)
    )
    actual = [
        (r.doc_id, r.text, r.n_lines_removed)
        for r in corpus.check_passthrough_and_collect(deduped_df)
    ]
    assert to_multiset(actual) == to_multiset(deduplicate_sequentially(rows))

    n_removed = {doc_id: n for doc_id, _, n in actual}
    assert all(n_removed[doc_id] >= 30 for doc_id in range(1, 8))
    assert [n_removed[doc_id] for doc_id in (0, 20, 22, 23, 24)] == [0] * 5
    assert (21, "", 18) in actual
    input_lines, output_lines = (
        {line for row in table for line in (row[1] or "").split("\n")}
        for table in (rows, actual)
    )
    assert input_lines == output_lines


def test_removes_entire_duplicate_passage_and_keeps_surrounding_lines(spark):
    rows, expected = [], []
    for doc_id in range(120):
        passage = lines(f"passage {doc_id // 12}", 25)
        is_first = doc_id % 12 == 0
        before = lines(f"before {doc_id}", doc_id % 5)
        after = lines(f"after {doc_id}", doc_id % 7)
        rows.append((doc_id, "\n".join(before + passage + after)))
        expected.append(
            (*rows[-1], 0) if is_first else (doc_id, "\n".join(before + after), 25)
        )
    assert to_multiset(
        remove_repeated_chunks(create_df(spark, corpus.DOCUMENTS_SCHEMA, rows))
    ) == to_multiset(expected)


def test_removes_short_duplicate_passages_regardless_of_chunk_boundaries(spark):
    rows, expected = [], []
    for doc_id in range(210):
        group, n_lines = doc_id // 3, 2 + doc_id // 3 % 7
        passage = [
            corpus.generate_text(f"short {group} {i}", 26) for i in range(n_lines)
        ]
        before = lines(f"before {doc_id}", 1 + doc_id % 4)
        after = lines(f"after {doc_id}", 2)
        rows.append((doc_id, "\n".join(before + passage + after)))
        deduped_row = (doc_id, "\n".join(before + after), n_lines)
        expected.append(deduped_row if doc_id % 3 else (*rows[-1], 0))
    assert to_multiset(
        remove_repeated_chunks(create_df(spark, corpus.DOCUMENTS_SCHEMA, rows))
    ) == to_multiset(expected)


def test_removes_line_pair_copied_from_longer_duplicate_passage(spark):
    rows = [(0, "\n".join(PASSAGE)), (1, "\n".join(PASSAGE))]
    expected = [(*rows[0], 0), (1, "", len(PASSAGE))]
    for stop in range(2, len(PASSAGE) + 1):
        before = lines(f"before {stop}", 2)
        after = lines(f"after {stop}", 2)
        rows.append((stop, "\n".join(before + PASSAGE[stop - 2 : stop] + after)))
        expected.append((stop, "\n".join(before + after), 2))
    assert to_multiset(
        remove_repeated_chunks(create_df(spark, corpus.DOCUMENTS_SCHEMA, rows))
    ) == to_multiset(expected)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def force_hash_collisions(chunks, original=line_chunks._with_repeated_hash):
        return original(chunks.withColumn("hash", F.lit(0)))

    monkeypatch.setattr(line_chunks, "_with_repeated_hash", force_hash_collisions)
    deduped_df = remove_repeated_chunks(create_df(spark, corpus.DOCUMENTS_SCHEMA, ROWS))
    assert to_multiset(deduped_df) == to_multiset(deduplicate_sequentially(ROWS))


def test_handles_empty_table_and_rejects_invalid_window(spark):
    empty_df = create_df(spark, corpus.DOCUMENTS_SCHEMA, [])
    assert remove_repeated_chunks(empty_df).collect() == []
    with pytest.raises(ValueError, match="window"):
        remove_repeated_chunks(empty_df, window=1)


def test_query_matches_reference_on_sample_lake(spark, lake):
    rows = [(row["doc_id"], row["text"]) for row in read_lake_rows(lake, "documents")]
    assert to_multiset(queries.line_dedup(spark, lake)) == to_multiset(
        deduplicate_sequentially(rows)
    )
