"""Tests for the FM-index and benchmark contamination detection against a brute-force search."""

import hashlib
import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingferry.llm import queries
from filingferry.llm.contamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from filingferry.llm.fm_index import FmIndex, build_suffix_array
from tests.llm import corpus
from tests.support import to_multiset, create_df, read_lake_rows

ITEMS_SCHEMA = "item_id long, text string"


def find_word_matches(text):
    lowered = (text or "").translate(corpus.LOWER_ASCII)
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def find_contamination_brute_force(rows, items):
    """Yield each row's ID, word count, matched word count, matched item IDs and spans."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in find_word_matches(text)]
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        matches, hit_positions, item_ids, spans = (
            find_word_matches(text),
            set(),
            set(),
            [],
        )
        words = [match[0] for match in matches]
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        for _, run in groupby(
            enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
        ):
            run = [position for _, position in run]
            spans.append(
                (matches[run[0]].start(), matches[run[-1]].end(), run[0], run[-1] + 1)
            )
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, item_ids - {None})
        ), spans


@pytest.mark.parametrize(
    ("size", "n_symbols"), [(0, 1), (1, 1), (63, 1), (500, 2), (700, 40)]
)
def test_fm_index_finds_all_occurrences(size, n_symbols):
    rng = np.random.default_rng(size)
    text = rng.integers(1, n_symbols + 1, size).tolist()
    terminated = [*text, 0]
    assert list(build_suffix_array(np.array(terminated))) == sorted(
        range(size + 1), key=lambda i: terminated[i:]
    )

    index = FmIndex(np.array(text), sample_step=5)
    symbols = np.concatenate([text[-40:], rng.integers(0, n_symbols + 3, 40)]).astype(
        np.int32
    )
    starts = np.arange(len(symbols) - 5)
    lengths = rng.integers(1, 6, len(starts))
    ranges = index.search(symbols, starts, lengths)
    for start, length, first, count in zip(starts, lengths, *ranges, strict=True):
        pattern = symbols[start : start + length].tolist()
        expected = [i for i in range(size) if text[i : i + length] == pattern]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "matching", [MatchSettings(), MatchSettings(shard_bytes=300, block_bytes=200)]
)
def test_handles_edge_cases_across_shard_and_block_sizes(spark, matching):
    item_words = corpus.generate_words("item", 25)
    items = [
        *[(10, " ".join(item_words))] * 2,
        (9, " ".join(item_words[10:] + ["tail"])),
        (2, "Émile, 😀!"),
        (2, "la " * 12),
        (None, "nameless"),
        (3, "?!"),
        (4, None),
    ]
    texts = [
        "é " + "--".join(item_words).upper() + " tail. End",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        " ".join(item_words[:10] + ["gap"] + item_words[15:]),
        "émile 😀 and Émile_😀 nameless",
        "la " * 30_000,
    ]
    rows = [*enumerate(texts), *corpus.make_edge_case_documents()]
    docs = corpus.create_df_with_conflicting_columns(
        spark, corpus.DOCUMENTS_SCHEMA, rows
    ).coalesce(1)
    result_rows = corpus.check_passthrough_and_collect(
        find_contamination(docs, create_df(spark, ITEMS_SCHEMA, items), matching)
    )
    actual = ((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.spans) for r in result_rows)
    assert to_multiset(actual) == to_multiset(
        find_contamination_brute_force(rows, items)
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs = create_df(
        spark,
        corpus.DOCUMENTS_SCHEMA,
        [(1, "é: To be, or to BE!"), (2, "be to"), (3, None)],
    )
    items = create_df(spark, ITEMS_SCHEMA, [(1, "to be")])
    cleaned_df = find_contamination(docs, items).select(
        remove_spans(F.col("text"), F.col("spans"))
    )
    assert to_multiset(cleaned_df) == to_multiset([("é: , or !",), ("be to",), (None,)])
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        [(2, "be to"), (3, None)]
    )


def test_handles_empty_tables(spark):
    docs = create_df(spark, corpus.DOCUMENTS_SCHEMA, [(1, "a")])
    items = create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    assert to_multiset(
        find_contamination(docs, items.limit(0)), "n_words", "n_hit"
    ) == to_multiset([(1, 0)])
    assert find_contamination(docs.limit(0), items).collect() == []


def test_query_matches_brute_force_without_shuffle(spark, lake):
    docs = [(row["doc_id"], row["text"]) for row in read_lake_rows(lake, "documents")]
    items = [(row["item_id"], row["text"]) for row in read_lake_rows(lake, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids, _ in find_contamination_brute_force(
            docs, items
        )
    ]
    result_df = queries.decontamination(spark, lake)
    assert to_multiset(result_df.drop("spans")) == to_multiset(expected)
    assert "Exchange" not in corpus.get_physical_plan(result_df)
