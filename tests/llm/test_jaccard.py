"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from filingferry.llm import queries, queries_sql, tiles
from filingferry.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm import corpus
from tests.support import to_multiset, create_df


def get_shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(corpus.LOWER_ASCII))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_brute_force(rows, threshold=Fraction(4, 5), width=5):
    """Return each row's ID, text, shingle count, connected component ID and link count."""
    shingles = {row: get_shingles(row[1], width) for row in rows}
    neighbors = {row: set() for row in shingles}
    components = {row: {row} for row in shingles}
    for left, right in combinations([row for row in shingles if shingles[row]], 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            neighbors[left].add(right)
            neighbors[right].add(left)
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    component_ids = {
        row: min({id_ for id_, _ in components[row]} - {None}, default=None)
        for row in shingles
    }
    return [
        (*row, len(shingles[row]), component_ids[row], len(neighbors[row]))
        for row in rows
    ]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(3)}"] * rng.randrange(
            1, 3
        )
    return " ".join(words)


def make_near_duplicates():
    """Generate near-duplicates on both sides of the similarity threshold and size band boundaries."""
    rng, texts = random.Random(1), []
    for size in (4, 9, 20, 36, 68, 131, 260, 700):
        base_words = corpus.generate_words(size, size)
        texts += [
            apply_random_edits(base_words, rng, rng.randrange(1 + size // 30))
            for _ in range(12)
        ]
    prefix_words = corpus.generate_words("growing", 90)
    texts += [" ".join(prefix_words[:n]) for n in range(1, 90)]
    texts += [
        " ".join(corpus.generate_words(seed, 40, vocabulary=2)) for seed in range(60)
    ]
    cluster_words = corpus.generate_words("crowd", 80)
    texts += [
        apply_random_edits(cluster_words, rng, rng.randrange(4)) for _ in range(150)
    ]
    texts += ["Ünï A B", "ünï a b", "Ünï\ta\x0bb\r\n", "Ünï a\N{NO-BREAK SPACE}b"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_finds_all_components_with_edge_cases(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(tiles, "_SHINGLES_PER_CELL", 2000)
    rows = [
        *make_near_duplicates(),
        *corpus.make_edge_case_documents(),
        (9100, corpus.generate_text("no id", 30)),
    ]
    joined_df = jaccard_join(
        corpus.create_df_with_conflicting_columns(spark, corpus.DOCUMENTS_SCHEMA, rows)
    )
    actual = [
        (*r[:2], r.n_shingles, r.component_id)
        for r in corpus.check_passthrough_and_collect(joined_df)
    ]
    assert to_multiset(actual) == to_multiset(
        row[:-1] for row in cluster_brute_force(rows)
    )


@pytest.mark.parametrize(("threshold", "width"), [("0.8", 5), ("0.5", 3)])
def test_link_counts_match_brute_force(spark, monkeypatch, threshold, width):
    monkeypatch.setattr(tiles, "_SHINGLES_PER_CELL", 8000)
    rows = make_near_duplicates() + corpus.make_edge_case_documents()
    docs = create_df(spark, corpus.DOCUMENTS_SCHEMA, rows)
    joined_df = jaccard_join(docs, float(threshold), width, count_links=True)
    assert to_multiset(joined_df) == to_multiset(
        cluster_brute_force(rows, Fraction(threshold), width)
    )


def test_large_near_duplicate_cluster_needs_linear_verification_work(
    spark, monkeypatch
):
    member_counts = []
    original_verify = tiles.Candidates._verified

    def count_and_verify(candidates, members):
        member_counts.append(members.count())
        return original_verify(candidates, members)

    monkeypatch.setattr(tiles, "_SHINGLES_PER_CELL", 8000)
    monkeypatch.setattr(tiles.Candidates, "_verified", count_and_verify)
    rows = [(n, f"{corpus.generate_text('template', 100)} {n}") for n in range(1000)]
    assert to_multiset(
        jaccard_join(create_df(spark, corpus.DOCUMENTS_SCHEMA, rows)), "component_id"
    ) == {(0,): 1000}
    assert sum(member_counts) <= 3 * len(rows)


def test_keeps_one_document_per_component(spark):
    text = corpus.generate_text(1, 100)
    other_text = corpus.generate_text(2, 100)
    expected = [
        (3, text + " more"),
        (8, other_text),
        (3, "same id"),
        (10, ""),
        (11, ""),
        (12, None),
    ]
    duplicates = [
        (5, text),
        (7, text.upper()),
        (None, text),
        (3, text + " more"),
        (8, other_text),
    ]
    docs = corpus.create_df_with_conflicting_columns(
        spark, corpus.DOCUMENTS_SCHEMA, duplicates + expected
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(
        row[:2] for row in corpus.check_passthrough_and_collect(deduped_df)
    ) == to_multiset(expected)


def test_handles_empty_table(spark):
    assert jaccard_join(create_df(spark, corpus.DOCUMENTS_SCHEMA, [])).collect() == []


def test_rejects_threshold_unsupported_by_size_bands(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(create_df(spark, corpus.DOCUMENTS_SCHEMA, []), threshold=0.4)


def test_query_matches_sql(spark, lake):
    result_df = queries.jaccard_join(spark, lake)
    corpus.assert_matches_sql(result_df, lake, queries_sql.SIMILAR_DOCUMENTS_SQL)


def test_query_counts_direct_links_only(spark, tmp_path):
    words = corpus.generate_words("chain", 120)
    rows = [
        (n, " ".join(words[start : start + 100]))
        for n, start in enumerate([0, 0, 8, 16])
    ]
    create_df(spark, corpus.DOCUMENTS_SCHEMA, [*rows, (4, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = to_multiset(
        queries.jaccard_join(spark, tmp_path), "doc_id", "component_id", "n_links"
    )
    assert actual == to_multiset(
        [(0, 0, 2), (1, 0, 2), (2, 0, 3), (3, 0, 1), (4, 4, 0)]
    )
